"""Line rules, repeated passages and weighted fingerprints against plain loops."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

from kpiloom.llm import line_frequency, suffix_index, weighted_samples
from tests.llm.conftest import prose


def test_base_measures(docs, rows):
    want = []
    for i, t in rows:
        words = re.findall("[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        want.append((i or -1, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t or "")), len(covered),
                     len(words) < 50 or 100 * len(covered) > 50 * len(words)))
    got = line_frequency.judge(docs).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words, r.base_failed) for r in got) == sorted(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_boilerplate_depletes_a_document(spark):
    # Made-up host: one notice on every page, and one page that is little else.
    notice = " ".join(f"notice{i}" for i in range(60))
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(80))
    rows = [(i, f"{notice}\n{own(i)}", "h") for i in range(40)] + [(99, f"{notice.upper()}\nshort end", "h"), (98, f"{notice}\nother end", "g")]
    kept = {r.doc_id: r.kept for r in line_frequency.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[99] and kept[98] and all(kept[i] for i in range(40))


def brute_removal(rows, length: int) -> list[tuple]:
    raws = [(t or "").encode() for _, t in rows]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for (i, _), r in zip(rows, raws):
        gone = bytearray(len(r))
        for p in range(len(r) - length + 1):
            if seen[r[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((i or -1, len(r), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest()))
    return sorted(out)


def test_repeated_passages_in_any_number_of_batches(docs, rows):
    want = brute_removal(rows, 200)
    for batches in (1, 5):
        got = suffix_index.deduplicate(docs, batches=batches).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).hexdigest()) for r in got) == want


def test_equal_levels_merge(spark):
    passage = " ".join(f"p{i}" for i in range(120))
    index = suffix_index.SuffixIndex(spark)
    sizes, found = [], []
    for doc in range(7):
        shared = passage if doc in (1, 5) else ""
        batch = spark.createDataFrame([(doc, f"{prose(doc, 200)} {shared} {prose(50 + doc, 200)}")], "doc long, text string")
        found.append(index.add(batch).count())
        sizes.append([size for size, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    # Only the batch that brings the passage again meets it, in a level merged since.
    assert found[5] > 0 and sum(found) == found[5]
    assert {r.doc for r in index.entries().select("doc").distinct().collect()} == set(range(7))


def test_other_columns_stay(spark):
    rows = [(1, "a" * 10, 5, "x", "old", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc int, repeats string, kept string, `a.b c` int")
    got = suffix_index.deduplicate(docs)
    assert got.columns == ["doc_id", "text", "doc", "repeats", "a.b c", "kept", "n_bytes", "n_removed", "n_spans"]
    assert tuple(got.first()) == (1, "a" * 10, 5, "x", 7, b"a" * 10, 10, 0, 0)


def test_one_occurrence_can_stay(spark):
    passage = " ".join(f"p{i}" for i in range(120))
    rows = [(i, f"start{i} {passage} {i}end") for i in range(5)]
    got = suffix_index.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"), keep_first=True).collect()
    assert sum(passage.encode() in r.kept for r in got) == 1 and all(b"end" in r.kept for r in got)


def test_weighted_fingerprints(docs, rows):
    order = sorted({(-1 if i is None else i, t or "") for i, t in rows}, key=lambda x: -x[0])
    similar = lambda a, b: sum((a & b).values()) / max(1, sum((a | b).values())) if a or b else 1.0
    got = weighted_samples.with_edits(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id if r.doc_id is not None else -1: r for r in got}
    error = []
    for at, (i, text) in enumerate(order):
        following = order[(at + 1) % len(order)][1]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        r = by_id[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        error += [r.near_edited - similar(Counter(text.split()), Counter(edited.split())),
                  r.near_next - similar(Counter(text.split()), Counter(following.split()))]
    assert abs(sum(error) / len(error)) < 0.05 and max(map(abs, error)) < 4 * 0.5 / weighted_samples.SAMPLES ** 0.5
    assert by_id[1].fingerprint == by_id[2].fingerprint != by_id[3].fingerprint
    assert {len(r.fingerprint) for r in got} == {8 * weighted_samples.SAMPLES}


def test_skipped_words_never_hold_the_least_value(docs, monkeypatch):
    drawn = []
    for margin in (weighted_samples.MARGIN, 1e12):  # the second skips nothing
        monkeypatch.setattr(weighted_samples, "MARGIN", margin)
        found = weighted_samples.signatures(docs.where("doc_id IS NOT NULL"), ["doc_id"]).collect()
        drawn.append({r.doc_id: r.samples for r in found})
    assert drawn[0] == drawn[1]


def test_no_documents(nothing):
    for job in (line_frequency.judge, suffix_index.deduplicate, weighted_samples.with_edits):
        assert job(nothing).count() == 0
