"""Min-max hashing groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from kpiloom.llm import minmax
from tests.llm.conftest import SCHEMA, prose


def groups(rows):
    """(doc_id, n_shingles, component_id, kept) by brute force."""
    own = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        own.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    out = [(d, len(s), d if not s else least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, own))]
    return sorted(((*r, r[0] == r[2]) for r in out), key=str)


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in minmax.near_duplicates(docs).collect()), key=str)


def edited(words, share, r):
    return " ".join(f"x{r.randint(0, 99999)}" if r.random() < share else w for w in words)


def test_groups_equal_those_of_all_pairs(spark, rows):
    assert found(spark, rows) == groups(rows)


def test_crowds_of_edited_copies_lose_no_link(spark, monkeypatch):
    # Made-up copies with few to many changed words, most of them near the limit; small blocks, so that a family
    # takes several.
    monkeypatch.setattr(minmax, "BLOCK", 3000)
    monkeypatch.setattr(minmax, "PART", 5000)
    r = random.Random(3)
    base, passage = prose(20, 100).split(), prose(21, 60)
    rows = [(i, edited(base, r.choice([0.01, 0.02, 0.03, 0.05]), r)) for i in range(300)]
    # Different texts around one long passage are no copies.
    rows += [(1000 + i, prose(2000 + i, 40) + " " + passage) for i in range(200)]
    expected = groups(rows)
    assert 5 < len({r[2] for r in expected if r[0] < 1000}) < 250
    assert found(spark, rows) == expected


def test_no_documents(nothing):
    assert minmax.near_duplicates(nothing).count() == 0
