"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re

import xxhash

from kpiloom.llm import simhash
from kpiloom.llm.components import components


def brute_print(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints: list[int], distance: int) -> dict[int, int]:
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_those_of_all_pairs(docs, rows):
    got = sorted((r.doc_id or -1, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = [brute_print(t) for _, t in rows]
    group = least_reachable(prints, 2)
    least: dict[int, int] = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[group[p]] = min(least.get(group[p], i), i)
    assert got == sorted((i or -1, p, least.get(group[p])) for (i, _), p in zip(rows, prints))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    # All fingerprints within two bits of a made-up centre, and strangers.
    near = {0xABCDEF ^ (1 << a) ^ (1 << b) for a in range(0, 60, 3) for b in range(0, 60, 7)}
    prints = sorted(near | {i * 0x9E3779B97F4A7C1 % (1 << 62) for i in range(1, 200)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    expected = least_reachable(prints, 2)
    for paired in (2, 1000):
        monkeypatch.setattr(simhash, "PAIRED", paired)
        roots = {r.node: r.root for r in components(simhash.links(table)).collect()}
        assert {p: roots.get(p, p) for p in prints} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (60, 60), (None, 3)], "u long, v long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(51)} | {60: 60, 70: 60}


def test_no_documents(nothing):
    assert simhash.near_duplicates(nothing).count() == 0
