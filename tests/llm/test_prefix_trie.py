"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from kpiloom.llm import prefix_trie
from kpiloom.llm.running import running

SCHEMA = "conv_id long, turn long, role string, text string, depth int, x string"


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables in as many ranges as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def trie(rows, ids=()):
    """Nodes by brute force, as {(conv_id, depth): the other columns}."""
    own = {i: [] for i in {r[0] for r in rows if r[0] is not None} | set(ids)}
    for i, _, role, text in sorted((r[:4] for r in rows if r[0] is not None),
                                   key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[i].append((role or "", text or ""))
    members = {}
    for i, turns in own.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        ends = sorted(i for i in convs if len(own[i]) == len(path))
        out[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), len(children),
            sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def got(spark, rows, ids=()):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(5)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long").union(table.select("conv_id")) if ids else None
    found = prefix_trie.build(table, named).collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in found}


def test_nodes_equal_those_built_turn_by_turn(spark):
    # Made-up chats with few different turns, so that many begin alike.
    r = random.Random(1)
    rows = [(i, t, r.choice(["user", "bot"]) if t % 5 == 0 else "user", " ".join("ab" * r.randint(0, 1) for _ in range(t % 3 + 1)))
            for i in range(60) for t in range(r.randint(1, 20))]
    rows += [(7, None, None, None), (7, None, "user", "first of all"), (3, 2, "user", "said twice"), (3, 2, "user", "said twice"),
             (None, 1, "user", "nobody's"), (2000, 1, None, ""), (2001, 1, "", None)]
    assert got(spark, rows, [99, 5000]) == trie(rows, [99, 5000])


def test_one_conversation_holds_most_turns(spark):
    long = [(i, t, "user", f"turn {t}") for i in (5, 4) for t in range(300)]
    rows = long + [(i, 0, "user", "turn 0") for i in range(10, 2500)] + [(4, 300, "bot", "the end")]
    assert got(spark, rows) == trie(rows)


def test_no_conversations(spark):
    assert got(spark, []) == {}


def test_running_totals_cross_ranges(spark):
    rows = [(k, i, i % 7 + k) for k in (1, 2) for i in range(500 if k == 1 else 3)]
    table = spark.createDataFrame(rows, "k int, i int, v long").repartition(4)
    totals = running(table, "k", ["i"], {"s": (F.sum, "v"), "x": (F.bit_xor, "v")}, "test").collect()
    assert len(totals) == len(rows)
    for row in totals:
        seen = [v for k, i, v in rows if k == row.k and i <= row.i]
        xor = 0
        for v in seen:
            xor ^= v
        assert (row.s, row.x) == (sum(seen), xor)
