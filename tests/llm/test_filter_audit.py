"""Filter audit against applying the filters one after another to every document."""

from __future__ import annotations

import re
from itertools import permutations

from kpiloom.llm import filter_audit


def fails(rows, i):
    """The filters that row ``i`` fails."""
    doc_id, text, _ = rows[i]
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    earlier = doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
              "E": earlier}
    return {f for f, failed in checks.items() if failed}


def applied(rows, labels):
    """The audit by brute force."""
    out, gone_in = {}, {}
    parts = {r[2] or "" for r in rows}
    failed = [fails(rows, i) for i in range(len(rows))]
    for part in parts:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                kept = [i for i in left if f not in failed[i]]
                good, toxic = ([i for i in gone if labels.get(rows[i][0], (0, 0))[k] == 1] for k in (0, 1))
                out[part, order, step] = [len(kept), len(gone), sum(f in failed[i] for i in own if i not in left),
                                          sum(failed[i] == {f} for i in own), len(good), len(toxic)]
                gone_in[part, f] = gone_in.get((part, f), 0) + len(gone)
                left = kept
    return {k: [*v, gone_in[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def test_all_orders_equal_step_by_step_filtering(spark, rows):
    # Invented texts that fail different filters, beside the shared odd rows.
    own = [(i, t, None if i == 7 else f"s{(i or 0) % 3}") for i, t in rows]
    varied = " ".join(f"word{i}" for i in range(250))
    own += [(500, varied, "s0"), (501, varied, "s1"), (502, varied.upper(), "s1"), (503, varied + " #", "s1"),
            (504, "SHORT", ""), (505, varied + " 1", "s2"), (505, varied + " 1", "s2"), (None, varied, "s2")]
    labels = {1: (1, 0), 2: (1, 1), 12: (0, 1), 501: (1, 0), 503: (None, 1), 505: (1, None)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in own], "doc_id long, text string, source string, h int, part string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(501, 0, 0), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit(docs, marks).collect()}
    assert got == applied(own, labels)


def test_no_documents_or_labels(spark, docs, nothing):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(nothing, marks).count() == 0
    assert filter_audit.audit(docs, marks).where("good_lost + toxic_lost > 0").count() == 0
