"""What each quality filter removes, alone and behind the others.

Every document fails or passes each of five filters, so a part of the corpus (a source) is fully
described by how many documents have each of the 32 combinations. These counts form a tensor with one
axis of length two per filter. Every question about an order of filters is a contraction of that tensor:
an axis is set to "pass" for filters already applied, to "fail" for the filter asked about, or summed for
those still to come. The corpus is read once; all 120 orders come from the counts.

The filters: ``A`` short texts, ``B`` few distinct words, ``C`` many capital letters, ``D`` markup
characters, ``E`` a text that a document with a smaller id has too.

Defined results: null texts are empty, null sources are the source ``""``. A document without an id has no
smaller one beside it and passes ``E``; repeated rows of one document all count and pass it together. Several
labels of one document count if any of them does. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.line_frequency import words
from kpiloom.llm.shared import saved

FILTERS = "ABCDE"
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)


def failures(docs: DataFrame, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 2,
             markup: str = "[#$%&*|]") -> DataFrame:
    """doc_id, part and ``fails`` of every document: five bits, the first filter's the highest.

    ``min_distinct`` and ``max_capitals`` are percentages of the words and of the characters.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                       words(text).alias("words"))
    n, capitals = F.size("words"), F.length("text") - F.length(F.regexp_replace("text", "[A-Z]", ""))
    alone = [n < min_words, 100 * F.size(F.array_distinct("words")) < min_distinct * n,
             100 * capitals > max_capitals * F.length("text"), F.col("text").rlike(markup)]
    bits = sum(f.cast("int") * (16 >> i) for i, f in enumerate(alone))
    # Two hashes tell texts apart. A document is the first with its text if it has the least id.
    judged = saved(read.select("doc_id", "part", bits.alias("bits"), F.xxhash64("text").alias("h"),
                               F.xxhash64(F.lit(1), "text").alias("h2")), "filter-failures")
    first = judged.groupBy("h", "h2").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # The id is part of the key, so that many copies of one text don't meet in one task.
    return judged.join(first, ["h", "h2", "doc_id"], "left").select(
        "doc_id", "part", (F.col("bits") + (F.col("first").isNull() & F.col("doc_id").isNotNull()).cast("int"))
        .alias("fails"))


def combinations(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part with ``cells``: (fails, n, good, toxic) for each combination that occurs."""
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failed.join(marked, "doc_id", "left").groupBy("part", "fails")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))


def _contracted(tensor: np.ndarray, axes: list[np.ndarray]) -> np.ndarray:
    """(all, good, toxic) documents under one choice for each filter's axis."""
    return np.einsum("wabcde,a,b,c,d,e->w", tensor, *axes)


def measure(tensor: np.ndarray) -> Iterator[tuple]:
    """(order, step, measures) for every order of the filters, from counts of shape (3, 2, 2, 2, 2, 2)."""
    found: dict[tuple, np.ndarray] = {}  # (filters applied before, this one): what this one removes

    def removed(before: frozenset[int], this: int) -> np.ndarray:
        if (before, this) not in found:
            found[before, this] = _contracted(tensor, [
                FAIL if i == this else PASS if i in before else ALL for i in range(len(FILTERS))])
        return found[before, this]

    orders = list(permutations(range(len(FILTERS))))
    shares = [sum(int(removed(frozenset(o[:o.index(i)]), i)[0]) for o in orders) for i in range(len(FILTERS))]
    for order in orders:
        left = int(tensor[0].sum())
        for at, this in enumerate(order):
            gone, good, toxic = (int(x) for x in removed(frozenset(order[:at]), this))
            left -= gone
            yield ("".join(FILTERS[i] for i in order), at + 1, left, gone,
                   int(removed(frozenset(), this)[0]) - gone,
                   int(removed(frozenset(range(len(FILTERS))) - {this}, this)[0]), good, toxic, shares[this])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of all 120 orders, per part.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that fail the filter
    but went earlier, ``unique_fails`` those that fail no other filter; ``good_lost`` and ``toxic_lost`` count
    the labelled ones among the removed. ``shapley`` sums the filter's removals over all orders.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(*(c.to_pylist() for c in batch.columns)):
                tensor = np.zeros((3, 2 ** len(FILTERS)), np.int64)
                for cell in cells:
                    tensor[:, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
                rows = [(part, *row) for row in measure(tensor.reshape(3, *[2] * len(FILTERS)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.string(), pa.int32()]
                                                    + [pa.int64()] * len(MEASURES))],
                    ["part", "filter_order", "step", *MEASURES])

    return combinations(failures(docs), labels).select("part", "cells").mapInArrow(measured, SCHEMA)
