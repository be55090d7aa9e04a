"""Quality rules for documents: repetition inside a text, and lines that a host repeats everywhere.

Base rules look at a document alone. The method looks across documents: lines are normalised (lower
case, single spaces) and hashed, and for every host the distinct texts with a line are counted. Lines
above the limits are boilerplate and count as removed; a document left with too little is rejected.

All of it is DataFrame expressions. One pass reduces each text to numbers and line hashes, which are
written to the shared folder; the counts then only read those.

Defined results: null and empty texts have no words and fail the base rule. Exact copies on a host are
one text, so copying alone makes no line frequent. A null source is a host of its own. Repeated rows
each get the same result. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.shared import saved

SPACE = "[\\x20\\x09-\\x0D]+"
MIN_WORDS = 50
WINDOW = 3


def words(text: Column) -> Column:
    """The runs of characters without ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(own: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    ``own`` is an array column of hashes of the windows, in order.
    """
    placed = F.sort_array(F.transform(own, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(own)) < F.size(own), placed)


def _covered(placed: Column) -> Column:
    """Words covered by the repeated windows among (hash, place) pairs sorted by hash."""
    again = F.filter(placed, lambda x, i: (x["h"] == F.get(placed, i - 1)["h"]) | (x["h"] == F.get(placed, i + 1)["h"]))
    return F.sort_array(F.transform(again, lambda x: x["i"]))


def _length(places: Column) -> Column:
    gaps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
    return F.coalesce(F.aggregate(gaps, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Each document's base measures and its normalised lines as (hash, words)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    normal = F.transform(F.split(F.regexp_replace(F.lower(text), "[\\x20\\x09\\x0B-\\x0D]+", " "), "\n"), F.trim)
    step = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64(text).alias("text_key"),
                       words(text).alias("words"), lines.alias("lines"),
                       F.filter(normal, lambda x: x != "").alias("normal"),
                       (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"))
    own = F.col("words")
    step = step.select(
        "doc_id", "source", "text_key", "n_symbols", F.size(own).cast("long").alias("n_words"),
        F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("normal", lambda x: F.struct(F.xxhash64(x).alias("line"),
                                                 F.size(F.split(x, " ")).alias("n"))).alias("lines"),
        F.when(F.size(own) >= WINDOW, F.transform(
            F.slice(own, 1, F.greatest(F.size(own) - WINDOW + 1, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)))).otherwise(
                F.array().cast("array<bigint>")).alias("windows"))
    step = step.withColumn("windows", repeated_words(F.col("windows")))
    step = step.withColumn("windows", _covered(F.col("windows")))
    return step.withColumn("n_repeat_words", _length(F.col("windows"))).drop("windows")


def frequent_lines(measured: DataFrame, min_texts: int, min_share: float) -> DataFrame:
    """(source, line) of lines in at least ``min_texts`` distinct texts of a host and in more than
    ``min_share`` of its texts."""
    texts = measured.select("source", "text_key", "lines.line").distinct()
    hosts = texts.groupBy("source").agg(F.count("*").alias("texts"))
    counts = (texts.select("source", F.explode(F.array_distinct("line")).alias("line"))
              .groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts))
    return (counts.join(hosts, "source").where(F.col("n") > min_share * F.col("texts")).select("source", "line"))


def judge(docs: DataFrame, min_texts: int = 20, min_share: float = 0.02, min_left: float = 0.3) -> DataFrame:
    """Base measures, base_failed and kept of every document.

    A document is depleted when boilerplate lines hold more than 1 - ``min_left`` of its words.
    """
    measured = saved(measures(docs), "line-measures")
    frequent = saved(frequent_lines(measured, min_texts, min_share), "frequent-lines").withColumn("hit", F.lit(1))
    removed = (measured.select("source", "text_key", "lines").distinct()
               .select("source", "text_key", F.explode("lines").alias("l")).select("source", "text_key", "l.*")
               .join(frequent, ["source", "line"]).groupBy("source", "text_key").agg(F.sum("n").alias("removed")))
    removed = saved(removed, "removed-words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (measured.join(removed, ["source", "text_key"], "left").withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (left >= min_left * F.col("n_words"))).alias("kept"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed_words")))
