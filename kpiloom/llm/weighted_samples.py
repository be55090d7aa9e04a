"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their number. For each of the fingerprint's samples, every word
draws two gamma variates and a uniform one from its hash; they and the word's weight give a value, and
the least value wins. Two texts have the same winner with a probability equal to their generalised
Jaccard similarity (sum of the smaller weights over sum of the larger ones), so the share of equal
samples estimates it. The winning value itself names the winner, as it depends only on the word, the
sample and the weight's step.

All of it is DataFrame expressions: the words of a text are sorted and counted inside its row, then
exploded and reduced to one minimum per sample, before any shuffle.

Defined results: null and empty texts have no words; they equal each other (likeness 1) and nothing
else. Rows repeated with the same id and text are one document in the order of documents, and each
gets its result. Texts are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.line_frequency import words
from kpiloom.llm.shared import saved

SAMPLES = 64
NO_WORDS = 1e9
# A text's least value lies above log(MARGIN / its words) with a probability of exp(-MARGIN).
MARGIN = 16.0
KEY = ["doc_id", "text_key"]


def _sample(k: int) -> Column:
    """The value of sample ``k`` for a word of a text, or null where it can't be the text's least one.

    ``r`` and ``c`` are gamma variates of shape 2, each minus the logarithm of the product of two uniform ones.
    Words whose value certainly lies above the text's bound (see ``MARGIN``) are told from the uniform variates
    alone, which spares most of the logarithms.
    """
    draw = F.xxhash64("word", F.lit(k))
    a, b, c, d = (F.shiftrightunsigned(draw, 12 * i).bitwiseAND(F.lit(4095)).cast("double") + 0.5 for i in range(4))
    beta = F.shiftrightunsigned(draw, 48).cast("double") * F.lit(2.0 ** -16)
    r, drawn = -F.log(a * b * F.lit(2.0 ** -24)), F.log(-F.log(c * d * F.lit(2.0 ** -24)))
    # -log(c d) >= 2 - c - d, and x ** s >= x / (x + s (1 - x)) for s up to 1.
    x, s = a * b, F.when(F.col("weight") == 0, 1 - beta).otherwise(1.0)
    open_ = (8192.0 - c - d) * x <= F.col("bound") * (x + s * (F.lit(2.0 ** 24) - x))
    return F.when(open_, drawn - r * (F.floor(F.col("weight") / r + beta) - beta + 1))


def signatures(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``samples`` (a 32-bit hash of each least value) of the texts, one row per value of the keys."""
    hashed = texts.select(*keys, F.sort_array(F.transform(words(F.col("text")), lambda w: F.xxhash64(w))).alias("own"))
    own = F.col("own")
    starts = F.filter(F.transform(own, lambda h, i: F.when((i == 0) | (h != F.get(own, i - 1)), i)),
                      lambda i: i.isNotNull())
    runs = hashed.select(*keys, "own", starts.alias("starts"))
    begin = F.col("starts")
    counted = runs.select(*keys, F.explode_outer(F.transform(begin, lambda at, j: F.struct(
        F.get(own, at).alias("word"), (F.coalesce(F.get(begin, j + 1), F.size(own)) - at).alias("n"),
        F.size(own).alias("all")))).alias("w"))
    rows = counted.select(*keys, F.col("w.word").alias("word"), F.log(F.col("w.n").cast("double")).alias("weight"),
                          (F.col("w.n") * F.lit(MARGIN * 4096) / F.col("w.all")).alias("bound"))
    least = [F.min(_sample(k)).alias(f"s{k}") for k in range(SAMPLES)]
    return rows.groupBy(*keys).agg(*least).select(
        *keys, F.array(*[F.hash(F.coalesce(f"s{k}", F.lit(NO_WORDS))) for k in range(SAMPLES)]).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def printed(samples: Column) -> Column:
    """The samples as text, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.substring(F.lpad(F.hex(x), 16, "0"), 9, 8)), ""))


def followers(docs: DataFrame) -> DataFrame:
    """Each distinct document with the next one in descending order of doc_id (after the last: the
    first), as next_doc_id and next_text_key.

    Documents are dealt out by ranges; a window orders each range, and one row per range links it to
    the next, so no task sees all ids.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("text_key")]
    ranged = saved(docs.select(*KEY, "n_chars").distinct().repartitionByRange(*order)
                   .withColumn("part", F.spark_partition_id()), "document-order")
    this = F.struct(*KEY)
    heads = ranged.groupBy("part").agg(F.min(F.struct(
        F.col("doc_id").isNull(), -F.col("doc_id"), "text_key", this.alias("this")))["this"].alias("head"))
    parts = Window.partitionBy(F.lit(0)).orderBy("part")
    after = heads.select("part", F.coalesce(
        F.lead("head").over(parts), F.first("head").over(parts.rowsBetween(Window.unboundedPreceding, 0))).alias("after"))
    found = ranged.withColumn("next", F.lead(this).over(Window.partitionBy("part").orderBy(*order)))
    found = found.join(F.broadcast(after), "part").withColumn("next", F.coalesce("next", "after"))
    return found.select(*KEY, "n_chars", F.col("next.doc_id").alias("next_doc_id"),
                        F.col("next.text_key").alias("next_text_key"))


def _same(a: DataFrame, b: DataFrame, left: list[str], right: list[str]) -> Column:
    return a[left[0]].eqNullSafe(b[right[0]]) & (a[left[1]] == b[right[1]])


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of its edited text (its last half replaced by the beginning of
    the next document) and their likeness."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"),
                       F.length(text).cast("long").alias("n_chars"))
    order = saved(followers(docs), "document-order")
    # The beginning each document lends to the one before it.
    lent = order.select(F.col("next_doc_id").alias("doc_id"), F.col("next_text_key").alias("text_key"),
                        F.col("doc_id").alias("to_doc_id"), F.col("text_key").alias("to_text_key"),
                        F.floor(F.col("n_chars") / 2).cast("int").alias("size"))
    parts = (docs.join(lent, _same(docs, lent, KEY, KEY))
             .select("to_doc_id", "to_text_key", F.substring(docs["text"], F.lit(1), F.col("size")).alias("end")))
    begins = docs.select(*KEY, F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 2))
                                           .cast("int")).alias("begin"))
    edited = (begins.join(parts, _same(begins, parts, KEY, ["to_doc_id", "to_text_key"]))
              .select(*KEY, F.concat("begin", "end").alias("text"))
              .withColumn("edited_sha256", F.sha2("text", 256)))
    changed = saved(signatures(edited, [*KEY, "edited_sha256"]), "edited-samples")
    own = saved(signatures(docs, [*KEY, "n_chars"]), "samples")
    following = own.select(F.col("doc_id").alias("f_doc_id"), F.col("text_key").alias("f_text_key"),
                           F.col("samples").alias("next_samples"))
    changed = changed.select(F.col("doc_id").alias("e_doc_id"), F.col("text_key").alias("e_text_key"),
                             "edited_sha256", F.col("samples").alias("edited_samples"))
    places = order.select(F.col("doc_id").alias("o_doc_id"), F.col("text_key").alias("o_text_key"),
                          "next_doc_id", "next_text_key")
    out = own.join(changed, _same(own, changed, KEY, ["e_doc_id", "e_text_key"]))
    out = out.join(places, _same(out, places, KEY, ["o_doc_id", "o_text_key"]))
    out = out.join(following, _same(out, following, ["next_doc_id", "next_text_key"], ["f_doc_id", "f_text_key"]))
    result = out.select(
        *KEY, "n_chars", "edited_sha256", printed(F.col("samples")).alias("fingerprint"),
        printed(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"))
    rows = docs.groupBy(*KEY).agg(F.count("*").cast("int").alias("rows")).select(
        F.col("doc_id").alias("r_doc_id"), F.col("text_key").alias("r_text_key"), "rows")
    return (result.join(rows, _same(result, rows, KEY, ["r_doc_id", "r_text_key"]))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .drop("row", "rows", "text_key", "r_doc_id", "r_text_key"))
