"""Ready-made runs of the operators over the tables of a folder.

Each function takes the session and a folder with Parquet tables (``documents``, ``labels``,
``pages``) and returns its report as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import (archives, filter_audit, lexicon, line_frequency, minmax, packing, privacy,
                         quality_model, simhash, suffix_index, toxicity, weighted_samples)
from kpiloom.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document: counts, a digest of the pattern matches, and all spans."""
    return privacy.annotate(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_frequency_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base quality measures of every document, and whether it is kept once boilerplate is removed."""
    return line_frequency.judge(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, held_out = _table(spark, base_dir, "documents"), _remainder(5) == 0
    model = quality_model.train(docs, _table(spark, base_dir, "labels").where(~held_out), "quality")
    return _judged(quality_model.score(docs, model), held_out)


def tokenizer_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs, path = _table(spark, base_dir, "documents"), _vocabulary(tokenizer_dir)
    encoded = lexicon.encode(docs, path, lexicon.build(docs, path))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, held_out = _table(spark, base_dir, "documents"), _remainder(4) == 2
    model = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out), "toxic")
    return _judged(toxicity.score(docs, model), held_out)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes that occur more than once in the corpus."""
    found = suffix_index.deduplicate(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def weighted_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them, and how alike they are."""
    return weighted_samples.with_edits(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, base_dir, "documents"), _vocabulary(tokenizer_dir))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to ZIP-packaged web archives and read back from them."""
    return archives.read(archives.write(_table(spark, base_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of applying them."""
    return filter_audit.audit(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by sharing four fifths of their 4-word shingles."""
    return minmax.near_duplicates(_table(spark, base_dir, "documents"))
