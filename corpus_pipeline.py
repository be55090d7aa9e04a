"""From raw documents to packed training sequences, in five stages.

``run(spark, base_dir)`` applies ``STAGES`` to the documents table of a folder. Each stage takes the
session, the documents its predecessor kept and the folder, and returns a DataFrame that is written as
Parquet and read again for the next one. All but the last return the columns of the documents.

Documents are told apart by id and text together, so rows without an id and different texts of one id are
documents like any other. Repeated rows count as copies, and one of them stays. An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import packing, privacy, quality_model, simhash, suffix_index
from kpiloom.llm.shared import saved
from kpiloom.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_QUALITY = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.train(docs, spark.read.parquet(table_path(base_dir, "labels")), "quality")
    return quality_model.select(docs, model, MIN_QUALITY).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle=3, distance=2)
    first = saved(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row_key"))
                  .agg(F.count("*").alias("rows")), "first-documents")
    kept = keyed.join(first.where("rows = 1"), "row_key", "left_semi")
    repeated = first.where("rows > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more wherever they occur again; their first occurrence stays.

    A character of which only some bytes were cut goes as a whole.
    """
    found = suffix_index.deduplicate(docs, keep_first=True)
    kept = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(kept)
    return _measured(found.withColumn("text", text))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(privacy.redact(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
