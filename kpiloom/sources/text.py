"""Plain-text sources and sinks: log lines and ``##``-delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.functions.text import FIELD_SEP

USAGE_FILE = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("visits", T.LongType()),
])


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines as a single ``line`` column; nothing is inferred or split."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """A report catalog from ``report_id##title`` lines, numbered from 1 in file order.

    Empty lines are left out but keep their number; a line without a title gets NULL.
    Lines are numbered within each split of the files, then shifted by the splits before it.
    """
    lines = spark.read.text(path).select(
        "value", F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_pos"))
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("split").agg(F.count("*").alias("n")).select(
        "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("split").orderBy("read_pos"))
    fields = F.split("value", FIELD_SEP, 2)
    return (lines.withColumn("within", within).join(offsets, "split").where(F.length("value") > 0)
            .select((F.col("offset") + F.col("within")).cast("int").alias("catalog_pos"),
                    F.get(fields, 0).alias("report_id"), F.get(fields, 1).alias("title")))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as raw text lines: no quoting, no escaping.

    The frame's order is kept: Spark writes a sorted frame as part files in order.
    """
    lines.write.text(path)


def read_usage_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``report_id##title##visits`` usage file.

    The id is the first field and the count the last, so a title holding the
    separator stays whole.
    """
    line = F.col("value")
    first_sep = F.locate(FIELD_SEP, line)
    last_sep = F.length(line) - F.locate(FIELD_SEP[::-1], F.reverse(line))
    return spark.read.text(path).select(
        F.substring_index(line, FIELD_SEP, 1).alias("report_id"),
        F.substring(line, first_sep + 2, last_sep - first_sep - 2).alias("title"),
        F.substring_index(line, FIELD_SEP, -1).cast("bigint").alias("visits"))
