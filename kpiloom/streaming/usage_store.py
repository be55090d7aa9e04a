"""A stored monthly usage table fed by access-log text files, each merged once.

The log server rotates its files, so counts have to outlive them. A run hands the files delivered so far to a
stream that stops when it has read them all. Spark's checkpoint remembers the names of files already read, so a run
costs only the new ones. Each batch is reduced to one row per report and month before it is stored, and is
stored under its batch number: after a stop, the repeated batch finds itself stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.functions.periods import month_key
from kpiloom.operators.usage import parse_visits
from kpiloom.sources.schemas import VISIT_LOG
from kpiloom.sources.store import CommittedTable
from kpiloom.streaming.sinks import batch_part, run_available

MONTHLY_USAGE = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("month_key", T.IntegerType()),
    T.StructField("visits", T.LongType()),
    T.StructField("last_visit", T.TimestampNTZType()),
])
# Spark forgets, and then skips, files much older than the newest one. Late deliveries must count, too.
MAX_FILE_AGE = "36500d"


def monthly_usage(visits: DataFrame) -> DataFrame:
    """Visits and latest visit per report and month of the visit."""
    return (visits.groupBy("report_id", month_key(F.to_date("visited_at")).alias("month_key"))
            .agg(F.count("*").alias("visits"), F.max("visited_at").alias("last_visit")))


def merge_log_files(spark: SparkSession, log_dir: str, store_dir: str, max_files: int = 1000) -> DataFrame:
    """Merge the text files of ``log_dir`` that no run has merged before; returns the stored table.

    Files count by name, whatever folder below ``log_dir`` they are in. Lines that don't parse go to a quarantine
    table (``quarantined_lines``). Readers see whole batches only.
    """
    counts = CommittedTable(spark, f"{store_dir}/monthly_usage", MONTHLY_USAGE)
    rejected = _quarantine(spark, store_dir)
    lines = (spark.readStream.schema("value string").option("maxFilesPerTrigger", max_files)
             .option("fileNameOnly", True).option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", True)
             .text(log_dir).withColumnRenamed("value", "line"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        visits, quarantine = parse_visits(batch)
        # The counts come last: a batch whose counts are stored is complete.
        for table, rows in ((rejected, quarantine), (counts, monthly_usage(visits))):
            if batch_part(batch_id) not in table.committed():
                table.write(rows, part=batch_part(batch_id))
                table.compact_singles(50)

    run_available(lines, f"{store_dir}/_checkpoint", "append", merge)
    return stored_usage(spark, store_dir)


def stored_usage(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored table: one row per report and month with a visit."""
    parts = CommittedTable(spark, f"{store_dir}/monthly_usage", MONTHLY_USAGE).read()
    return parts.groupBy("report_id", "month_key").agg(F.sum("visits").alias("visits"), F.max("last_visit").alias("last_visit"))


def _quarantine(spark: SparkSession, store_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{store_dir}/quarantine", VISIT_LOG)


def quarantined_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines of the merged files that don't parse."""
    return _quarantine(spark, store_dir).read()
