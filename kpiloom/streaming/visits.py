"""Streaming jobs over arriving access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.operators.usage import parse_visits
from kpiloom.session import new_work_dir
from kpiloom.sources.schemas import VISIT_LOG
from kpiloom.sources.store import CommittedTable
from kpiloom.streaming.sinks import UpsertLog, batch_part, run_available, table_stream

REPORT_COUNTS = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("visits", T.LongType()),
])

HOURLY_USER_VISITS = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("visits", T.LongType()),
])


def visit_stream(spark: SparkSession, base_dir: str, max_files: int = 1000) -> DataFrame:
    """The access-log table of a data folder read as a stream of lines."""
    return table_stream(spark, base_dir, "visit_log", VISIT_LOG, max_files)


def running_visit_counts(lines: DataFrame) -> DataFrame:
    visits, _ = parse_visits(lines)
    return visits.groupBy("report_id").agg(F.count(F.lit(1)).alias("visits"))


def run_visit_counts(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Keep per-report counts current and quarantine malformed lines; returns the counts."""
    counts = UpsertLog(spark, f"{out_dir}/counts", REPORT_COUNTS, ("report_id",))
    run_available(running_visit_counts(lines), f"{out_dir}/_checkpoint_counts", "update", counts.write_batch)
    run_available(parse_visits(lines)[1], f"{out_dir}/_checkpoint_quarantine", "append",
                  path=f"{out_dir}/quarantine")
    return counts.read()


def streaming_visit_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running visit counts per report from the log as lines arrive."""
    out = out_dir or new_work_dir(spark, "streaming_visit_counts")
    return run_visit_counts(spark, visit_stream(spark, base_dir), out)


def hourly_user_visits(lines: DataFrame) -> DataFrame:
    """Visits per report, one-hour window of visit time and user."""
    visits, _ = parse_visits(lines)
    return (visits.groupBy("report_id", F.window("visited_at", "1 hour").alias("w"), "user_id")
            .agg(F.count(F.lit(1)).alias("visits"))
            .select("report_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "user_id", "visits"))


def run_hourly_visits(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Visits and distinct users per report and hour.

    Lines count whatever their delay. Each batch adds its visits per user to a ledger once,
    so no set of users has to stay in streaming state or fit in a row.
    """
    ledger = CommittedTable(spark, f"{out_dir}/hourly_users", HOURLY_USER_VISITS)

    def add(batch: DataFrame, batch_id: int) -> None:
        if batch_part(batch_id) not in ledger.committed():
            ledger.write(hourly_user_visits(batch), part=batch_part(batch_id))
            ledger.compact_singles(50)

    run_available(lines, f"{out_dir}/_checkpoint", "append", add)
    return (ledger.read().groupBy("report_id", "window_start", "window_end")
            .agg(F.sum("visits").alias("visits"), F.count_distinct("user_id").alias("users")))


def streaming_hourly_visits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly visits per report from the log as a stream with late lines."""
    out = out_dir or new_work_dir(spark, "streaming_hourly_visits")
    return run_hourly_visits(spark, visit_stream(spark, base_dir), out)
