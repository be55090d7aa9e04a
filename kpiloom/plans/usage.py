"""Report-usage jobs: usage file, categorised directory, log parsing and usage analytics."""

from __future__ import annotations

import os
import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.operators import approx, usage
from kpiloom.session import new_work_dir
from kpiloom.sources.schemas import REPORT_CATALOG, VISIT_LOG
from kpiloom.sources.store import WHOLE, CommittedTable
from kpiloom.sources.tables import Inputs
from kpiloom.sources.text import write_lines

DEFAULT_PATTERN = "2025"

REPORT_USAGE = T.StructType(REPORT_CATALOG.fields + [T.StructField("visits", T.LongType())])

PARSED_VISITS = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("visited_at", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("extra", T.StringType()),
    T.StructField("visit_date", T.DateType()),
])


def report_usage(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN,
                 out_dir: str | None = None) -> DataFrame:
    """Visits per catalogued report for matching log lines, plus the ``##`` usage file.

    The rows are written once; the usage file (one unquoted ``report_id##title##visits`` line
    per report, in catalog order) is written from them. Each run adds a version of both, which readers
    see once both are complete; ``usage_file_path`` gives the newest file.
    """
    t = Inputs(spark, base_dir)
    out = out_dir or new_work_dir(spark, "report_usage")
    version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = f"{out}/table/{version}"
    usage.report_usage(t.visit_log, t.report_catalog, pattern).write.parquet(path)
    rows = spark.read.schema(REPORT_USAGE).parquet(path)
    write_lines(usage.usage_lines(rows), f"{out}/usage_file/{version}")
    CommittedTable(spark, f"{out}/table", REPORT_USAGE).adopt(path)
    return rows


def usage_file_path(spark: SparkSession, out_dir: str) -> str:
    """The usage file that the last complete ``report_usage`` run wrote to ``out_dir``."""
    path = CommittedTable(spark, f"{out_dir}/table", REPORT_USAGE).committed()[WHOLE]
    return f"{out_dir}/usage_file/{os.path.basename(path)}"


def report_directory(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN,
                     out_dir: str | None = None) -> DataFrame:
    """The categorised report directory, written as one table ordered by entry position.

    Each run into ``out_dir`` replaces the version that readers see.
    """
    t = Inputs(spark, base_dir)
    rows = usage.report_directory(usage.report_usage(t.visit_log, t.report_catalog, pattern), t.category_rules)
    out = out_dir or new_work_dir(spark, "report_directory")
    table = CommittedTable(spark, f"{out}/directory", rows.schema)
    table.write(rows.orderBy("entry_pos"))
    return table.read()


def visit_log_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed visit records, partitioned by visit date, with malformed lines quarantined.

    Each run into ``out_dir`` replaces the version that readers see.
    """
    visits, quarantine = usage.parse_visits(Inputs(spark, base_dir).visit_log)
    out = out_dir or new_work_dir(spark, "visit_log_parse")
    table = CommittedTable(spark, f"{out}/visits", PARSED_VISITS, partition_by=("visit_date",))
    table.write(visits.withColumn("visit_date", F.to_date("visited_at")))
    _quarantine(spark, out).write(quarantine)
    return table.read().drop("visit_date")


def _quarantine(spark: SparkSession, out_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{out_dir}/quarantine", VISIT_LOG)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines of the last ``visit_log_parse`` run into ``out_dir``."""
    return _quarantine(spark, out_dir).read()


def visit_counts(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Lines per report id among lines holding the pattern, catalogued or not."""
    return usage.visit_counts(Inputs(spark, base_dir).visit_log, pattern)


def uncatalogued_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visited report ids missing from the catalog, with their visit counts."""
    t = Inputs(spark, base_dir)
    return usage.uncatalogued_reports(t.visit_log, t.report_catalog)


def unvisited_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued reports never visited in the whole log."""
    t = Inputs(spark, base_dir)
    return usage.unvisited_reports(t.visit_log, t.report_catalog)


def uncategorised_reports(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Used reports that no category keyword catches."""
    t = Inputs(spark, base_dir)
    return usage.uncategorised_reports(usage.report_usage(t.visit_log, t.report_catalog, pattern),
                                       t.category_rules)


def category_keyword_candidates(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Words that could become keywords, with the reports each would bring into the directory."""
    t = Inputs(spark, base_dir)
    return usage.category_keyword_candidates(usage.report_usage(t.visit_log, t.report_catalog, pattern), t.category_rules)


def multi_category_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued reports listed under two or more categories."""
    t = Inputs(spark, base_dir)
    return usage.multi_category_reports(t.report_catalog, t.category_rules)


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report ids listed more than once in the catalog, with their titles."""
    return usage.catalog_conflicts(Inputs(spark, base_dir).report_catalog)


def daily_report_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and distinct visitors per report and day."""
    return usage.daily_report_visits(usage.visit_records(Inputs(spark, base_dir).visit_log))


def report_distinct_users(spark: SparkSession, base_dir: str, start: date = date(2025, 1, 1),
                          end: date = date(2025, 6, 30)) -> DataFrame:
    """Visits and distinct users per report in a date range."""
    return usage.report_distinct_users(usage.visit_records(Inputs(spark, base_dir).visit_log), start, end)


def user_report_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: visits, reports used, first and last visit and active days."""
    return usage.user_report_activity(usage.visit_records(Inputs(spark, base_dir).visit_log))


def report_usage_trend(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """Monthly visits per report beside the same month a year earlier."""
    return usage.report_usage_trend(usage.visit_records(Inputs(spark, base_dir).visit_log), year)


def top_reports_per_category(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The five most visited reports of each directory category."""
    t = Inputs(spark, base_dir)
    entries = usage.directory_entries(usage.report_usage(t.visit_log, t.report_catalog, pattern),
                                      t.category_rules)
    return usage.top_reports_per_category(entries)


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per report, exact visits."""
    return approx.approx_distinct_users(usage.visit_records(Inputs(spark, base_dir).visit_log))


def approx_top_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most visited report ids from bounded-memory heavy-hitter summaries."""
    return approx.approx_top_reports(Inputs(spark, base_dir).visit_log)


def category_monthly_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per directory category and month over the whole log."""
    t = Inputs(spark, base_dir)
    return usage.category_monthly_visits(usage.visit_records(t.visit_log), t.report_catalog, t.category_rules)


def related_reports(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """For each catalogued report, the others whose users overlap most with its own."""
    t = Inputs(spark, base_dir)
    return usage.related_reports(usage.visit_records(t.visit_log), t.report_catalog, top)
