"""Ingestion jobs: raw tables to clean, partitioned tables plus quarantine.

Each run writes a new committed version, so a rerun replaces what readers see
without appending and without deleting the previous files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.functions.periods import month_key
from kpiloom.functions.text import strip_spaces
from kpiloom.operators import bookings as bk
from kpiloom.operators.quality import clean_history
from kpiloom.operators.usage import clean_catalog
from kpiloom.session import new_work_dir
from kpiloom.sources.schemas import AGENT_DIRECTORY, AGENT_HISTORY, DEDUPLICATED_BOOKINGS, PREMIUM_BOOKINGS, REPORT_CATALOG
from kpiloom.sources.store import CommittedTable
from kpiloom.sources.tables import Inputs

CLEAN_BOOKINGS = T.StructType(PREMIUM_BOOKINGS.fields + [T.StructField("sale_month", T.IntegerType())])
QUARANTINED_BOOKINGS = T.StructType(PREMIUM_BOOKINGS.fields + [T.StructField("reason", T.StringType())])
QUARANTINED_DIRECTORY = AGENT_DIRECTORY


def bookings_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bookings (distinct valid rows, channel trimmed) by sale month; invalid rows quarantined.

    One hash shuffle brings the copies of a booking together; the write then rebalances
    the rows by month, so a large month spans several tasks.
    """
    out = out_dir or new_work_dir(spark, "bookings_ingest")
    tagged = Inputs(spark, base_dir).premium_bookings.withColumn("reason", bk.invalid_reason())
    clean = (tagged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("sale_month", month_key(F.col("sale_date")))
             .distinct()
             .withColumn("channel", strip_spaces("channel")))
    clean_table = CommittedTable(spark, f"{out}/bookings", CLEAN_BOOKINGS, partition_by=("sale_month",))
    CommittedTable(spark, f"{out}/quarantine", QUARANTINED_BOOKINGS).write(tagged.where(F.col("reason").isNotNull()))
    clean_table.write(clean)
    return clean_table.read().drop("sale_month")


def deduplicated_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every booking once, all rows kept as delivered, partitioned by sale month.

    This is the input the KPI jobs can read instead of the raw bookings (``bookings_table``):
    they then skip their own de-duplication shuffle and read only the months they need.
    Unlike the clean table it keeps rows with NULL amounts, which KPIs still count.
    """
    out = out_dir or new_work_dir(spark, "deduplicated_bookings")
    rows = (Inputs(spark, base_dir).premium_bookings
            .withColumn("sale_month", month_key(F.col("sale_date")))
            .distinct())
    table = CommittedTable(spark, out, DEDUPLICATED_BOOKINGS, partition_by=("sale_month",))
    table.write(rows)
    return table.read()


def clean_directory(directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one name per agent, quarantined rows of agents with conflicting names).

    Names are reduced to distinct (agent, trimmed name) pairs before they are counted,
    so an agent with very many entries is collapsed by the map-side partial step and no
    group's names are gathered into one list.
    """
    names = (directory.select("agent_id", strip_spaces("agent_name").alias("agent_name")).distinct()
             .groupBy("agent_id")
             .agg(F.count("agent_name").alias("_names"), F.min("agent_name").alias("agent_name")))
    conflicting = names.where(F.col("_names") >= 2).select("agent_id")
    clean = names.where(F.col("_names") <= 1).select("agent_id", "agent_name")
    quarantine = directory.join(conflicting, "agent_id", "left_semi")
    return clean, quarantine


def directory_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A one-name-per-agent lookup; agent ids with conflicting names are quarantined."""
    out = out_dir or new_work_dir(spark, "directory_ingest")
    clean, quarantine = clean_directory(Inputs(spark, base_dir).agent_directory)
    CommittedTable(spark, f"{out}/quarantine", QUARANTINED_DIRECTORY).write(quarantine)
    table = CommittedTable(spark, f"{out}/directory", AGENT_DIRECTORY)
    table.write(clean)
    return table.read()


def history_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly snapshots, one row per agent and month, partitioned by month."""
    out = out_dir or new_work_dir(spark, "history_ingest")
    table = CommittedTable(spark, f"{out}/history", AGENT_HISTORY, partition_by=("month_key",))
    table.write(clean_history(Inputs(spark, base_dir).agent_history))
    return table.read()


def report_catalog_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A report catalog with one listing per report id; surplus listings are quarantined unchanged."""
    out = out_dir or new_work_dir(spark, "report_catalog_ingest")
    clean, surplus = clean_catalog(Inputs(spark, base_dir).report_catalog)
    CommittedTable(spark, f"{out}/quarantine", REPORT_CATALOG).write(surplus)
    table = CommittedTable(spark, f"{out}/catalog", REPORT_CATALOG)
    table.write(clean)
    return table.read()
