"""Streaming jobs over arriving premium bookings.

Re-sent copies of a booking can arrive at any distance, so "count once" needs every
booking id seen so far. Instead of streaming state that would hold every id forever,
the ids live in ledgers: committed Parquet tables partitioned by sale month, which a
micro-batch anti-joins only in the months it touches. Sinks are idempotent per batch
id, so a restarted query neither loses nor double-counts a booking.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.config import SALES_CHANNELS
from kpiloom.functions.periods import key_of_day, month_key, same_day_prior_year
from kpiloom.functions.text import strip_spaces
from kpiloom.operators import bookings as bk
from kpiloom.plans.ingest import CLEAN_BOOKINGS, QUARANTINED_BOOKINGS
from kpiloom.plans.kpis import daily_kpi_rows
from kpiloom.plans.mart import open_store, replace_day
from kpiloom.session import new_work_dir, run_timestamp
from kpiloom.sources.schemas import DEDUPLICATED_BOOKINGS, MEASURE, MONEY, PREMIUM_BOOKINGS, TEAM_KEY
from kpiloom.sources.store import CommittedTable
from kpiloom.sources.tables import Inputs, table_path
from kpiloom.streaming.sinks import KeyedLedger, UpsertLog, batch_part, run_available, table_stream

TEAM_MONTH_TOTALS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("dept_leader_id", T.LongType()),
    T.StructField("team_leader_id", T.LongType()),
    T.StructField("month_key", T.IntegerType()),
    T.StructField("gross_premium", MEASURE),
    T.StructField("standard_premium", MEASURE),
    T.StructField("bookings", T.LongType()),
])



def booking_stream(spark: SparkSession, base_dir: str, max_files: int = 1000) -> DataFrame:
    """The bookings table of a data folder read as a stream."""
    return table_stream(spark, base_dir, "premium_bookings", PREMIUM_BOOKINGS, max_files)


# Team totals -----------------------------------------------------------------------

# A sales booking reduced to what team totals need, with its sale month.
TEAM_BOOKING = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("dept_leader_id", T.LongType()),
    T.StructField("team_leader_id", T.LongType()),
    T.StructField("gross_premium", MONEY),
    T.StructField("standard_premium", MONEY),
    T.StructField("month_key", T.IntegerType()),
])
TOTALS_KEY = ("channel", *TEAM_KEY, "month_key")


def team_bookings(stream: DataFrame) -> DataFrame:
    """Sales-channel bookings with a sale date, projected for team totals."""
    return (stream.where(F.col("sale_date").isNotNull())
            .select("booking_id", strip_spaces("channel").alias("channel"), *TEAM_KEY,
                    "gross_premium", "standard_premium", month_key(F.col("sale_date")).alias("month_key"))
            .where(F.col("channel").isin(*SALES_CHANNELS)))


def add_to_totals(current: DataFrame, new_bookings: DataFrame) -> DataFrame:
    """Totals of the keys the new bookings touch: their current totals plus the new amounts."""
    delta = (new_bookings.groupBy(*TOTALS_KEY)
             .agg(F.sum("gross_premium").alias("gross_premium"), F.sum("standard_premium").alias("standard_premium"),
                  F.count(F.lit(1)).alias("bookings")))
    touched = current.join(delta.select(*[F.col(k).alias(f"_{k}") for k in TOTALS_KEY]),
                           [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in TOTALS_KEY], "left_semi")
    return (touched.unionByName(delta, allowMissingColumns=True)
            .groupBy(*TOTALS_KEY)
            .agg(F.coalesce(F.sum("gross_premium"), F.lit(0)).cast(MEASURE).alias("gross_premium"),
                 F.coalesce(F.sum("standard_premium"), F.lit(0)).cast(MEASURE).alias("standard_premium"),
                 F.sum("bookings").alias("bookings")))


def run_team_totals(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Keep team totals current per micro-batch; returns the result table.

    Each batch's bookings are merged into a booking ledger (new booking ids only, however
    late their copies come), and the new bookings' amounts are added to the totals of the
    keys they touch, which are upserted. Both steps are idempotent per batch id.
    """
    ledger = KeyedLedger(spark, f"{out_dir}/ledger", TEAM_BOOKING, month="month_key")
    totals = UpsertLog(spark, f"{out_dir}/totals", TEAM_MONTH_TOTALS, TOTALS_KEY, partition_by=("month_key",))

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.merge(team_bookings(batch), batch_id)
        months = [r[0] for r in fresh.select("month_key").distinct().collect()]
        current = totals.read().where(F.col("month_key").isin(months))
        totals.write_batch(add_to_totals(current, fresh), batch_id)

    run_available(stream, f"{out_dir}/_checkpoint", "append", update)
    return totals.read()


def streaming_team_premium(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-team monthly premium totals kept current as bookings arrive."""
    out = out_dir or new_work_dir(spark, "streaming_team_premium")
    return run_team_totals(spark, booking_stream(spark, base_dir), out)


# Booking ledger --------------------------------------------------------------------

class BookingLedger:
    """Clean bookings keyed by booking id, merged batch by batch (insert if new).

    Rows that cannot be placed in a period or summed go to a quarantine table instead.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.clean = KeyedLedger(spark, f"{out_dir}/bookings", CLEAN_BOOKINGS)
        self.quarantine = CommittedTable(spark, f"{out_dir}/quarantine", QUARANTINED_BOOKINGS)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            clean, bad = bk.split_valid(batch)
            if batch_part(batch_id) not in self.quarantine.committed():
                self.quarantine.write(bad, part=batch_part(batch_id))
                self.quarantine.compact_singles(50)
            self.clean.merge(clean.withColumn("sale_month", month_key(F.col("sale_date"))), batch_id)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        return self.clean.read().drop("sale_month")


def streaming_booking_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the booking stream into a clean table keyed by booking id."""
    out = out_dir or new_work_dir(spark, "streaming_booking_upsert")
    ledger = BookingLedger(spark, out)
    run_available(booking_stream(spark, base_dir), f"{out}/_checkpoint", "append", ledger.merge)
    return ledger.read()


# Late-booking alerts ---------------------------------------------------------------

LATE_ALERT = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("lag_days", T.IntegerType()),
    T.StructField("gross_premium", MONEY),
    T.StructField("sale_month", T.IntegerType()),
])


def late_alerts(rows: DataFrame, days: int = 2) -> DataFrame:
    """Alert rows for bookings recorded after their sale month's last evening refresh."""
    booked_day = F.to_date("booked_at")
    return (rows.where(F.col("sale_date").isNotNull())
            .where(booked_day > bk.refresh_cutoff(F.col("sale_date"), days))
            .select("booking_id", "agent_id", "sale_date", "booked_at",
                    F.datediff(booked_day, F.col("sale_date")).alias("lag_days"), "gross_premium",
                    month_key(F.col("sale_date")).alias("sale_month")))


def run_late_alerts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Append one alert per late booking to the alert table; a replayed batch adds nothing new."""
    alerts = KeyedLedger(spark, f"{out_dir}/alerts", LATE_ALERT)
    run_available(stream, f"{out_dir}/_checkpoint", "append",
                  lambda batch, batch_id: alerts.merge(late_alerts(batch), batch_id))
    return alerts.read().drop("sale_month")


def streaming_late_booking_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise one alert per booking that arrives after its month was last recomputed."""
    out = out_dir or new_work_dir(spark, "streaming_late_booking_alerts")
    return run_late_alerts(spark, booking_stream(spark, base_dir), out)


# Intraday KPIs ---------------------------------------------------------------------

def streaming_daily_kpis(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15),
                         out_dir: str | None = None) -> DataFrame:
    """Intraday team KPIs of ``as_of``; the stored day rows are replaced on every update.

    Only bookings of the day and of its prior-year date are kept in a small ledger; each
    batch merges its new bookings, recomputes the day's team rows from the ledger and
    commits a new stored table.
    """
    out = out_dir or new_work_dir(spark, "streaming_daily_kpis")
    t = Inputs(spark, base_dir)
    store = open_store(spark, f"{out}/kpi_store", table_path(base_dir, "kpi_store"))
    # Bookings without an amount stay: the daily KPIs count their agents.
    ledger = KeyedLedger(spark, f"{out}/ledger", DEDUPLICATED_BOOKINGS)
    days = [d for d in (as_of, same_day_prior_year(as_of)) if d is not None]

    def update(batch: DataFrame, batch_id: int) -> None:
        ledger.merge(batch.where(F.col("sale_date").isin(*days))
                     .withColumn("sale_month", month_key(F.col("sale_date"))), batch_id)
        day = daily_kpi_rows(ledger.read(), t.agent_directory, t.branch_names, t.area_names, as_of,
                             run_timestamp(), deduplicated=True)
        replace_day(store, day, as_of)

    run_available(booking_stream(spark, base_dir), f"{out}/_checkpoint", "append", update)
    return store.read().where(F.col("period_key") == key_of_day(as_of))

