"""Jobs over the stored KPI table: refreshes, derivation, backfill and checks.

The stored table is a ``CommittedTable`` partitioned by ``period_key``. Each refresh
reads the current version, writes a complete new version and commits it, so readers
see the old table until the new one is whole and no job overwrites files it reads.
Refreshes take ``as_of`` and ``mode`` as arguments and never read the wall clock
for periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import (BOOKING_KPIS, CHINESE_EXPORT, ENGLISH_LABELS, HEADCOUNT_KPI, SALES_CHANNELS,
                            SUPERVISOR_CHANNEL, SUPERVISOR_KPI, ExportLabels, UnitLabels)
from kpiloom.functions.periods import (is_day_key, key_of_day, key_of_month, lookback_month,
                                       month_spine, year_to_date_months)
from kpiloom.operators import mart, rollup
from kpiloom.plans.kpis import daily_kpi_rows, monthly_kpi_rows
from kpiloom.session import new_work_dir, run_timestamp
from kpiloom.sources.schemas import KPI_STORE, NAME_COLUMNS
from kpiloom.sources.store import CommittedTable
from kpiloom.sources.tables import Inputs, table_path


def open_store(spark: SparkSession, store_dir: str, seed_path: str | None = None) -> CommittedTable:
    """The stored KPI table at ``store_dir``; an empty store adopts ``seed_path`` as version 1.

    The table is partitioned by period and its commits can replace single periods: rows
    of a period never depend on other periods, so the evening refresh rewrites one
    month and the daily run one day, while a full rebuild replaces the whole table.
    """
    table = CommittedTable(spark, store_dir, KPI_STORE, partition_by=("period_key",),
                           part_column="period_key")
    if seed_path and not table.committed():
        table.adopt(seed_path)
    return table


def _store_for(spark: SparkSession, base_dir: str, store_dir: str | None, job: str) -> CommittedTable:
    return open_store(spark, store_dir or new_work_dir(spark, job), table_path(base_dir, "kpi_store"))


def monthly_slices(spark: SparkSession, months: list[int]) -> DataFrame:
    """Slices a monthly run recomputes: eleven KPIs per sales channel, supervisors once."""
    per_channel = mart.slice_keys(spark, SALES_CHANNELS, BOOKING_KPIS + (HEADCOUNT_KPI,), months)
    return per_channel.unionByName(mart.slice_keys(spark, [SUPERVISOR_CHANNEL], [SUPERVISOR_KPI], months))


def _monthly(t: Inputs, months: list[int], ts, labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    return monthly_kpi_rows(t.premium_bookings, t.agent_roster, t.agent_history, t.agent_directory,
                            t.branch_names, t.area_names, months, ts, deduplicated=t.deduplicated,
                            labels=labels)


def day_keys(store: DataFrame) -> list[int]:
    """Day-grain period keys present in the stored table (a handful of values)."""
    return sorted(r[0] for r in store.where(is_day_key(F.col("period_key")))
                  .select("period_key").distinct().collect())


def replace_day(table: CommittedTable, day_rows: DataFrame, as_of: date) -> None:
    """Commit the day's rows and retire every other stored day in the same commit."""
    day = key_of_day(as_of)
    retired = [k for k in day_keys(table.read()) if k != day]
    table.write_parts(day_rows, [str(day)] + [str(k) for k in retired])


def daily_kpis(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15),
               store_dir: str | None = None, bookings_table: str | None = None,
               labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Day rows for ``as_of``; the stored table loses every earlier day row and gains these."""
    t = Inputs(spark, base_dir, bookings_table)
    table = _store_for(spark, base_dir, store_dir, "kpi_store")
    day = daily_kpi_rows(t.premium_bookings, t.agent_directory, t.branch_names, t.area_names, as_of,
                         run_timestamp(), deduplicated=t.deduplicated, labels=labels)
    replace_day(table, day, as_of)
    return table.read().where(F.col("period_key") == key_of_day(as_of))


def incremental_refresh(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 2),
                        store_dir: str | None = None, bookings_table: str | None = None,
                        labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Evening refresh: recompute the lookback month once and replace its team slices.

    Only the lookback month's partition is rewritten: its rows outside the replaced
    slices are carried over, then the month is committed as one part.
    """
    t = Inputs(spark, base_dir, bookings_table)
    table = _store_for(spark, base_dir, store_dir, "kpi_store")
    month = lookback_month(as_of)
    fresh = _monthly(t, [month], run_timestamp(), labels)
    current = table.read().where(F.col("period_key") == month)
    table.write_parts(mart.replace_slices(current, monthly_slices(spark, [month]), fresh), [str(month)])
    return table.read()


def refresh_months(as_of: date, mode: str) -> list[int]:
    """Months a nightly run recomputes: the year so far (full) or the lookback month."""
    if mode == "full":
        return year_to_date_months(as_of)
    if mode == "lookback":
        return [lookback_month(as_of)]
    raise ValueError(f"mode must be 'full' or 'lookback', not {mode!r}")


def mart_base_rows(store: DataFrame) -> DataFrame:
    """Stored single-channel team rows of month grain: the input of every rebuild."""
    six_digits = ~is_day_key(F.col("period_key")) & (F.length(F.abs("period_key").cast("string")) == 6)
    return rollup.single_channel_team_rows(store).where(six_digits)


def kpi_mart_refresh(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15),
                     mode: str = "full", store_dir: str | None = None,
                     bookings_table: str | None = None, labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """The nightly mart: recomputed months and day, then totals, levels and combined channel.

    ``labels`` says how departments and teams are shown (such as ``config.CHINESE_LABELS``).
    """
    t = Inputs(spark, base_dir, bookings_table)
    table = _store_for(spark, base_dir, store_dir, "kpi_store")
    ts = run_timestamp()
    months = refresh_months(as_of, mode)
    # Recomputed months and the as-of day come from one pass over the bookings.
    fresh = monthly_kpi_rows(t.premium_bookings, t.agent_roster, t.agent_history, t.agent_directory,
                             t.branch_names, t.area_names, months, ts, day=as_of,
                             deduplicated=t.deduplicated, labels=labels)
    base = mart.replace_slices(mart_base_rows(table.read()), monthly_slices(spark, months), fresh)
    table.write(rollup.derive_levels(rollup.fill_leaderless(base, labels), ts))
    return table.read()


def mart_backfill_resume(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15),
                         first_month: int = 202301, store_dir: str | None = None,
                         months_per_pass: int = 12, bookings_table: str | None = None,
                         labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Monthly KPIs backfilled and committed month by month; a restart resumes.

    Pending months are computed in passes of ``months_per_pass`` months (one scan of
    the inputs per pass); each pass is written once and its months are committed
    together. Committed months are skipped on restart; a pass stopped mid-write was
    never committed, so its months are invisible and are computed again.
    """
    t = Inputs(spark, base_dir, bookings_table)
    table = CommittedTable(spark, store_dir or new_work_dir(spark, "kpi_backfill"), KPI_STORE,
                           partition_by=("period_key",), part_column="period_key")
    done = set(table.committed())
    pending = [m for m in month_spine(first_month, key_of_month(as_of)) if str(m) not in done]
    for i in range(0, len(pending), months_per_pass):
        chunk = pending[i:i + months_per_pass]
        table.write_parts(_monthly(t, chunk, run_timestamp(), labels), [str(m) for m in chunk])
    return table.read()


def legacy_mart_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between stored month rows and a fresh recomputation of those months.

    Both sides are single-channel team rows with leaderless labels applied, summed per
    unit, KPI and month (names matched NULL to NULL). One row per unit and KPI that is
    missing on a side or whose values differ, with both sides' row counts and values.
    """
    t = Inputs(spark, base_dir)
    stored = rollup.fill_leaderless(mart_base_rows(t.kpi_store))
    months = sorted(r["period_key"] for r in stored.select("period_key").distinct().collect())
    fresh = rollup.fill_leaderless(_monthly(t, months, run_timestamp()))
    return reconcile(stored, fresh)


def reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    key = ["channel", "level", *NAME_COLUMNS, "kpi", "period_key"]

    def side(df: DataFrame, p: str) -> DataFrame:
        return (df.groupBy(*key).agg(F.count(F.lit(1)).alias(f"{p}_rows"),
                                     F.sum("current_value").alias(f"{p}_current"),
                                     F.sum("prior_value").alias(f"{p}_prior"))
                .select(*[F.col(k).alias(f"{p}_{k}") for k in key], f"{p}_rows", f"{p}_current", f"{p}_prior"))

    s, f = side(stored, "s"), side(fresh, "f")
    joined = s.join(f, [F.col(f"s_{k}").eqNullSafe(F.col(f"f_{k}")) for k in key], "full")
    status = (F.when(F.col("f_rows").isNull(), F.lit("only_stored"))
              .when(F.col("s_rows").isNull(), F.lit("only_fresh"))
              .when(~F.col("s_current").eqNullSafe(F.col("f_current"))
                    | ~F.col("s_prior").eqNullSafe(F.col("f_prior")), F.lit("differs")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("status", *[F.coalesce(F.col(f"s_{k}"), F.col(f"f_{k}")).alias(k) for k in key],
                    F.col("s_rows").alias("stored_rows"), F.col("s_current").alias("stored_current"),
                    F.col("s_prior").alias("stored_prior"), F.col("f_rows").alias("fresh_rows"),
                    F.col("f_current").alias("fresh_current"), F.col("f_prior").alias("fresh_prior")))


# Read-only jobs over the stored table ---------------------------------------------

def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).kpi_store


def kpi_mart_derive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, levels and the combined channel derived from the stored team rows."""
    return rollup.kpi_mart_derive(_store(spark, base_dir), run_timestamp())


def purge_daily_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table without any day-grain row."""
    return mart.purge_daily_rows(_store(spark, base_dir))


def fill_leaderless(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table with leaderless placeholders on team-level rows."""
    return rollup.fill_leaderless(_store(spark, base_dir))


def combine_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined-channel rows rebuilt from both sales channels at every level."""
    return rollup.combine_channels(_store(spark, base_dir), run_timestamp())


def mart_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and combined rows that disagree with their parts."""
    return mart.mart_invariants(_store(spark, base_dir))


def kpi_yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change and growth of every stored row."""
    return mart.kpi_yoy_change(_store(spark, base_dir))


def mart_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows that occur more than once."""
    return mart.mart_duplicate_rows(_store(spark, base_dir))


def slice_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and processing-time span per stored slice."""
    return mart.slice_inventory(_store(spark, base_dir))


def kpi_wide_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table with one row per unit and period and a column pair per KPI."""
    return mart.kpi_wide_view(_store(spark, base_dir))


def mart_period_history(spark: SparkSession, base_dir: str, unit: dict[str, str | None] | None = None,
                        kpi: str | None = None) -> DataFrame:
    """Every stored period of each unit and KPI, or of those chosen, with month-over-month change."""
    return mart.mart_period_history(_store(spark, base_dir), unit, kpi)


def mart_label_export(spark: SparkSession, base_dir: str, labels: ExportLabels = CHINESE_EXPORT,
                      out_dir: str | None = None) -> DataFrame:
    """The stored table written under the labels and column names that existing reports read."""
    rows = mart.mart_label_export(_store(spark, base_dir), labels)
    table = CommittedTable(spark, out_dir or new_work_dir(spark, "mart_label_export"), rows.schema)
    table.write(rows)
    return table.read()
