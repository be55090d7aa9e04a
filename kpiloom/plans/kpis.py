"""KPI plans: team rows of the monthly and daily runs and the single-KPI reports.

A monthly run computes every KPI of every requested month, for both sales channels
and both comparison sides, from one scan of the bookings, one of the roster and one
of the snapshot history; names are joined once per team row before the KPIs are
unpivoted, so the directory join sees a tenth of the output rows.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import (BAND_UPPER, ENGLISH_LABELS, PREMIUM_BAND_LOWER, SALES_CHANNELS,
                            SUPERVISOR_CHANNEL, SUPERVISOR_KPI, UnitLabels)
from kpiloom.functions.periods import (day_period, month_end, month_period, month_start,
                                       opening_period, year_to_date_months)
from kpiloom.operators import measures
from kpiloom.operators.naming import team_unit_names as _team_unit_names
from kpiloom.operators.naming import with_org_names, with_team_names
from kpiloom.session import run_timestamp
from kpiloom.sources.schemas import MEASURE
from kpiloom.sources.tables import Inputs


def team_kpi_rows(named: DataFrame, processed_at: Column) -> DataFrame:
    """Unpivot a named team frame (with a ``measures`` array) into stored KPI rows."""
    return (named.select("channel", "period_key", "branch_name", "area_name", "dept_name", "team_name",
                         F.inline("measures"))
            .select("channel", F.lit("team").alias("level"), "branch_name", "area_name", "dept_name",
                    "team_name", "kpi", "period_key",
                    F.col("current_value").cast(MEASURE).alias("current_value"),
                    F.col("prior_value").cast(MEASURE).alias("prior_value"),
                    processed_at.alias("processed_at")))


def supervisor_kpi_rows(history: DataFrame, branches: DataFrame, areas: DataFrame, months: list[int],
                        processed_at: Column) -> DataFrame:
    """Supervisor headcount rows of the stored table (one channel label, stored unit names)."""
    counts = with_org_names(measures.supervisor_counts(history, months), branches, areas)
    return counts.select(F.lit(SUPERVISOR_CHANNEL).alias("channel"), F.lit("team").alias("level"),
                         "branch_name", "area_name", "dept_name", "team_name",
                         F.lit(SUPERVISOR_KPI).alias("kpi"), "period_key",
                         F.col("current_value").cast(MEASURE).alias("current_value"),
                         F.col("prior_value").cast(MEASURE).alias("prior_value"),
                         processed_at.alias("processed_at"))


def monthly_kpi_rows(bookings: DataFrame, roster: DataFrame, history: DataFrame, directory: DataFrame,
                     branches: DataFrame, areas: DataFrame, months: list[int], processed_at: Column,
                     channels=SALES_CHANNELS, null_safe: bool = False,
                     deduplicated: bool = False, day: date | None = None,
                     labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """All twelve KPIs per team for each month, beside the whole same month a year earlier.

    With ``day``, the ten booking KPIs of that day (beside the same day a year earlier)
    come from the same pass over the bookings, keyed by the day's ``yyyyMMdd``.
    """
    booking_periods = [month_period(m) for m in months] + ([day_period(day)] if day else [])
    opening_periods = [opening_period(m) for m in months]
    team = measures.booking_team_measures(
        measures.tagged_sales(bookings, booking_periods, channels, deduplicated), null_safe=null_safe)
    if months:
        team = team.unionByName(measures.headcount_team_measures(roster, opening_periods, channels, null_safe))
    rows = team_kpi_rows(with_team_names(team, directory, branches, areas, labels), processed_at)
    if not months:
        return rows
    return rows.unionByName(supervisor_kpi_rows(history, branches, areas, months, processed_at))


def daily_kpi_rows(bookings: DataFrame, directory: DataFrame, branches: DataFrame, areas: DataFrame,
                   as_of: date, processed_at: Column, channels=SALES_CHANNELS,
                   null_safe: bool = False, deduplicated: bool = False,
                   labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Ten booking KPIs per team for one day beside the same calendar day a year earlier."""
    team = measures.booking_team_measures(
        measures.tagged_sales(bookings, [day_period(as_of)], channels, deduplicated), null_safe=null_safe)
    return team_kpi_rows(with_team_names(team, directory, branches, areas, labels), processed_at)


def yoy_gross_rows(bookings: DataFrame, directory: DataFrame, branches: DataFrame, areas: DataFrame,
                   month: int, channel: str, null_safe: bool = False) -> DataFrame:
    """Banded gross premium per named team for a month beside the same month a year earlier."""
    team = measures.booking_team_measures(
        measures.tagged_sales(bookings, [month_period(month)], [channel]),
        null_safe=null_safe, kpis=("gross_premium",))
    named = with_team_names(team, directory, branches, areas)
    m = F.col("measures")[0]
    return named.select("channel", "branch_name", "area_name", "dept_name", "team_name",
                        m["current_value"].alias("current_value"), m["prior_value"].alias("prior_value"))


# Jobs over a data folder -----------------------------------------------------------

def monthly_kpis(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15),
                 bookings_table: str | None = None, labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Team rows of all twelve KPIs for every month of as_of's year so far."""
    t = Inputs(spark, base_dir, bookings_table)
    return monthly_kpi_rows(t.premium_bookings, t.agent_roster, t.agent_history, t.agent_directory,
                            t.branch_names, t.area_names, year_to_date_months(as_of), run_timestamp(),
                            deduplicated=t.deduplicated, labels=labels)


def yoy_gross_by_team(spark: SparkSession, base_dir: str, month: int = 202506,
                      channel: str = "YX") -> DataFrame:
    """Gross premium per named team for a month and a year earlier; NULL keys never pair."""
    t = Inputs(spark, base_dir)
    return yoy_gross_rows(t.premium_bookings, t.agent_directory, t.branch_names, t.area_names, month, channel)


def yoy_gross_by_team_null_safe(spark: SparkSession, base_dir: str, month: int = 202506,
                                channel: str = "YX") -> DataFrame:
    """As yoy_gross_by_team, but a team key holding NULLs pairs with itself."""
    t = Inputs(spark, base_dir)
    return yoy_gross_rows(t.premium_bookings, t.agent_directory, t.branch_names, t.area_names, month,
                          channel, null_safe=True)


def team_premium(spark: SparkSession, base_dir: str, channel: str = "YX",
                 start: date = date(2025, 6, 1), end: date = date(2025, 6, 30),
                 lo: Decimal = PREMIUM_BAND_LOWER, hi: Decimal = BAND_UPPER) -> DataFrame:
    """Gross and standard premium per team for a channel and date range.

    Only agents whose standard premium lies from ``lo`` to ``hi`` count.
    """
    return measures.team_premium(Inputs(spark, base_dir).premium_bookings, channel, start, end, lo, hi)


def producer_bands(spark: SparkSession, base_dir: str, channel: str = "YX",
                   start: date = date(2025, 6, 1), end: date = date(2025, 6, 30)) -> DataFrame:
    """Agents per team at or above each production threshold."""
    return measures.producer_bands(Inputs(spark, base_dir).premium_bookings, channel, start, end)


def opening_headcount(spark: SparkSession, base_dir: str, channel: str = "YX",
                      day: date = date(2025, 6, 1)) -> DataFrame:
    """Agents on the books per team on one day."""
    return measures.opening_headcount(Inputs(spark, base_dir).agent_roster, channel, day)


def tenure_band_headcount(spark: SparkSession, base_dir: str, day: date = date(2025, 6, 1)) -> DataFrame:
    """Agents on the books per team and tenure band on one day."""
    return measures.tenure_band_headcount(Inputs(spark, base_dir).agent_roster, day)


def supervisor_headcount(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Supervisor-grade snapshot rows per named unit, month and a year earlier."""
    t = Inputs(spark, base_dir)
    return measures.supervisor_headcount(t.agent_history, t.branch_names, t.area_names, month)


def headcount_flow(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Opening, joiners, leavers and closing headcount per team for a month."""
    return measures.headcount_flow(Inputs(spark, base_dir).agent_roster, month_start(month), month_end(month))


def team_unit_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display names of every team key seen in the bookings."""
    t = Inputs(spark, base_dir)
    return _team_unit_names(t.premium_bookings, t.agent_directory, t.branch_names, t.area_names)

