"""Team measures: banded premiums, producer bands and headcounts.

All measures of all requested periods, both comparison sides and every channel are
computed from one scan of each fact table: facts are tagged with the
``(period_key, side)`` spans they fall in, summed per agent, then aggregated per team
with conditional aggregates.

Year-over-year pairing uses a grouping key instead of a full outer join: rows pair
when their team key is complete, and a key holding a NULL gets the side as an extra
group key, so its current and prior rows stay apart exactly as an ``=`` join would
keep them. With ``null_safe=True`` NULL keys pair with themselves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.config import (BAND_UPPER, HEADCOUNT_KPI, PREMIUM_BAND_LOWER, PRODUCER_BANDS,
                            SALES_CHANNELS, SUPERVISOR_CHANNEL, SUPERVISOR_GRADES, ProducerBand)
from kpiloom.functions.periods import CURRENT, PRIOR, Period, period_tags, span_months, spans_filter
from kpiloom.functions.text import rstrip_spaces, strip_spaces
from kpiloom.operators.bookings import distinct_bookings
from kpiloom.operators.naming import with_org_names
from kpiloom.sources.schemas import MEASURE, TEAM_KEY


def _dec(v) -> Column:
    return F.lit(Decimal(v))


def in_band(value: Column, lower, upper=BAND_UPPER) -> Column:
    """Inclusive band test; a NULL value is never in band."""
    return value.between(_dec(lower), _dec(upper))


def pairing_tag(keys=TEAM_KEY, null_safe: bool = False) -> Column:
    """Extra group key that keeps the two sides of a NULL-holding key apart."""
    if null_safe:
        return F.lit(None).cast("string")
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else (any_null | c)
    return F.when(any_null, F.col("side"))


def tagged_sales(bookings: DataFrame, periods: list[Period], channels=SALES_CHANNELS,
                 deduplicated: bool = False) -> DataFrame:
    """Sales-channel bookings tagged with every (period_key, side) span holding their sale date.

    The literal date ranges go into the scan filter, so Parquet skips row groups
    outside the requested spans; copies of a booking collapse after the filter. A
    table partitioned by ``sale_month`` is also pruned to the months of the spans.
    """
    d = F.col("sale_date")
    if "sale_month" in bookings.columns:
        bookings = bookings.where(F.col("sale_month").isin(*span_months(periods)))
    rows = (bookings
            .where(spans_filter(d, periods))
            .select("booking_id", "agent_id", strip_spaces("channel").alias("channel"), *TEAM_KEY,
                    "sale_date", "gross_premium", "standard_premium")
            .where(F.col("channel").isin(*channels)))
    if not deduplicated:
        rows = distinct_bookings(rows)
    return (rows.withColumn("tag", F.explode(period_tags(d, periods)))
            .select("*", "tag.period_key", "tag.side").drop("tag"))


def agent_production(rows: DataFrame, by) -> DataFrame:
    """Per-agent sums of non-null gross and standard premium within ``by``."""
    return (rows.groupBy(*by, "agent_id")
            .agg(F.sum("gross_premium").alias("agent_gross"),
                 F.sum("standard_premium").alias("agent_standard")))


def _sum_dec(c: Column) -> Column:
    return F.coalesce(F.sum(c), _dec(0)).cast(MEASURE)


def _count_dec(c: Column) -> Column:
    return F.count_if(c).cast(MEASURE)


def booking_team_measures(tagged: DataFrame, lo=PREMIUM_BAND_LOWER, hi=BAND_UPPER,
                          bands: tuple[ProducerBand, ...] = PRODUCER_BANDS,
                          null_safe: bool = False, kpis=None) -> DataFrame:
    """Per channel, period and team: banded premiums and producer-band counts, both sides.

    Output: ``channel, period_key, <team key>, measures`` where ``measures`` is an array
    of ``struct(kpi, current_value, prior_value)`` for gross_premium, standard_premium
    and every producer band (or only ``kpis``). A side with no rows gives 0.
    """
    agents = agent_production(tagged, ["channel", "period_key", "side", *TEAM_KEY])
    s = F.col("agent_standard")
    prem_in_band = in_band(s, lo, hi)
    aggs, measures = [], []

    def both(name, make):
        if kpis is not None and name not in kpis:
            return
        cur, pri = f"{name}__cur", f"{name}__pri"
        aggs.append(make(F.col("side") == CURRENT).alias(cur))
        aggs.append(make(F.col("side") == PRIOR).alias(pri))
        measures.append(F.struct(F.lit(name).alias("kpi"), F.col(cur).alias("current_value"),
                                 F.col(pri).alias("prior_value")))

    both("gross_premium", lambda side: _sum_dec(F.when(side & prem_in_band, F.col("agent_gross"))))
    both("standard_premium", lambda side: _sum_dec(F.when(side & prem_in_band, s)))
    for band in bands:
        both(band.kpi, lambda side, b=band: _count_dec(side & in_band(s, b.lower, hi)))
    return (agents.withColumn("pair", pairing_tag(null_safe=null_safe))
            .groupBy("channel", "period_key", "pair", *TEAM_KEY)
            .agg(*aggs)
            .select("channel", "period_key", *TEAM_KEY, F.array(*measures).alias("measures")))


def _channel_bookings(bookings: DataFrame, channel: str, start, end) -> DataFrame:
    """Distinct bookings of one channel and date range, projected to the measure columns."""
    rows = (bookings.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
            .where(strip_spaces("channel") == channel)
            .select("booking_id", "agent_id", *TEAM_KEY, "gross_premium", "standard_premium"))
    return distinct_bookings(rows).withColumn("channel", F.lit(channel))


def team_premium(bookings: DataFrame, channel: str, start, end, lo=PREMIUM_BAND_LOWER,
                 hi=BAND_UPPER) -> DataFrame:
    """Gross and standard premium per team over in-band agents, for one channel and range."""
    rows = _channel_bookings(bookings, channel, start, end)
    agents = agent_production(rows, ["channel", *TEAM_KEY])
    ok = in_band(F.col("agent_standard"), lo, hi)
    return (agents.groupBy("channel", *TEAM_KEY)
            .agg(_sum_dec(F.when(ok, F.col("agent_gross"))).alias("gross_premium"),
                 _sum_dec(F.when(ok, F.col("agent_standard"))).alias("standard_premium"),
                 F.count_if(ok).alias("in_band_agents")))


def producer_bands(bookings: DataFrame, channel: str, start, end,
                   bands: tuple[ProducerBand, ...] = PRODUCER_BANDS, hi=BAND_UPPER) -> DataFrame:
    """Per team, agents whose period standard premium reaches each band's lower bound."""
    rows = _channel_bookings(bookings, channel, start, end)
    agents = agent_production(rows, ["channel", *TEAM_KEY])
    s = F.col("agent_standard")
    return (agents.groupBy("channel", *TEAM_KEY)
            .agg(*[F.count_if(in_band(s, b.lower, hi)).alias(b.kpi) for b in bands]))


def on_books(day: Column) -> Column:
    """Roster condition for an agent counting on ``day``; NULL hire dates never count."""
    return (F.col("hire_date") <= day) & (F.col("leave_date").isNull() | (F.col("leave_date") >= day))


def opening_headcount(roster: DataFrame, channel: str, day) -> DataFrame:
    """Agents on the books per team on one day."""
    return (roster.where(strip_spaces("channel") == channel)
            .where(on_books(F.lit(day)))
            .groupBy(*TEAM_KEY).agg(F.count(F.lit(1)).alias("headcount"))
            .select(F.lit(channel).alias("channel"), *TEAM_KEY, "headcount"))


def headcount_team_measures(roster: DataFrame, periods: list[Period], channels=SALES_CHANNELS,
                            null_safe: bool = False) -> DataFrame:
    """Opening headcount per channel, period and team on each period's first day, both sides.

    Each roster row is tagged with the period starts it counts on (a bounded literal
    array), so every period is served by one scan of the roster.
    """
    tags = [
        F.when(on_books(F.lit(s.start)),
               F.struct(F.lit(p.key).alias("period_key"), F.lit(side).alias("side")))
        for p in periods for side, s in p.spans()
    ]
    tagged = (roster.select(strip_spaces("channel").alias("channel"), *TEAM_KEY, "hire_date", "leave_date")
              .where(F.col("channel").isin(*channels))
              .withColumn("tag", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))
              .select("channel", *TEAM_KEY, "tag.period_key", "tag.side"))
    measure = F.struct(F.lit(HEADCOUNT_KPI).alias("kpi"), F.col("cur").alias("current_value"),
                       F.col("pri").alias("prior_value"))
    return (tagged.withColumn("pair", pairing_tag(null_safe=null_safe))
            .groupBy("channel", "period_key", "pair", *TEAM_KEY)
            .agg(_count_dec(F.col("side") == CURRENT).alias("cur"),
                 _count_dec(F.col("side") == PRIOR).alias("pri"))
            .select("channel", "period_key", *TEAM_KEY, F.array(measure).alias("measures")))


def supervisor_rows(history: DataFrame, month_keys: list[int]) -> DataFrame:
    """Supervisor-grade snapshot rows tagged with the periods they count in.

    A row of month m counts as current for period m and as prior for period m + 100.
    Rows are counted, not agents, so repeated snapshot rows count each time.
    """
    wanted = sorted(set(month_keys) | {k - 100 for k in month_keys})
    tags = []
    for k in month_keys:
        tags.append(F.when(F.col("month_key") == k, F.struct(F.lit(k).alias("period_key"), F.lit(CURRENT).alias("side"))))
        tags.append(F.when(F.col("month_key") == k - 100, F.struct(F.lit(k).alias("period_key"), F.lit(PRIOR).alias("side"))))
    return (history.where(F.col("month_key").isin(*wanted))
            .where(rstrip_spaces("agent_type").isin(*SUPERVISOR_GRADES))
            .select("branch_id", "area_id", rstrip_spaces("dept_name").alias("dept_name"),
                    rstrip_spaces("team_name").alias("team_name"),
                    F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("tag"))
            .select("branch_id", "area_id", "dept_name", "team_name", "tag.period_key", "tag.side"))


def supervisor_counts(history: DataFrame, month_keys: list[int]) -> DataFrame:
    """Supervisor rows per unit (codes and stored unit names) and period, both sides."""
    return (supervisor_rows(history, month_keys)
            .groupBy("period_key", "branch_id", "area_id", "dept_name", "team_name")
            .agg(F.count_if(F.col("side") == CURRENT).alias("current_value"),
                 F.count_if(F.col("side") == PRIOR).alias("prior_value")))


def supervisor_headcount(history: DataFrame, branches: DataFrame, areas: DataFrame,
                         month: int) -> DataFrame:
    """Supervisor rows per named unit for a month and the same month a year earlier."""
    counts = with_org_names(supervisor_counts(history, [month]), branches, areas)
    return counts.select(F.lit(SUPERVISOR_CHANNEL).alias("channel"), "branch_name", "area_name",
                         "dept_name", "team_name", "current_value", "prior_value")


# Tenure bands: label and exclusive upper bound in completed years of service.
TENURE_BANDS = (("under_1", 1), ("1_to_3", 3))
TENURE_TOP_BAND = "3_plus"


def tenure_band_headcount(roster: DataFrame, day) -> DataFrame:
    """Agents on the books per channel, team and tenure band on one day.

    Tenure is the number of whole years from hire date to ``day``.
    """
    years = F.floor(F.months_between(F.lit(day), F.col("hire_date")) / 12)
    band = F.lit(TENURE_TOP_BAND)
    for label, upper in reversed(TENURE_BANDS):
        band = F.when(years < upper, F.lit(label)).otherwise(band)
    return (roster.where(on_books(F.lit(day)))
            .groupBy(strip_spaces("channel").alias("channel"), *TEAM_KEY, band.alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("headcount")))


def headcount_flow(roster: DataFrame, first_day, last_day) -> DataFrame:
    """Per channel and team: agents at the start, joiners, leavers and agents at the end.

    An agent without a hire date counts nowhere.
    """
    hire, leave = F.col("hire_date"), F.col("leave_date")
    f, l = F.lit(first_day), F.lit(last_day)
    return (roster.withColumn("channel", strip_spaces("channel"))
            .groupBy("channel", *TEAM_KEY)
            .agg(F.count_if(on_books(f)).alias("opening"),
                 F.count_if(hire.between(f, l)).alias("joiners"),
                 F.count_if(hire.isNotNull() & leave.between(f, l)).alias("leavers"),
                 F.count_if(on_books(l)).alias("closing"))
            .where((F.col("opening") + F.col("joiners") + F.col("leavers") + F.col("closing")) > 0))

