"""Sales analytics over bookings: production per agent, bands, year-to-date, rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.config import BAND_UPPER, PREMIUM_BAND_LOWER, SALES_CHANNELS
from kpiloom.functions.periods import month_end, month_key, month_start, prior_year_clamped
from kpiloom.functions.text import strip_spaces
from kpiloom.operators.bookings import distinct_bookings, sales_bookings
from kpiloom.operators.measures import agent_production, in_band
from kpiloom.sources.schemas import MEASURE, TEAM_KEY


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MEASURE)


def dated_bookings(bookings: DataFrame) -> DataFrame:
    """Distinct bookings with a sale date: ids, trimmed channel, amounts and sale month key."""
    rows = (bookings.where(F.col("sale_date").isNotNull())
            .select("booking_id", "agent_id", strip_spaces("channel").alias("channel"), "sale_date",
                    "gross_premium", "standard_premium"))
    return distinct_bookings(rows).withColumn("month_key", month_key(F.col("sale_date")))


def agent_monthly_production(bookings: DataFrame) -> DataFrame:
    """Gross, standard premium and bookings per agent, channel and sale month."""
    return (dated_bookings(bookings)
            .groupBy("agent_id", "channel", "month_key")
            .agg(F.sum("gross_premium").cast(MEASURE).alias("gross_premium"),
                 F.sum("standard_premium").cast(MEASURE).alias("standard_premium"),
                 F.count(F.lit(1)).alias("bookings")))


def agent_month_standard(bookings: DataFrame) -> DataFrame:
    """S: each agent's non-null standard premium per channel and sale month (NULL S dropped)."""
    return (dated_bookings(bookings)
            .groupBy("channel", "month_key", "agent_id")
            .agg(F.sum("standard_premium").alias("s"))
            .where(F.col("s").isNotNull()))


# Exclusive production bands: label and upper bound (exclusive) on S, in order.
_BANDS = (("0", 1000), ("1k", 3000), ("3k", 10000), ("10k", 20000), ("20k", 30000),
          ("30k", 50000), ("50k", 100000))


def agent_bands(bookings: DataFrame) -> DataFrame:
    """Each agent's exclusive production band per channel and sale month."""
    s = F.col("s")
    band = F.when(s < 0, F.lit("negative"))
    for label, upper in _BANDS:
        band = band.when(s < upper, F.lit(label))
    band = band.when(s <= F.lit(BAND_UPPER), F.lit("100k")).otherwise(F.lit("over_cap"))
    return agent_month_standard(bookings).withColumn("band", band)


def band_distribution(bookings: DataFrame) -> DataFrame:
    """Agents per channel, month and exclusive production band."""
    return agent_bands(bookings).groupBy("channel", "month_key", "band").agg(F.count(F.lit(1)).alias("agents"))


def band_transitions(bookings: DataFrame) -> DataFrame:
    """Agents per channel and month by the band they were in a month before and the one they are in now.

    Every band counts once as this month's and once as the next month's previous one, so the two months meet in
    one grouping instead of a join. Agents without production in one of the months are in band "none" there.
    """
    month = F.col("month_key")
    following = F.when(month % 100 == 12, month + 89).otherwise(month + 1)
    sides = F.array(F.struct(month.alias("month_key"), F.lit(None).cast("string").alias("from_band"), F.col("band").alias("to_band")),
                    F.struct(following.alias("month_key"), F.col("band").alias("from_band"), F.lit(None).cast("string").alias("to_band")))
    moves = (agent_bands(bookings).select("channel", "agent_id", F.inline(sides))
             .groupBy("channel", "agent_id", "month_key")
             .agg(*(F.coalesce(F.max(c), F.lit("none")).alias(c) for c in ("from_band", "to_band")))
             .groupBy("channel", "month_key", "from_band", "to_band").agg(F.count("*").alias("agents")))
    # A few rows per month are left: the months with production bound those reported.
    everything, produced = Window.partitionBy(F.lit(0)), F.when(F.col("to_band") != "none", month)
    return (moves.withColumn("first", F.min(produced).over(everything)).withColumn("last", F.max(produced).over(everything))
            .where((month > F.col("first")) & (month <= F.col("last"))).drop("first", "last"))


def ytd_premium_by_team(bookings: DataFrame, as_of: date) -> DataFrame:
    """Year-to-date premium per channel and team beside the same span a year earlier."""
    cur_start, prior_start = date(as_of.year, 1, 1), date(as_of.year - 1, 1, 1)
    prior_end = prior_year_clamped(as_of)
    d = F.col("sale_date")
    cur = d.between(F.lit(cur_start), F.lit(as_of))
    pri = d.between(F.lit(prior_start), F.lit(prior_end))
    rows = sales_bookings(bookings.where(cur | pri),
                          columns=(*TEAM_KEY, "sale_date", "gross_premium", "standard_premium"))
    return (rows.groupBy("channel", *TEAM_KEY)
            .agg(_sum0(F.when(cur, F.col("gross_premium"))).alias("ytd_gross"),
                 _sum0(F.when(pri, F.col("gross_premium"))).alias("prior_ytd_gross"),
                 _sum0(F.when(cur, F.col("standard_premium"))).alias("ytd_standard"),
                 _sum0(F.when(pri, F.col("standard_premium"))).alias("prior_ytd_standard")))


def banded_team_gross(bookings: DataFrame, start: date, end: date, channels=SALES_CHANNELS,
                      lo=PREMIUM_BAND_LOWER, hi=BAND_UPPER) -> DataFrame:
    """Banded gross premium per channel and team over a date range."""
    rows = sales_bookings(bookings.where(F.col("sale_date").between(F.lit(start), F.lit(end))), channels)
    agents = agent_production(rows, ["channel", *TEAM_KEY])
    ok = in_band(F.col("agent_standard"), lo, hi)
    return agents.groupBy("channel", *TEAM_KEY).agg(_sum0(F.when(ok, F.col("agent_gross"))).alias("gross_premium"))


def top_teams(bookings: DataFrame, month: int, top: int = 10) -> DataFrame:
    """The highest banded gross premium teams of each branch for a month.

    The rank filter lets Spark keep only the leading rows per branch in each task
    before the shuffle (window group limit).
    """
    teams = banded_team_gross(bookings, month_start(month), month_end(month))
    w = Window.partitionBy("branch_id").orderBy(
        F.col("gross_premium").desc(), F.col("channel").asc_nulls_last(), F.col("area_id").asc_nulls_last(),
        F.col("dept_leader_id").asc_nulls_last(), F.col("team_leader_id").asc_nulls_last())
    return (teams.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("branch_id", F.col("rank").cast("int").alias("rank"), "channel", "area_id",
                    "dept_leader_id", "team_leader_id", "gross_premium"))


def channel_mix(bookings: DataFrame) -> DataFrame:
    """Per branch and month: gross premium of each sales channel and the agency share."""
    rows = sales_bookings(bookings.where(F.col("sale_date").isNotNull()),
                          columns=("branch_id", "sale_date", "gross_premium"))
    g = F.col("gross_premium")
    out = (rows.groupBy("branch_id", month_key(F.col("sale_date")).alias("month_key"))
           .agg(_sum0(F.when(F.col("channel") == "YX", g)).alias("yx_gross"),
                _sum0(F.when(F.col("channel") == "SZ", g)).alias("sz_gross")))
    denom = F.col("yx_gross") + F.col("sz_gross")
    return out.withColumn("yx_share", F.when(denom != 0, F.col("yx_gross").cast("double") / denom.cast("double")))


def dept_growth_ranking(bookings: DataFrame, month: int) -> DataFrame:
    """Departments ranked within branch by year-over-year gross premium growth."""
    prior = month - 100
    d = F.col("sale_date")
    cur = d.between(F.lit(month_start(month)), F.lit(month_end(month)))
    pri = d.between(F.lit(month_start(prior)), F.lit(month_end(prior)))
    rows = sales_bookings(bookings.where((cur | pri) & F.col("dept_leader_id").isNotNull()),
                          columns=("branch_id", "dept_leader_id", "sale_date", "gross_premium"))
    depts = (rows.groupBy("channel", "branch_id", "dept_leader_id")
             .agg(_sum0(F.when(cur, F.col("gross_premium"))).alias("current"),
                  _sum0(F.when(pri, F.col("gross_premium"))).alias("prior")))
    growth = F.when(F.col("prior") != 0,
                    (F.col("current") - F.col("prior")).cast("double") / F.col("prior").cast("double"))
    w = Window.partitionBy("channel", "branch_id").orderBy(F.col("growth").desc_nulls_last(),
                                                           F.col("dept_leader_id").asc())
    return (depts.withColumn("growth", growth)
            .withColumn("rank", F.row_number().over(w).cast("int")))


def agent_leaderboard(bookings: DataFrame, directory: DataFrame, month: int, top: int = 20) -> DataFrame:
    """The agents with the highest gross premium per channel in a month, with names."""
    rows = sales_bookings(bookings.where(F.col("sale_date").between(F.lit(month_start(month)),
                                                                      F.lit(month_end(month)))),
                          columns=("agent_id", "gross_premium"))
    agents = rows.groupBy("channel", "agent_id").agg(_sum0(F.col("gross_premium")).alias("gross"))
    w = Window.partitionBy("channel").orderBy(F.col("gross").desc(), F.col("agent_id").asc())
    leaders = agents.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    names = (directory.join(leaders.select("agent_id").distinct(), "agent_id", "left_semi")
             .groupBy("agent_id").agg(F.min(strip_spaces("agent_name")).alias("agent_name")))
    return leaders.join(names, "agent_id", "left").select("channel", "rank", "agent_id", "agent_name", "gross")
