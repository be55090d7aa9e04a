"""How premium and staff change over time: restated, completed late, won and lost.

Facts are summed per agent or per day before anything is joined or accumulated, so the house account and other
busy agents are a few rows by then.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.periods import key_of_month, month_end, month_key, month_spine, month_start, prior_month
from kpiloom.functions.text import strip_spaces
from kpiloom.operators.bookings import distinct_bookings
from kpiloom.sources.schemas import MEASURE, TEAM_KEY


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MEASURE)


def premium_restatement(bookings: DataFrame, roster: DataFrame) -> DataFrame:
    """Gross premium per team and sale month, as booked and by the team each agent is in today.

    An agent missing from the roster stays with the team of the booking. Both columns add up to the same premium
    per channel and month.
    """
    rows = distinct_bookings(bookings.where(F.col("sale_date").isNotNull()).select(
        "booking_id", "agent_id", strip_spaces("channel").alias("channel"), *TEAM_KEY,
        month_key(F.col("sale_date")).alias("month_key"), "gross_premium"))
    booked = F.struct(*TEAM_KEY)
    sums = (rows.groupBy("agent_id", "channel", "month_key", booked.alias("booked")).agg(F.sum("gross_premium").alias("value")))
    today = roster.select("agent_id", booked.alias("today"))
    sides = F.array(
        F.struct(F.col("booked").alias("unit"), F.col("value").alias("booked_value"), F.lit(None).cast(MEASURE).alias("restated_value")),
        F.struct(F.coalesce("today", "booked").alias("unit"), F.lit(None).cast(MEASURE).alias("booked_value"),
                 F.col("value").alias("restated_value")))
    return (sums.join(today, "agent_id", "left").select("channel", "month_key", F.inline(sides))
            .select("channel", "unit.*", "month_key", "booked_value", "restated_value")
            .groupBy("channel", *TEAM_KEY, "month_key")
            .agg(_sum0("booked_value").alias("booked_value"), _sum0("restated_value").alias("restated_value")))


def month_close_completeness(bookings: DataFrame) -> DataFrame:
    """How much of each sale month's gross premium was recorded by each day after its end.

    The day sums of a month are few (one per day of delay), so running totals over them need no large group.
    """
    sale, amount = F.col("sale_date"), F.col("gross_premium")
    rows = distinct_bookings(bookings.where(sale.isNotNull() & amount.isNotNull())
                             .select("booking_id", "sale_date", "booked_at", "gross_premium"))
    delay = F.greatest(F.datediff(F.to_date("booked_at"), F.last_day(sale)), F.lit(0))
    days = (rows.groupBy(month_key(sale).alias("month_key"), delay.alias("delay"))
            .agg(F.count("*").alias("n"), F.sum(amount).alias("value")))
    month = Window.partitionBy("month_key")
    so_far = month.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select("month_key", "delay", F.sum("n").over(so_far).alias("bookings"),
                        F.sum("value").over(so_far).cast(MEASURE).alias("recorded"), F.sum("value").over(month).alias("all"))
            .withColumn("share", F.when(F.col("all") != 0, F.col("recorded").cast("double") / F.col("all").cast("double")))
            .drop("all"))


def premium_change_drivers(bookings: DataFrame, month: int) -> DataFrame:
    """Each branch's change in gross premium against the year before, by agents kept, gained and lost."""
    sale, last = F.col("sale_date"), prior_month(month)
    this = sale.between(F.lit(month_start(month)), F.lit(month_end(month)))
    before = sale.between(F.lit(month_start(last)), F.lit(month_end(last)))
    rows = distinct_bookings(bookings.where(this | before).select(
        "booking_id", "agent_id", strip_spaces("channel").alias("channel"), "branch_id", this.alias("this"), "gross_premium"))
    agents = rows.groupBy("channel", "branch_id", "agent_id").agg(
        F.bool_or("this").alias("now"), F.bool_or(~F.col("this")).alias("then"),
        F.sum(F.when(F.col("this"), F.col("gross_premium"))).alias("current"),
        F.sum(F.when(~F.col("this"), F.col("gross_premium"))).alias("prior"))
    driver = F.when(~F.col("then"), "gained").when(~F.col("now"), "lost").otherwise("kept")
    return (agents.groupBy("channel", "branch_id", driver.alias("driver"))
            .agg(F.count("*").alias("agents"), _sum0("current").alias("current_value"), _sum0("prior").alias("prior_value"))
            .withColumn("change", (F.col("current_value") - F.col("prior_value")).cast("decimal(29,4)")))


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def agent_retention(roster: DataFrame, as_of: date) -> DataFrame:
    """Agents of each hire month still on the books at the end of every further whole month.

    Leavers are counted per cohort and month they are first missing in; what remains is the cohort less the leavers so
    far. So there is one row per cohort and month, never one per agent and month.
    """
    last = key_of_month((as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1))
    hire, leave = F.col("hire_date"), F.col("leave_date")
    # Who leaves on a month's last day is still there at its end.
    gone = F.when(leave.isNotNull(), F.greatest(_months(F.date_add(leave, 1)) - _months(hire), F.lit(0)))
    left = (roster.where(hire <= F.lit(month_end(last)))
            .groupBy(strip_spaces("channel").alias("channel"), month_key(hire).alias("hire_month"), gone.alias("months"))
            .agg(F.count("*").alias("n")))
    cohorts = left.groupBy("channel", "hire_month").agg(F.sum("n").alias("hired"))
    span = F.lit(last // 100 * 12 + last % 100) - (F.floor(F.col("hire_month") / 100) * 12 + F.col("hire_month") % 100)
    spine = cohorts.withColumn("months", F.explode(F.sequence(F.lit(0), span.cast("int"))))
    so_far = Window.partitionBy("channel", "hire_month").orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    remaining = F.col("hired") - F.sum(F.coalesce("n", F.lit(0))).over(so_far)
    return (spine.join(left.where("months IS NOT NULL"), ["channel", "hire_month", "months"], "left")
            .select("channel", "hire_month", "months", "hired", remaining.alias("remaining"))
            .withColumn("retention", F.col("remaining") / F.col("hired")))


def agent_month_panel(history: DataFrame, roster: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per employed agent and month: grade, unit, tenure, production and months since the last sale.

    Bookings are summed per agent and month first. Snapshots and sums then share one window per agent, whose
    frames span calendar months, so months without a snapshot or a sale need no rows of their own.
    """
    number = F.floor(F.col("month_key") / 100) * 12 + F.col("month_key") % 100
    snapshots = (history.select("month_key", "agent_id", F.rtrim("agent_type").alias("agent_type"), "branch_id", "area_id")
                 .dropDuplicates(["month_key", "agent_id"]).withColumn("snapshot", F.lit(True)))
    sold = (distinct_bookings(bookings.where(F.col("sale_date").isNotNull())
                              .select("booking_id", "agent_id", "sale_date", "gross_premium"))
            .groupBy("agent_id", month_key(F.col("sale_date")).alias("month_key"))
            .agg(F.sum("gross_premium").alias("value"), F.count("*").alias("n")))
    months = snapshots.unionByName(sold, allowMissingColumns=True).withColumn("month", number.cast("int"))
    agent = Window.partitionBy("agent_id").orderBy("month")
    now, year = agent.rangeBetween(0, 0), agent.rangeBetween(-11, 0)
    latest = F.max(F.when(F.col("n") > 0, F.col("month"))).over(agent.rangeBetween(Window.unboundedPreceding, 0))
    panel = months.select(
        "*", F.coalesce(F.sum("value").over(now), F.lit(0)).cast(MEASURE).alias("gross_premium"),
        F.coalesce(F.sum("n").over(now), F.lit(0)).alias("bookings"),
        F.coalesce(F.sum("value").over(year), F.lit(0)).cast(MEASURE).alias("gross_12m"),
        (F.col("month") - latest).alias("months_idle")).where("snapshot")
    return (panel.join(roster.select("agent_id", "hire_date"), "agent_id", "left")
            .select("month_key", "agent_id", "agent_type", "branch_id", "area_id",
                    (F.col("month") - _months(F.col("hire_date"))).cast("int").alias("tenure_months"),
                    "gross_premium", "bookings", "gross_12m", "months_idle"))


def month_end_forecast(bookings: DataFrame, as_of: date) -> DataFrame:
    """Each branch's gross premium of the running month, forecast from what is recorded so far, and how the same
    forecast would have done in the twelve months before.

    A forecast adds to the premium recorded by the day of the month what the branch's earlier months typically
    (in the median) still gained after that day, as far as was known then.
    """
    last = key_of_month(as_of)
    months = month_spine(last - 100, last)
    cutoffs = {m: month_start(m).replace(day=min(as_of.day, month_end(m).day)) for m in month_spine(last - 200, last)}
    sale, amount, booked = F.col("sale_date"), F.col("gross_premium"), F.to_date("booked_at")
    rows = distinct_bookings(bookings.where(sale.isNotNull() & amount.isNotNull() & (booked <= F.lit(as_of)))
                             .select("booking_id", "branch_id", "sale_date", "booked_at", "gross_premium"))
    # From here on there is one row per branch, sale month and day of recording.
    days = (rows.groupBy("branch_id", month_key(sale).alias("sold"), booked.alias("booked"))
            .agg(F.sum(amount).alias("value")))
    cutoff = F.create_map(*(F.lit(x) for pair in cutoffs.items() for x in pair))
    spread = days.withColumn("month_key", F.explode(F.array(*map(F.lit, months))))
    own, month = F.col("sold") == F.col("month_key"), F.col("month_key")
    in_time = F.col("booked") <= cutoff[F.col("sold")]
    known = F.col("booked") <= cutoff[month]
    part = lambda condition: F.sum(F.when(condition, F.col("value")))
    sold = spread.groupBy("branch_id", "month_key", "sold").agg(
        part(own & in_time).alias("recorded"), part(own).alias("actual"),
        part(F.col("sold") == month - 100).alias("prior"),
        F.when((F.col("sold") < month) & (F.col("sold") >= month - 100),
               F.coalesce(part(known & ~in_time), F.lit(0))).cast("double").alias("later"))
    return (sold.groupBy("branch_id", "month_key")
            .agg(_sum0("recorded").alias("recorded"), F.coalesce(F.median("later"), F.lit(0.0)).alias("later"),
                 _sum0("prior").alias("prior_value"), _sum0("actual").alias("actual"))
            .select("branch_id", "month_key", "recorded", (F.col("recorded").cast("double") + F.col("later")).alias("forecast"),
                    "prior_value", F.when(month != last, F.col("actual")).alias("actual")))
