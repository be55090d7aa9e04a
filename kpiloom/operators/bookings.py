"""Premium-booking hygiene: re-sent copies, channel padding, orphans and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.config import SALES_CHANNELS
from kpiloom.functions.text import strip_spaces

# Columns a booking must carry to be placed in a period and summed, in check order.
REQUIRED_FOR_KPIS = ("sale_date", "gross_premium", "standard_premium")


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking_id.

    Re-sent copies are identical rows (same booking_id means same row), so a
    ``distinct`` over the projected columns removes them. It runs as a hash
    aggregate keyed on the row, with a map-side partial step: copies meeting in one
    input split collapse before the shuffle, and since keys include booking_id no
    key is hot. (``dropDuplicates`` would keep ``first()`` buffers of string
    columns, which forces a sort-based aggregate.)
    """
    return bookings.distinct()


def with_clean_channel(bookings: DataFrame) -> DataFrame:
    """Channel codes with padding spaces removed (case kept)."""
    return bookings.withColumn("channel", strip_spaces("channel"))


# Columns of a booking that measures are computed from.
BOOKING_FACTS = ("agent_id", "branch_id", "area_id", "dept_leader_id", "team_leader_id", "sale_date",
                 "gross_premium", "standard_premium")


def sales_bookings(bookings: DataFrame, channels=SALES_CHANNELS, columns=BOOKING_FACTS) -> DataFrame:
    """Distinct bookings of the sales channels: booking_id, channel (trimmed) and ``columns``.

    The projection comes before the de-duplication, because a ``distinct`` compares every
    input column and Spark cannot prune columns through it: unused columns would be read
    and shuffled.
    """
    rows = (bookings.select("booking_id", strip_spaces("channel").alias("channel"), *columns)
            .where(F.col("channel").isin(*channels)))
    return distinct_bookings(rows)


def invalid_reason() -> Column:
    """Name of the first required column that is NULL, else NULL."""
    reason = F.lit(None).cast("string")
    for c in reversed(REQUIRED_FOR_KPIS):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return reason


def split_valid(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean bookings, quarantined rows with a ``reason`` column).

    Clean rows are the distinct valid bookings with the channel trimmed; every invalid
    row goes to quarantine unchanged, plus the name of its first NULL column.
    """
    tagged = bookings.withColumn("reason", invalid_reason())
    clean = with_clean_channel(distinct_bookings(tagged.where(F.col("reason").isNull()))).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def booking_duplicates(bookings: DataFrame) -> DataFrame:
    """Booking ids delivered more than once, with their copy count and arrival span."""
    return (bookings.groupBy("booking_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("booked_at").alias("first_booked_at"),
                 F.max("booked_at").alias("last_booked_at"))
            .where(F.col("copies") >= 2))


def orphan_bookings(bookings: DataFrame, roster: DataFrame, branches: DataFrame,
                    areas: DataFrame) -> DataFrame:
    """Bookings whose agent, branch or area code resolves to nothing, with the reasons.

    Branches and areas are small lookups. Agents are first reduced to the set of unknown
    ids, so a house account holding a large share of the bookings is never a hot join key.
    """
    rows = distinct_bookings(bookings.select("booking_id", "agent_id", "branch_id", "area_id",
                                             "sale_date", "gross_premium"))
    unknown_agents = (rows.select("agent_id").distinct().join(roster.select("agent_id"), "agent_id", "left_anti")
                      .withColumn("_unknown_agent", F.lit(True)))

    def known(lookup: DataFrame, code: str, flag: str) -> DataFrame:
        return lookup.select(code).distinct().withColumn(flag, F.lit(True))

    reasons = F.array(
        F.when(F.col("_unknown_agent"), F.lit("agent")),
        F.when(F.col("branch_id").isNotNull() & F.col("_branch").isNull(), F.lit("branch")),
        F.when(F.col("area_id").isNotNull() & F.col("_area").isNull(), F.lit("area")),
    )
    return (rows.join(unknown_agents, "agent_id", "left")
            .join(known(branches, "branch_id", "_branch"), "branch_id", "left")
            .join(known(areas, "area_id", "_area"), "area_id", "left")
            .withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))
            .where(F.size("reasons") > 0)
            .select("booking_id", "agent_id", "branch_id", "area_id", "sale_date",
                    "gross_premium", "reasons"))


def refresh_cutoff(sale_date: Column, days: int = 2) -> Column:
    """Last day an evening refresh recomputes a sale's month: day ``days`` of the next month."""
    return F.date_add(F.add_months(F.trunc(sale_date, "month"), 1), days - 1)


def late_bookings(bookings: DataFrame, days: int = 2) -> DataFrame:
    """Bookings recorded after the evening refresh stopped recomputing their sale month."""
    booked_day = F.to_date("booked_at")
    rows = distinct_bookings(bookings.where(F.col("sale_date").isNotNull())
                             .select("booking_id", "agent_id", "sale_date", "booked_at", "gross_premium"))
    return (rows.where(booked_day > refresh_cutoff(F.col("sale_date"), days))
            .select("booking_id", "agent_id", "sale_date", "booked_at",
                    F.datediff(booked_day, F.col("sale_date")).alias("lag_days"), "gross_premium"))
