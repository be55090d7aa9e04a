"""Roll-ups of the KPI table: leaderless labels, totals, upper levels and combined channel.

The hierarchy is rolled up with one ``groupingSets`` aggregate over the single-channel
team rows: per channel the department, area, branch and grand-total sets, and across
channels the same sets plus the team set for the combined channel. ``grouping_id()``
names the set, so a NULL name from the data is never mistaken for a rolled-away column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.config import (COMBINED_CHANNEL, ENGLISH_LABELS, LEVELS, SALES_CHANNELS, TOTAL_LABEL,
                            UnitLabels)
from kpiloom.sources.schemas import MEASURE, STORE_COLUMNS


def not_total(branch_name: Column) -> Column:
    """True unless the branch column holds the total label (NULL is not a total)."""
    return ~F.coalesce(branch_name == TOTAL_LABEL, F.lit(False))


def single_channel_team_rows(store: DataFrame) -> DataFrame:
    """Base rows of the mart: single-channel, team-level, non-total rows."""
    return store.where(F.col("channel").isin(*SALES_CHANNELS) & (F.col("level") == "team")
                       & not_total(F.col("branch_name")))


def fill_leaderless(store: DataFrame, labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """On team-level rows, label NULL department and team names with placeholders."""
    team = F.col("level") == "team"
    return (store
            .withColumn("dept_name", F.when(team, F.coalesce("dept_name", F.lit(labels.leaderless_dept))).otherwise(F.col("dept_name")))
            .withColumn("team_name", F.when(team, F.coalesce("team_name", F.lit(labels.leaderless_team))).otherwise(F.col("team_name")))
            .select(*STORE_COLUMNS))


# Grouping sets of the derive step, as (channel kept?, level, name columns kept).
_SETS = [
    (True, "dept", ("branch_name", "area_name", "dept_name")),
    (True, "area", ("branch_name", "area_name")),
    (True, "branch", ("branch_name",)),
    (True, "total", ()),
    (False, "team", ("branch_name", "area_name", "dept_name", "team_name")),
    (False, "dept", ("branch_name", "area_name", "dept_name")),
    (False, "area", ("branch_name", "area_name")),
    (False, "branch", ("branch_name",)),
    (False, "total", ()),
]
_NAMES = ("branch_name", "area_name", "dept_name", "team_name")
_GROUP_COLS = ("channel", *_NAMES)


def _grouping_id(keep_channel: bool, names: tuple[str, ...]) -> int:
    """grouping_id() of a set over (channel, branch, area, dept, team, kpi, period_key)."""
    kept = ({"channel"} if keep_channel else set()) | set(names) | {"kpi", "period_key"}
    cols = (*_GROUP_COLS, "kpi", "period_key")
    gid = 0
    for c in cols:
        gid = (gid << 1) | (0 if c in kept else 1)
    return gid


def derive_levels(team_rows: DataFrame, processed_at: Column) -> DataFrame:
    """Totals, upper levels and the combined channel from filled single-channel team rows.

    Returns the input rows unchanged plus every derived row: per channel a total row at
    each level and the dept, area and branch roll-ups; for the combined channel every
    level, totals included. Single-channel sums keep SQL NULL semantics; combined sums
    take NULL as 0. Repeated input rows count each time.
    """
    sets = [[F.col(c) for c in ((["channel"] if ch else []) + list(names) + ["kpi", "period_key"])]
            for ch, _, names in _SETS]
    cur, pri = F.col("current_value"), F.col("prior_value")
    agg = (team_rows.groupingSets(sets, *_GROUP_COLS, "kpi", "period_key")
           .agg(F.grouping_id().alias("gid"),
                F.sum(cur).alias("cur"), F.sum(pri).alias("pri"),
                F.sum(F.coalesce(cur, F.lit(0))).alias("cur0"),
                F.sum(F.coalesce(pri, F.lit(0))).alias("pri0")))
    level = F.lit(None).cast("string")
    combined = F.lit(None).cast("boolean")
    for ch, lvl, names in _SETS:
        gid = _grouping_id(ch, names)
        level = F.when(F.col("gid") == gid, F.lit(lvl)).otherwise(level)
        combined = F.when(F.col("gid") == gid, F.lit(not ch)).otherwise(combined)
    agg = agg.withColumn("set_level", level).withColumn("combined", combined)
    is_total = F.col("set_level") == "total"
    # A grand total is stored once per level, each with the total label.
    levels = F.when(is_total, F.array(*[F.lit(l) for l in LEVELS])).otherwise(F.array(F.col("set_level")))

    kept = F.when(F.col("level") == "team", 4).when(F.col("level") == "dept", 3) \
        .when(F.col("level") == "area", 2).otherwise(1)
    out = agg.withColumn("level", F.explode(levels))
    names = []
    for i, c in enumerate(_NAMES):
        if c == "branch_name":
            names.append(F.when(is_total, F.lit(TOTAL_LABEL)).otherwise(F.col(c)).alias(c))
        else:
            names.append(F.when(is_total | (F.lit(i) >= kept), F.lit("")).otherwise(F.col(c)).alias(c))
    derived = out.select(
        F.when(F.col("combined"), F.lit(COMBINED_CHANNEL)).otherwise(F.col("channel")).alias("channel"),
        "level", *names, "kpi", "period_key",
        F.when(F.col("combined"), F.col("cur0")).otherwise(F.col("cur")).cast(MEASURE).alias("current_value"),
        F.when(F.col("combined"), F.col("pri0")).otherwise(F.col("pri")).cast(MEASURE).alias("prior_value"),
        processed_at.alias("processed_at"))
    return team_rows.select(*STORE_COLUMNS).unionByName(derived)


def kpi_mart_derive(store: DataFrame, processed_at: Column) -> DataFrame:
    """Derived mart from stored single-channel team rows (leaderless labels applied first)."""
    return derive_levels(fill_leaderless(single_channel_team_rows(store)), processed_at)


def combine_channels(store: DataFrame, processed_at: Column) -> DataFrame:
    """The combined channel: both sales channels summed per level and names, NULL as 0."""
    rows = store.where(F.col("channel").isin(*SALES_CHANNELS))
    return (rows.groupBy("level", *_NAMES, "kpi", "period_key")
            .agg(F.sum(F.coalesce("current_value", F.lit(0))).cast(MEASURE).alias("current_value"),
                 F.sum(F.coalesce("prior_value", F.lit(0))).cast(MEASURE).alias("prior_value"))
            .select(F.lit(COMBINED_CHANNEL).alias("channel"), "level", *_NAMES, "kpi", "period_key",
                    "current_value", "prior_value", processed_at.alias("processed_at")))
