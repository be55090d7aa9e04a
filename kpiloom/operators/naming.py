"""Display names of organisation units.

Branch and area names come from small code-to-name lookups; department and team
labels are the leader's directory name plus a unit suffix. A leader id with more than
one directory entry makes the lookup ambiguous, so a job that needs such an id fails
rather than doubling measures through a fan-out join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.config import ENGLISH_LABELS, SALES_CHANNELS, UnitLabels
from kpiloom.functions.labels import unit_label
from kpiloom.functions.text import strip_spaces
from kpiloom.sources.schemas import TEAM_KEY


def branch_lookup(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", strip_spaces("branch_name").alias("branch_name"))


def area_lookup(areas: DataFrame) -> DataFrame:
    return areas.select("area_id", strip_spaces("area_name").alias("area_name"))


def with_org_names(df: DataFrame, branches: DataFrame, areas: DataFrame) -> DataFrame:
    """Add trimmed ``branch_name`` and ``area_name``; unknown codes give NULL.

    The lookups are fixed-size dimension tables; Spark broadcasts them when their
    size is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return (df.join(branch_lookup(branches), "branch_id", "left")
            .join(area_lookup(areas), "area_id", "left"))


def directory_entries(directory: DataFrame) -> DataFrame:
    """Directory grouped by agent: number of entries and the (single) stored name."""
    return (directory.groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("entries"), F.max("agent_name").alias("agent_name")))


def _checked_label(entries: Column, name: Column, suffix: str, id_col: str) -> Column:
    return (F.when(entries > 1,
                   F.raise_error(F.concat(F.lit(f"ambiguous directory entry for {id_col} "),
                                          F.col(id_col).cast("string"))))
            .otherwise(unit_label(name, suffix)))


def with_leader_labels(df: DataFrame, directory: DataFrame,
                       labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Add ``dept_name`` and ``team_name`` from the leaders' directory names.

    NULL when the leader id is NULL, unknown or has a NULL name; fails when a needed
    leader id has several directory entries.
    """
    entries = directory_entries(directory)
    dept = entries.select(F.col("agent_id").alias("dept_leader_id"), F.col("entries").alias("_d_n"),
                          F.col("agent_name").alias("_d_name"))
    team = entries.select(F.col("agent_id").alias("team_leader_id"), F.col("entries").alias("_t_n"),
                          F.col("agent_name").alias("_t_name"))
    return (df.join(dept, "dept_leader_id", "left")
            .join(team, "team_leader_id", "left")
            .withColumn("dept_name", _checked_label(F.col("_d_n"), F.col("_d_name"), labels.dept_suffix, "dept_leader_id"))
            .withColumn("team_name", _checked_label(F.col("_t_n"), F.col("_t_name"), labels.team_suffix, "team_leader_id"))
            .drop("_d_n", "_d_name", "_t_n", "_t_name"))


def with_team_names(df: DataFrame, directory: DataFrame, branches: DataFrame,
                    areas: DataFrame, labels: UnitLabels = ENGLISH_LABELS) -> DataFrame:
    """Add the four display names of a frame keyed by the team key."""
    return with_leader_labels(with_org_names(df, branches, areas), directory, labels)


def team_keys(bookings: DataFrame, channels=SALES_CHANNELS) -> DataFrame:
    """Distinct team keys of sales-channel bookings; NULL ids are values."""
    return (bookings.where(strip_spaces("channel").isin(*channels))
            .select(*TEAM_KEY).distinct())


def team_unit_names(bookings: DataFrame, directory: DataFrame, branches: DataFrame,
                    areas: DataFrame) -> DataFrame:
    """Display names of every team key seen in sales-channel bookings."""
    return with_team_names(team_keys(bookings), directory, branches, areas).select(
        *TEAM_KEY, "branch_name", "area_name", "dept_name", "team_name")


def shared_unit_names(bookings: DataFrame, directory: DataFrame, branches: DataFrame,
                      areas: DataFrame) -> DataFrame:
    """Distinct leaders whose units get the same label under one parent, per channel."""
    keys = (bookings.select(strip_spaces("channel").alias("channel"), *TEAM_KEY)
            .where(F.col("channel").isin(*SALES_CHANNELS)).distinct())
    named = with_team_names(keys, directory, branches, areas)
    units = F.array(
        F.struct(F.lit("dept").alias("level"), F.lit(None).cast("string").alias("team_name"),
                 F.col("dept_name").alias("label"), F.col("dept_leader_id").alias("leader")),
        F.struct(F.lit("team").alias("level"), F.col("team_name"),
                 F.col("team_name").alias("label"), F.col("team_leader_id").alias("leader")))
    return (named.select("channel", "branch_id", "area_id", "dept_name", F.explode(units).alias("unit"))
            .where(F.col("unit.label").isNotNull() & F.col("unit.leader").isNotNull())
            .groupBy("unit.level", "channel", "branch_id", "area_id", "dept_name", "unit.team_name")
            .agg(F.array_sort(F.collect_set("unit.leader")).alias("leaders"))
            .where(F.size("leaders") >= 2))
