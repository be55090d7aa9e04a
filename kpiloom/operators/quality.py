"""Data-quality checks over the agent directory, roster, snapshots and bookings.

Checks that relate bookings to per-agent tables first reduce the bookings to one row
per agent (or agent and organisation), so the house account that holds a large share
of all bookings never becomes a hot join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.config import SALES_CHANNELS, SUPERVISOR_GRADES
from kpiloom.functions.text import rstrip_spaces, strip_spaces
from kpiloom.operators.bookings import distinct_bookings, sales_bookings
from kpiloom.sources.schemas import TEAM_KEY


def leader_ids(*frames: DataFrame) -> DataFrame:
    """Distinct agent ids appearing as a department or team leader in any frame."""
    ids = [f.select("dept_leader_id", "team_leader_id").distinct()
           .select(F.explode(F.array("dept_leader_id", "team_leader_id")).alias("agent_id")) for f in frames]
    return reduce(DataFrame.unionByName, ids).where(F.col("agent_id").isNotNull()).distinct()


def directory_conflicts(directory: DataFrame, bookings: DataFrame, roster: DataFrame) -> DataFrame:
    """Agent ids with several directory entries, their distinct trimmed names and leader flag."""
    dup = (directory.groupBy("agent_id")
           .agg(F.count(F.lit(1)).alias("entries"),
                F.count_distinct(strip_spaces("agent_name")).alias("names"))
           .where(F.col("entries") >= 2))
    leaders = leader_ids(bookings, roster).withColumn("is_leader", F.lit(True))
    return (dup.join(leaders, "agent_id", "left")
            .select("agent_id", "entries", "names", F.coalesce("is_leader", F.lit(False)).alias("is_leader")))


def leaderless_units(bookings: DataFrame, directory: DataFrame) -> DataFrame:
    """Team keys whose department or team shows no leader name, with reason and bookings."""
    teams = (sales_bookings(bookings, columns=TEAM_KEY).groupBy("channel", *TEAM_KEY)
             .agg(F.count(F.lit(1)).alias("bookings")))
    named = directory.where(F.col("agent_name").isNotNull()).select("agent_id").distinct()
    d = named.select(F.col("agent_id").alias("dept_leader_id"), F.lit(True).alias("_d"))
    t = named.select(F.col("agent_id").alias("team_leader_id"), F.lit(True).alias("_t"))
    issues = F.array(
        F.when(F.col("dept_leader_id").isNull(), F.lit("no_dept_leader"))
         .when(F.col("_d").isNull(), F.lit("dept_leader_unnamed")),
        F.when(F.col("team_leader_id").isNull(), F.lit("no_team_leader"))
         .when(F.col("_t").isNull(), F.lit("team_leader_unnamed")),
    )
    return (teams.join(d, "dept_leader_id", "left").join(t, "team_leader_id", "left")
            .select("channel", *TEAM_KEY, F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"),
                    "bookings"))


def roster_anomalies(roster: DataFrame, directory: DataFrame) -> DataFrame:
    """Roster agents breaking tenure or reference rules, one row per agent and issue."""
    listed = directory.select("agent_id").distinct().withColumn("_listed", F.lit(True))
    issues = F.array(
        F.when(F.col("hire_date").isNull(), F.lit("no_hire_date")),
        F.when(F.col("leave_date") < F.col("hire_date"), F.lit("leave_before_hire")),
        F.when(~strip_spaces("channel").isin(*SALES_CHANNELS), F.lit("unknown_channel")),
        F.when(F.col("_listed").isNull(), F.lit("not_in_directory")),
    )
    return (roster.join(listed, "agent_id", "left")
            .select("agent_id", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue")))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Snapshot rows stored more than once (all columns equal, NULL equal to NULL)."""
    return (history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("month_key", "agent_id", "copies"))


def org_drift(bookings: DataFrame, roster: DataFrame) -> DataFrame:
    """Agents whose bookings carry another organisation than their roster row."""
    per_org = (distinct_bookings(bookings.select("booking_id", "agent_id", *TEAM_KEY, "sale_date"))
               .groupBy("agent_id", *TEAM_KEY)
               .agg(F.count(F.lit(1)).alias("n"), F.max("sale_date").alias("last_sale")))
    r = roster.select("agent_id", *[F.col(k).alias(f"r_{k}") for k in TEAM_KEY])
    drift = None
    for k in TEAM_KEY:
        c = ~F.col(k).eqNullSafe(F.col(f"r_{k}"))
        drift = c if drift is None else (drift | c)
    return (per_org.join(r, "agent_id", "inner")
            .withColumn("_drift", drift)
            .groupBy("agent_id")
            .agg(F.sum(F.when(F.col("_drift"), F.col("n")).otherwise(0)).alias("drifted"),
                 F.sum("n").alias("total"),
                 F.max(F.when(F.col("_drift"), F.col("last_sale"))).alias("last_drift_date"))
            .where(F.col("drifted") > 0))


def clean_history(history: DataFrame) -> DataFrame:
    """One snapshot row per (month_key, agent_id), trailing padding removed from labels.

    Rows of one agent and month are copies, so a hash ``distinct`` collapses them.
    """
    return (history.distinct()
            .select("month_key", "agent_id", rstrip_spaces("agent_type").alias("agent_type"),
                    "branch_id", "area_id", rstrip_spaces("dept_name").alias("dept_name"),
                    rstrip_spaces("team_name").alias("team_name")))


def _month_index(key):
    return (key / 100).cast("int") * 12 + key % 100


def agent_assignment_intervals(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive months with an unchanged grade and unit, per agent."""
    state = ["agent_type", "branch_id", "area_id", "dept_name", "team_name"]
    rows = clean_history(history).withColumn("_idx", _month_index(F.col("month_key")))
    w = Window.partitionBy("agent_id").orderBy("month_key")
    same = F.lit(True)
    for c in state:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = ~(F.coalesce(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lit(False)) & F.coalesce(same, F.lit(False)))
    runs = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("agent_id", "_run")
            .agg(F.min("month_key").alias("from_month"), F.max("month_key").alias("to_month"),
                 F.count(F.lit(1)).cast("int").alias("months"),
                 *[F.first(c).alias(c) for c in state])
            .select("agent_id", "from_month", "to_month", "months", *state))


def grade_changes(history: DataFrame) -> DataFrame:
    """Grade changes between an agent's snapshots of consecutive calendar months."""
    rows = clean_history(history).withColumn("_idx", _month_index(F.col("month_key")))
    w = Window.partitionBy("agent_id").orderBy("month_key")
    return (rows.withColumn("old_type", F.lag("agent_type").over(w))
            .withColumn("_prev", F.lag("_idx").over(w))
            .where((F.col("_prev") == F.col("_idx") - 1) & ~F.col("old_type").eqNullSafe(F.col("agent_type")))
            .select("agent_id", "month_key", "old_type", F.col("agent_type").alias("new_type")))


def supervisor_ratio(history: DataFrame) -> DataFrame:
    """Per branch and month: distinct agents, distinct supervisors and their ratio.

    Two plain aggregations (per agent, then per branch and month) instead of two
    distinct counts, which Spark would run by expanding every row twice.
    """
    sup = rstrip_spaces("agent_type").isin(*SUPERVISOR_GRADES)
    per_agent = (history.groupBy("branch_id", "month_key", "agent_id")
                 .agg(F.max(sup.cast("int")).alias("_sup")))
    return (per_agent.groupBy("branch_id", "month_key")
            .agg(F.count(F.lit(1)).alias("agents"), F.count_if(F.col("_sup") == 1).alias("supervisors"))
            .withColumn("ratio", F.col("supervisors").cast("double") / F.col("agents").cast("double")))


def new_agent_activation(roster: DataFrame, bookings: DataFrame, first_hire, last_hire) -> DataFrame:
    """Days from hire to first positive sale for agents hired in a span."""
    hired = (roster.where(F.col("hire_date").between(F.lit(first_hire), F.lit(last_hire)))
             .select("agent_id", strip_spaces("channel").alias("channel"), "hire_date"))
    sale_days = (bookings.where((F.col("gross_premium") > 0) & F.col("sale_date").isNotNull())
                 .select("agent_id", "sale_date").distinct())
    first = (hired.select("agent_id", "hire_date").join(sale_days, "agent_id", "inner")
             .where(F.col("sale_date") >= F.col("hire_date"))
             .groupBy("agent_id").agg(F.min("sale_date").alias("first_sale")))
    return (hired.join(first, "agent_id", "left")
            .select("agent_id", "channel", "hire_date", "first_sale",
                    F.datediff("first_sale", "hire_date").alias("days_to_first_sale")))
