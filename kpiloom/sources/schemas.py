"""Declared schemas of every input table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MEASURE = T.DecimalType(28, 4)

PREMIUM_BOOKINGS = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("policy_no", T.StringType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("dept_leader_id", T.LongType()),
    T.StructField("team_leader_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("gross_premium", MONEY),
    T.StructField("standard_premium", MONEY),
    T.StructField("booked_at", T.TimestampNTZType()),
])

# Every booking once (rows unfit for the clean table included), partitioned by sale month.
DEDUPLICATED_BOOKINGS = T.StructType(PREMIUM_BOOKINGS.fields + [T.StructField("sale_month", T.IntegerType())])

AGENT_ROSTER = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("dept_leader_id", T.LongType()),
    T.StructField("team_leader_id", T.LongType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("leave_date", T.DateType()),
])

AGENT_DIRECTORY = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("agent_name", T.StringType()),
])

AGENT_HISTORY = T.StructType([
    T.StructField("month_key", T.IntegerType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("agent_type", T.StringType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("team_name", T.StringType()),
])

BRANCH_NAMES = T.StructType([
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("branch_name", T.StringType()),
])

AREA_NAMES = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("area_name", T.StringType()),
])

REPORT_CATALOG = T.StructType([
    T.StructField("catalog_pos", T.IntegerType()),
    T.StructField("report_id", T.StringType()),
    T.StructField("title", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("category_pos", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword_pos", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
])

VISIT_LOG = T.StructType([T.StructField("line", T.StringType())])

# The stored KPI table: one row per unit, KPI and period.
KPI_STORE = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("kpi", T.StringType()),
    T.StructField("period_key", T.IntegerType()),
    T.StructField("current_value", MEASURE),
    T.StructField("prior_value", MEASURE),
    T.StructField("processed_at", T.TimestampNTZType()),
])

STORE_COLUMNS = tuple(f.name for f in KPI_STORE.fields)
NAME_COLUMNS = ("branch_name", "area_name", "dept_name", "team_name")
SLICE_COLUMNS = ("channel", "level", "kpi", "period_key")
# Organisation key of a sales team as the sales system delivers it.
TEAM_KEY = ("branch_id", "area_id", "dept_leader_id", "team_leader_id")

TABLES = {
    "premium_bookings": PREMIUM_BOOKINGS,
    "agent_roster": AGENT_ROSTER,
    "agent_directory": AGENT_DIRECTORY,
    "agent_history": AGENT_HISTORY,
    "branch_names": BRANCH_NAMES,
    "area_names": AREA_NAMES,
    "report_catalog": REPORT_CATALOG,
    "category_rules": CATEGORY_RULES,
    "visit_log": VISIT_LOG,
    "kpi_store": KPI_STORE,
}

AGENT_MONTH_PANEL = T.StructType(AGENT_HISTORY.fields[:5] + [
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("gross_premium", MEASURE),
    T.StructField("bookings", T.LongType()),
    T.StructField("gross_12m", MEASURE),
    T.StructField("months_idle", T.IntegerType()),
])
