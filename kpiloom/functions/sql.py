"""Team measures and unit names as functions for SQL statements.

``register`` gives a session these functions over the tables of a folder:

* ``team_performance(first_day, last_day, sales_channel, lower, upper)``: a table with the premium of every
  team over agents whose standard premium lies from ``lower`` to ``upper``; the bounds may be left out.
* ``team_roster(first_day, last_day, sales_channel)``: a table with the agents of every team who were on the
  books on all of these days.
* ``branch_label(code)`` and ``area_label(code)``: the trimmed name of a branch or area, NULL if it is unknown.

They are Spark SQL functions, so Catalyst inlines them: the dates of a call reach the Parquet scan, and a name
becomes a join. They last as long as the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from kpiloom.config import BAND_UPPER, PREMIUM_BAND_LOWER
from kpiloom.sources.tables import Inputs

TABLES = ("premium_bookings", "agent_roster", "branch_names", "area_names")
TEAM = "branch_id INT, area_id INT, dept_leader_id BIGINT, team_leader_id BIGINT"
KEYS = "channel, branch_id, area_id, dept_leader_id, team_leader_id"

# A parameter may stand only in a WHERE clause. So agents within the bounds bring their sums, and all agents bring
# zeros, which keep teams without any agent in the band.
TEAM_PERFORMANCE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION team_performance(
    first_day DATE, last_day DATE, sales_channel STRING, lower DECIMAL(18, 4) DEFAULT {PREMIUM_BAND_LOWER},
    upper DECIMAL(18, 4) DEFAULT {BAND_UPPER})
RETURNS TABLE (channel STRING, {TEAM}, gross_premium DECIMAL(28, 4), standard_premium DECIMAL(28, 4),
               in_band_agents BIGINT)
RETURN WITH agents AS (
    SELECT {KEYS}, agent_id, sum(gross_premium) AS gross, sum(standard_premium) AS standard
    FROM (SELECT DISTINCT booking_id, trim(BOTH ' ' FROM channel) AS channel, branch_id, area_id, dept_leader_id,
                          team_leader_id, agent_id, gross_premium, standard_premium
          FROM sql_premium_bookings
          WHERE sale_date BETWEEN first_day AND last_day AND trim(BOTH ' ' FROM channel) = sales_channel)
    GROUP BY {KEYS}, agent_id)
SELECT {KEYS}, CAST(coalesce(sum(gross), 0) AS DECIMAL(28, 4)), CAST(coalesce(sum(standard), 0) AS DECIMAL(28, 4)),
       sum(n)
FROM (SELECT {KEYS}, gross, standard, 1 AS n FROM agents WHERE standard BETWEEN lower AND upper
      UNION ALL SELECT {KEYS}, 0, 0, 0 FROM agents)
GROUP BY {KEYS}"""

TEAM_ROSTER = f"""
CREATE OR REPLACE TEMPORARY FUNCTION team_roster(first_day DATE, last_day DATE, sales_channel STRING)
RETURNS TABLE (channel STRING, {TEAM}, headcount BIGINT)
RETURN SELECT {KEYS}, count(*)
FROM (SELECT trim(BOTH ' ' FROM channel) AS channel, branch_id, area_id, dept_leader_id, team_leader_id
      FROM sql_agent_roster
      WHERE hire_date <= first_day AND (leave_date IS NULL OR leave_date >= last_day)
            AND trim(BOTH ' ' FROM channel) = sales_channel)
GROUP BY {KEYS}"""

UNIT_LABEL = """
CREATE OR REPLACE TEMPORARY FUNCTION {unit}_label(code INT) RETURNS STRING
RETURN (SELECT max(trim(BOTH ' ' FROM {unit}_name)) FROM sql_{unit}_names WHERE {unit}_id = code)"""


def register(spark: SparkSession, base_dir: str) -> None:
    """Create the functions in the session, over the tables of ``base_dir``."""
    inputs = Inputs(spark, base_dir)
    for name in TABLES:
        getattr(inputs, name).createOrReplaceTempView(f"sql_{name}")
    for statement in (TEAM_PERFORMANCE, TEAM_ROSTER, UNIT_LABEL.format(unit="branch"), UNIT_LABEL.format(unit="area")):
        spark.sql(statement)
