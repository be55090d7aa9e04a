"""Sales analytics jobs over the bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kpiloom.config import SALES_CHANNELS
from kpiloom.functions import sql
from kpiloom.functions.periods import month_end, month_start
from kpiloom.operators import analytics, approx, trends
from kpiloom.session import new_work_dir
from kpiloom.sources.schemas import AGENT_MONTH_PANEL, TEAM_KEY
from kpiloom.sources.store import CommittedTable
from kpiloom.sources.tables import Inputs


def agent_monthly_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium and bookings per agent, channel and sale month."""
    return analytics.agent_monthly_production(Inputs(spark, base_dir).premium_bookings)


def band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents per channel, month and exclusive production band."""
    return analytics.band_distribution(Inputs(spark, base_dir).premium_bookings)


def band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents by the production bands they were in last month and are in now."""
    return analytics.band_transitions(Inputs(spark, base_dir).premium_bookings)


def ytd_premium_by_team(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15)) -> DataFrame:
    """Year-to-date premium per team beside the same span a year earlier."""
    return analytics.ytd_premium_by_team(Inputs(spark, base_dir).premium_bookings, as_of)


def top_teams(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Ten teams with the highest banded gross premium per branch."""
    return analytics.top_teams(Inputs(spark, base_dir).premium_bookings, month)


def channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross premium of both channels and the agency share per branch and month."""
    return analytics.channel_mix(Inputs(spark, base_dir).premium_bookings)


def dept_growth_ranking(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Departments ranked by year-over-year gross premium growth within branch."""
    return analytics.dept_growth_ranking(Inputs(spark, base_dir).premium_bookings, month)


def agent_leaderboard(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Top twenty agents by gross premium per channel, with names."""
    t = Inputs(spark, base_dir)
    return analytics.agent_leaderboard(t.premium_bookings, t.agent_directory, month)


def approx_production_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated quantiles of agent monthly standard premium."""
    return approx.approx_production_quantiles(Inputs(spark, base_dir).premium_bookings)


def approx_active_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct selling agents per branch and month."""
    return approx.approx_active_agents(Inputs(spark, base_dir).premium_bookings)


def premium_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium per team and month as booked, beside that of the agents who are in the team today."""
    t = Inputs(spark, base_dir)
    return trends.premium_restatement(t.premium_bookings, t.agent_roster)


def month_close_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sale month's premium recorded by each day after month end."""
    return trends.month_close_completeness(Inputs(spark, base_dir).premium_bookings)


def premium_change_drivers(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Each branch's year-over-year change in gross premium, by agents kept, gained and lost."""
    return trends.premium_change_drivers(Inputs(spark, base_dir).premium_bookings, month)


def agent_retention(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15)) -> DataFrame:
    """Agents of each hire month still on the books after every further whole month."""
    return trends.agent_retention(Inputs(spark, base_dir).agent_roster, as_of)


def agent_month_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grade, tenure, production and idle time of every employed agent and month, stored by month."""
    t = Inputs(spark, base_dir)
    table = CommittedTable(spark, out_dir or new_work_dir(spark, "agent_month_panel"), AGENT_MONTH_PANEL, partition_by=("month_key",))
    table.write(trends.agent_month_panel(t.agent_history, t.agent_roster, t.premium_bookings))
    return table.read()


def month_end_forecast(spark: SparkSession, base_dir: str, as_of: date = date(2025, 6, 15)) -> DataFrame:
    """Each branch's premium of the running month, forecast from what is recorded so far."""
    return trends.month_end_forecast(Inputs(spark, base_dir).premium_bookings, as_of)


CHANNEL_MEASURES = """
    SELECT *, 0 AS active_agents, 0 AS headcount
    FROM (SELECT {team}, gross_premium FROM team_performance(:first, :last, '{channel}'))
    UNION ALL SELECT {team}, 0, in_band_agents, 0 FROM team_performance(:first, :last, '{channel}', lower => 0)
    UNION ALL SELECT {team}, 0, 0, headcount FROM team_roster(:first, :first, '{channel}')"""

TEAM_PRODUCTIVITY = """
WITH teams AS (
    SELECT {team}, CAST(sum(gross_premium) AS DECIMAL(28, 4)) AS gross_premium, sum(active_agents) AS active_agents,
           sum(headcount) AS headcount
    FROM ({measures}) GROUP BY {team})
SELECT {team}, branch_label(branch_id) AS branch_name, area_label(area_id) AS area_name, gross_premium, active_agents,
       headcount, CAST(gross_premium AS DOUBLE) / nullif(headcount, 0) AS premium_per_agent,
       active_agents / nullif(headcount, 0) AS active_share
FROM teams"""


def team_productivity(spark: SparkSession, base_dir: str, month: int = 202506) -> DataFrame:
    """Premium per agent and share of active agents per team: one SQL statement over the registered functions."""
    sql.register(spark, base_dir)
    team = ", ".join(("channel", *TEAM_KEY))
    measures = "\n    UNION ALL".join(CHANNEL_MEASURES.format(team=team, channel=c) for c in SALES_CHANNELS)
    return spark.sql(TEAM_PRODUCTIVITY.format(team=team, measures=measures),
                     args={"first": month_start(month), "last": month_end(month)})
