"""Hand-worked cases: trends, related reports, SQL functions, label export and catalog clean-up."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from kpiloom.config import CHINESE_EXPORT
from kpiloom.functions import sql
from kpiloom.operators import usage as usage_operators
from kpiloom.plans import analytics, ingest, kpis, mart, usage
from kpiloom.sources.schemas import REPORT_CATALOG
from kpiloom.sources.store import CommittedTable

from .tables import booking, write_inputs

TS = datetime(2025, 6, 16)


def d(text):
    return date.fromisoformat(text)


def stored(period, value, dept="Li Dept", level="team", branch="North"):
    return "YX", level, branch, "East", dept, None, "gross_premium", period, Decimal(value), None, TS


INPUTS = {
    "premium_bookings": [
        # Agent 1 has moved from team 11 to 12; agent 2 isn't on the roster; agent 3 sold a year ago only.
        booking(1, 1, "YX ", 1, 1, 10, 11, "2025-06-03", 100, 90, datetime(2025, 6, 20)),
        booking(1, 1, "YX ", 1, 1, 10, 11, "2025-06-03", 100, 90, datetime(2025, 6, 20)),
        booking(2, 1, "YX", 1, 1, 10, 11, "2024-06-30", 40, 30, datetime(2024, 7, 2, 9)),
        booking(3, 2, "YX", 1, 1, 10, None, "2025-06-30", -60, -50, datetime(2025, 7, 5)),
        booking(4, 3, "YX", 1, 1, 10, 12, "2024-06-01", 10, 10, datetime(2024, 6, 1)),
        booking(5, 1, "YX", 1, 1, 10, 11, "2025-06-05", None, None, datetime(2025, 6, 6))],
    "agent_roster": [(1, "YX", 1, 1, 10, 12, d("2025-02-10"), None), (3, "YX ", 1, 1, 10, 12, d("2025-02-01"), d("2025-03-31")),
                     (4, "YX", 1, 1, 10, 12, d("2025-02-20"), d("2025-02-01")), (5, "SZ", 1, 7, None, None, None, None)],
    "branch_names": [(1, "North  ")], "area_names": [(1, " East")],
    "kpi_store": [stored(202412, 5), stored(202501, 7), stored(202501, 1), stored(202503, 9), stored(20250301, 2),
                  stored(202501, 3, None), stored(202501, 11, None, "dept", "TOTAL")],
    "report_catalog": [(3, "a", " A "), (1, "a", "  "), (2, "a", "B"), (4, "b", None), (5, "b", None), (6, "B", "b"), (7, "c", "c")],
    # Made-up log lines: a and b share two of three users, c one with each.
    "visit_log": [(f"{r}##2025-01-01 10:00:00##{u}##",) for r, u in
                  ["a1", "a2", "b1", "b2", "b3", "c1", "a1", "B9", "x1", "x2"]],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("trends")), INPUTS)


def rows(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=str)


def test_premium_follows_agents_to_their_present_team(spark, folder):
    got = rows(analytics.premium_restatement(spark, folder), "team_leader_id", "month_key", "booked_value", "restated_value")
    assert got == sorted([(11, 202506, 100, 0), (12, 202506, 0, 100), (None, 202506, -60, -60), (11, 202406, 40, 0),
                          (12, 202406, 10, 50)], key=lambda r: str((r[0], r[1], Decimal(r[2]).quantize(Decimal("0.0001")))))


def test_completeness_counts_days_after_month_end(spark, folder):
    got = rows(analytics.month_close_completeness(spark, folder), "month_key", "delay", "bookings", "recorded", "share")
    assert got == [(202406, 0, 1, 10, 0.2), (202406, 2, 2, 50, 1.0), (202506, 0, 1, 100, 2.5), (202506, 5, 2, 40, 1.0)]


def test_change_by_agents_kept_gained_and_lost(spark, folder):
    got = rows(analytics.premium_change_drivers(spark, folder), "driver", "agents", "current_value", "prior_value", "change")
    assert got == [("gained", 1, -60, 0, -60), ("kept", 1, 100, 40, 60), ("lost", 1, 0, 10, -10)]


def test_retention_by_month_end(spark, folder):
    got = rows(analytics.agent_retention(spark, folder, d("2025-04-30")), "hire_month", "months", "hired", "remaining")
    assert got == [(202502, 0, 3, 2), (202502, 1, 3, 2), (202502, 2, 3, 1)]
    assert analytics.agent_retention(spark, folder, d("2025-04-29")).count() == 2


@pytest.mark.parametrize("portion", [100, 1])  # 1: every report of a user in a portion of its own
def test_related_reports(spark, folder, portion, monkeypatch):
    monkeypatch.setattr(usage_operators, "USER_PORTION", portion)
    got = rows(usage.related_reports(spark, folder), "report_id", "rank", "related_id", "shared_users", "overlap")
    assert got == [("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 0.5), ("b", 1, "a", 2, 2 / 3), ("b", 2, "c", 1, 1 / 3),
                   ("c", 1, "a", 1, 0.5), ("c", 2, "b", 1, 1 / 3)]


def test_history_skips_no_month(spark, folder):
    got = rows(mart.mart_period_history(spark, folder, {"dept_name": "Li Dept"}), "team_name", "period_key", "value", "change")
    assert got == [("Leaderless Team", 202412, 5, None), ("Leaderless Team", 202501, 8, 3), ("Leaderless Team", 202503, 9, None),
                   ("Leaderless Team", 20250301, 2, None)]
    assert mart.mart_period_history(spark, folder, {"team_name": None}).count() == 1


def test_export_labels(spark, folder):
    own = replace(CHINESE_EXPORT, total="Sum", columns={"kpi": "measure"})
    got = rows(mart.mart_label_export(spark, folder, own).where("period_key = 202501"), "level", "branch_name", "dept_name",
               "team_name", "measure")
    assert got == [("营业组", "North", "Li部", "无头组", "规模保费")] * 2 + [
        ("营业组", "North", "无头部", "无头组", "规模保费"), ("营业部", "Sum", None, None, "规模保费")]


def test_one_listing_per_report(spark, folder, scratch):
    assert rows(ingest.report_catalog_ingest(spark, folder, scratch), "*") == [
        (2, "a", "B"), (4, "b", None), (6, "B", "b"), (7, "c", "c")]
    surplus = CommittedTable(spark, f"{scratch}/quarantine", REPORT_CATALOG).read()
    assert rows(surplus, "*") == [(1, "a", "  "), (3, "a", " A "), (5, "b", None)]


def test_sql_functions_equal_the_jobs(spark, folder):
    sql.register(spark, folder)
    month = "DATE '2025-06-01', DATE '2025-06-30', 'YX'"
    for lower in (-10000000, 0, 1000):
        job = kpis.team_premium(spark, folder, lo=lower)
        assert rows(spark.sql(f"SELECT * FROM team_performance({month}, {lower})"), *job.columns) == rows(job, "*")
    job = kpis.opening_headcount(spark, folder)
    assert rows(spark.sql("SELECT * FROM team_roster(DATE '2025-06-01', DATE '2025-06-01', 'YX')"), "*") == rows(job, "*")
    assert tuple(spark.sql("SELECT branch_label(1), area_label(1), branch_label(2), area_label(NULL)").first()) == (
        "North", "East", None, None)
    plan = spark.sql(f"SELECT * FROM team_performance({month})")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(sale_date,2025-06-01)" in plan


def test_productivity(spark, folder):
    got = rows(analytics.team_productivity(spark, folder), "team_leader_id", "branch_name", "gross_premium", "active_agents",
               "headcount", "premium_per_agent", "active_share")
    assert got == [(11, "North", 100, 1, 0, None, None), (12, "North", 0, 0, 1, 0.0, 0.0), (None, "North", -60, 0, 0, None, None)]
