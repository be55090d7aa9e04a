"""Small made-up inputs whose results are worked out by hand, one job at a time."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiloom.config import CHINESE_LABELS
from kpiloom.plans import analytics, kpis, mart, quality, usage
from kpiloom.sources.tables import read_table, table_path

from .tables import booking, write_inputs
from .test_usage_golden import CATALOG, LOG, RULES

TS = datetime(2025, 6, 16)
LATE = datetime(2025, 7, 5)


def stored(channel, dept, kpi, period, current, prior, branch="B"):
    return channel, "team", branch, "A", dept, "T", kpi, period, Decimal(current), prior and Decimal(prior), TS


TWICE = stored("YX", "D", "gross_premium", 20250615, 1, 1)
INPUTS = {
    "premium_bookings": [
        booking(1, 1, "YX", 1, 1, 10, 11, "2025-06-03", 100, 90), booking(1, 1, "YX", 1, 1, 10, 11, "2025-06-03", 100, 90),
        booking(2, 2, "SZ", 1, 1, None, 11, "2025-06-10", 50, 40, LATE),
        booking(3, 9, "YX", 7, None, 10, 11, "2024-05-31", 5, 4)],
    "agent_roster": [(1, "YX", 1, 1, 10, 11, date(2025, 5, 1), None), (2, "SZ", 1, 1, None, 11, date(2022, 6, 1), None),
                     (3, "SZ", 1, 1, None, 11, date(2025, 5, 2), None)],
    "agent_directory": [(1, "Li "), (1, "Wu"), (10, "Ann"), (11, "Bo "), (11, "Bo")],
    "agent_history": [(202506, 1, "AS ", 1, 1, "d", "t"), (202506, 1, "AS ", 1, 1, "d", "t"), (202506, 2, "XX", 1, 1, "d", "t")],
    "branch_names": [(1, "North")], "area_names": [(1, "East")],
    "kpi_store": [stored("YX", None, "gross_premium", 202506, 10, 5), stored("SZ", None, "gross_premium", 202506, 3, None),
                  TWICE, TWICE],
    "visit_log": LOG, "report_catalog": CATALOG, "category_rules": RULES,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("cases")), INPUTS)


def d(text):
    return date.fromisoformat(text)


CASES = [
    (quality.booking_duplicates, {}, ["booking_id", "copies"], [(1, 2)]),
    (quality.late_bookings, {}, ["booking_id", "lag_days"], [(2, 25)]),
    (quality.orphan_bookings, {}, ["booking_id", "reasons"], [(3, ["agent", "branch"])]),
    (quality.directory_conflicts, {}, ["agent_id", "entries", "names", "is_leader"], [(1, 2, 2, False), (11, 2, 1, True)]),
    (quality.history_duplicates, {}, ["month_key", "agent_id", "copies"], [(202506, 1, 2)]),
    (quality.supervisor_ratio, {}, ["branch_id", "month_key", "agents", "supervisors", "ratio"], [(1, 202506, 2, 1, 0.5)]),
    (quality.new_agent_activation, {}, ["agent_id", "first_sale", "days_to_first_sale"],
     [(1, d("2025-06-03"), 33), (3, None, None)]),
    (kpis.tenure_band_headcount, {}, ["channel", "headcount"], [("SZ", 1), ("SZ", 1), ("YX", 1)]),
    (kpis.team_premium, {"lo": 91}, ["gross_premium", "in_band_agents"], [(0, 0)]),
    (kpis.team_premium, {"lo": 90, "hi": 90}, ["gross_premium", "in_band_agents"], [(100, 1)]),
    (analytics.agent_monthly_production, {}, ["agent_id", "month_key", "gross_premium", "bookings"],
     [(1, 202506, 100, 1), (2, 202506, 50, 1), (9, 202405, 5, 1)]),
    (analytics.ytd_premium_by_team, {}, ["channel", "branch_id", "ytd_gross", "prior_ytd_gross"],
     [("SZ", 1, 50, 0), ("YX", 1, 100, 0), ("YX", 7, 0, 5)]),
    (mart.purge_daily_rows, {}, ["channel", "period_key"], [("SZ", 202506), ("YX", 202506)]),
    (mart.fill_leaderless, {}, ["period_key", "dept_name"],
     [(202506, "Leaderless Dept"), (202506, "Leaderless Dept"), (20250615, "D"), (20250615, "D")]),
    (mart.combine_channels, {}, ["channel", "dept_name", "current_value", "prior_value"], [("ALL", None, 13, 5), ("ALL", "D", 2, 2)]),
    (mart.kpi_yoy_change, {}, ["channel", "change", "growth"], [("SZ", None, None), ("YX", 5, 1.0), ("YX", 0, 0.0), ("YX", 0, 0.0)]),
    (mart.mart_duplicate_rows, {}, ["period_key", "copies"], [(20250615, 2)]),
    (mart.slice_inventory, {}, ["channel", "period_key", "grain", "rows", "total_rows"],
     [("SZ", 202506, "month", 1, 0), ("YX", 202506, "month", 1, 0), ("YX", 20250615, "day", 2, 0)]),
    (mart.kpi_wide_view, {}, ["channel", "period_key", "gross_premium_cur", "supervisors_cur"],
     [("SZ", 202506, 3, None), ("YX", 202506, 10, None), ("YX", 20250615, 2, None)]),
    (usage.visit_counts, {"pattern": "2015"}, ["report_id", "visits"],
     [("ghost", 1), ("misc", 1), ("prem_daily", 5), ("stf_roll", 1), ("truncated-2015", 1)]),
    (usage.uncatalogued_reports, {}, ["report_id", "visits"], [("ghost", 1)]),
    (usage.unvisited_reports, {}, ["report_id"], []),
    (usage.uncategorised_reports, {"pattern": "2015"}, ["report_id", "visits"], [("misc", 1)]),
    (usage.daily_report_visits, {}, ["report_id", "visit_date", "visits", "users"],
     [("ghost", d("2015-02-01"), 1, 1), ("misc", d("2015-02-01"), 1, 1), ("prem_daily", d("2014-12-31"), 1, 1),
      ("prem_daily", d("2015-03-01"), 1, 1), ("prem_daily", d("2015-03-02"), 1, 1), ("quote_sum", d("2014-05-01"), 1, 1),
      ("stf_roll", d("2015-01-05"), 1, 1)]),
    (usage.report_distinct_users, {"start": d("2015-02-01"), "end": d("2015-03-02")}, ["report_id", "visits", "users"],
     [("ghost", 1, 1), ("misc", 1, 1), ("prem_daily", 2, 2)]),
    (usage.user_report_activity, {}, ["user_id", "visits", "reports", "active_days"],
     [("u1", 3, 3, 3), ("u2", 1, 1, 1), ("u2015", 1, 1, 1), ("u3", 2, 2, 1)]),
    (usage.report_usage_trend, {"year": 2015}, ["report_id", "month_key", "visits", "prior_visits"],
     [("ghost", 201502, 1, 0), ("misc", 201502, 1, 0), ("prem_daily", 201503, 2, 0), ("prem_daily", 201512, 0, 1),
      ("quote_sum", 201505, 0, 1), ("stf_roll", 201501, 1, 0)]),
    (usage.top_reports_per_category, {"pattern": "2015"}, ["category", "rank", "report_id", "visits"],
     [("Printed", 1, "prem_daily", 5), ("Screens", 1, "stf_roll", 1)]),
    (usage.category_monthly_visits, {}, ["category", "month_key", "visits"],
     [("Printed", 201405, 1), ("Printed", 201412, 1), ("Printed", 201503, 2), ("Screens", 201501, 1)]),
]


def _exact(row):
    return tuple(float(v) if isinstance(v, (int, Decimal)) else v for v in row)


@pytest.mark.parametrize("job, options, columns, expected", CASES, ids=lambda v: getattr(v, "__name__", ""))
def test_job(spark, folder, job, options, columns, expected):
    rows = [_exact(r) for r in job(spark, folder, **options).select(*columns).collect()]
    assert sorted(rows, key=str) == sorted(map(_exact, expected), key=str)


def test_reports_listed_twice_or_under_two_categories(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "report_catalog": [(1, "prem_roll", "x"), (2, "prem_roll", None), (3, "roll", "r")], "category_rules": RULES})
    assert [tuple(r) for r in usage.catalog_conflicts(spark, folder).collect()] == [("prem_roll", 2, ["x", None])]
    assert sorted(tuple(r) for r in usage.multi_category_reports(spark, folder).collect()) == [
        (1, "prem_roll", ["Printed", "Screens"]), (2, "prem_roll", ["Printed", "Screens"])]


def test_usage_from_text_files_and_a_second_run(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    (folder / "visit_log.txt").write_text("".join(f"{r[0]}\n" for r in LOG))
    (folder / "report_catalog.txt").write_text("prem_daily##Daily\n\nstf_roll##Staff##list\nmisc\n")
    for pattern, visits in (("2015", [5, 1, 1]), ("2014", [1])):
        rows = usage.report_usage(spark, str(folder), pattern, out).orderBy("catalog_pos").collect()
        assert [r.visits for r in rows] == visits
        lines = [r.value for r in spark.read.text(usage.usage_file_path(spark, out)).collect()]
        assert lines == [f"{r.report_id}##{r.title or ''}##{r.visits}" for r in rows]
    catalog = read_table(spark, str(folder), "report_catalog").orderBy("catalog_pos").collect()
    assert [tuple(r) for r in catalog] == [(1, "prem_daily", "Daily"), (3, "stf_roll", "Staff##list"), (4, "misc", None)]


def test_second_runs_replace_what_readers_see(spark, folder, scratch):
    for _ in range(2):
        assert usage.visit_log_parse(spark, folder, out_dir=scratch).count() == 7
        assert usage.quarantined_lines(spark, scratch).count() == 4
        assert usage.report_directory(spark, folder, "2015", out_dir=scratch).count() == 4


def test_renamed_column_fails(spark, folder, tmp_path):
    spark.read.parquet(table_path(folder, "branch_names")).withColumnRenamed("branch_name", "name").write.parquet(
        table_path(str(tmp_path), "branch_names"))
    with pytest.raises(ValueError, match="branch_name"):
        read_table(spark, str(tmp_path), "branch_names")


def test_labels_of_a_refresh(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), INPUTS | {"agent_directory": [(10, "Ann"), (11, "Bo ")], "kpi_store": []})
    rows = mart.kpi_mart_refresh(spark, folder, d("2025-06-15"), labels=CHINESE_LABELS).where(
        (F.col("level") == "team") & (F.col("kpi") == "gross_premium") & F.col("channel").isin("YX", "SZ")
        & (F.col("branch_name") == "North") & (F.col("period_key") == 202506))
    assert sorted((r.dept_name, r.team_name) for r in rows.collect()) == [("Ann部", "Bo组"), ("无头部", "Bo组")]
