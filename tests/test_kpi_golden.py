"""Hand-worked KPI mart cases: month bounds, refunds, NULL-key splits, roll-ups and channels."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import kpis, mart

from .tables import booking, write_inputs

# Made-up agents, leaders and sales for the test.
DIRECTORY = [(100, "Li "), (200, "Wu"), (201, "Xu")]
BRANCHES = [(1, "North ")]
AREAS = [(101, " Harbour")]
SALES = [
    booking(1, 1, "YX", 1, 101, 100, 200, "2015-06-01", 1000, 600),
    booking(2, 1, "YX", 1, 101, 100, 200, "2015-06-30", 800, 400),
    booking(3, 1, "YX", 1, 101, 100, 200, "2015-07-01", 9999, 9999),
    booking(4, 1, "YX", 1, 101, 100, 200, "2014-06-15", 5000, 3000),
    booking(5, 2, "YX", 1, 101, 100, 200, "2015-06-10", -300, -100),
    booking(6, 3, "YX", 1, 101, 100, 201, "2014-06-20", 700, 500),
    booking(7, 4, "YX", 1, 101, 100, None, "2015-06-05", 50, 20),
    booking(8, 4, "YX", 1, 101, 100, None, "2014-06-05", 40, 10),
    booking(9, 5, "SZ ", 1, 101, 100, 200, "2015-06-07", 200, 100),
    # A re-sent copy counts once.
    booking(9, 5, "SZ ", 1, 101, 100, 200, "2015-06-07", 200, 100),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("kpi")), {
        "premium_bookings": SALES, "agent_directory": DIRECTORY, "branch_names": BRANCHES,
        "area_names": AREAS})


def _values(df, kpi="gross_premium", period=201506):
    rows = (df.where((F.col("kpi") == kpi) & (F.col("period_key") == period))
            .select("channel", "level", "branch_name", "area_name", "dept_name", "team_name",
                    "current_value", "prior_value").collect())
    return sorted(((tuple(r[:6]), (int(r[6]), int(r[7]))) for r in rows), key=str)


def test_team_level_gross(spark, folder):
    out = mart.kpi_mart_refresh(spark, folder, as_of=date(2015, 7, 2), mode="lookback")
    team = [(k[0], k[5], v) for k, v in _values(out) if k[1] == "team"]
    assert sorted(team, key=str) == sorted([
        ("YX", "Wu Team", (1500, 5000)), ("YX", "Xu Team", (0, 700)),
        ("YX", "Leaderless Team", (50, 0)), ("YX", "Leaderless Team", (0, 40)), ("YX", "", (1550, 5740)),
        ("SZ", "Wu Team", (200, 0)), ("SZ", "", (200, 0)),
        ("ALL", "Wu Team", (1700, 5000)), ("ALL", "Xu Team", (0, 700)),
        ("ALL", "Leaderless Team", (50, 40)), ("ALL", "", (1750, 5740)),
    ], key=str)
    # Each upper level adds one detail and one total row per channel value.
    assert len(_values(out)) == 29
    totals = [k for k, _ in _values(out) if k[2] == "TOTAL"]
    assert all(k[3:] == ("", "", "") for k in totals) and len(totals) == 12


def test_names_are_trimmed_with_suffix(spark, folder):
    out = kpis.monthly_kpis(spark, folder, as_of=date(2015, 6, 15))
    row = out.where((F.col("kpi") == "gross_premium") & (F.col("team_name") == "Wu Team")).first()
    assert (row.branch_name, row.area_name, row.dept_name) == ("North", "Harbour", "Li Dept")


def test_band_counts(spark, folder):
    out = kpis.monthly_kpis(spark, folder, as_of=date(2015, 6, 15))
    def get(kpi):
        r = out.where((F.col("kpi") == kpi) & (F.col("channel") == "YX") & (F.col("team_name") == "Wu Team")
                      & (F.col("period_key") == 201506)).first()
        return int(r.current_value), int(r.prior_value)
    assert get("active_agents") == (1, 1)
    assert get("agents_1k") == (1, 1)
    assert get("agents_3k") == (0, 1)


def test_null_safe_pairs_leaderless_team(spark, folder):
    split = kpis.yoy_gross_by_team(spark, folder, month=201506).where(F.col("team_name").isNull()).collect()
    merged = kpis.yoy_gross_by_team_null_safe(spark, folder, month=201506).where(F.col("team_name").isNull()).collect()
    assert sorted((int(r.current_value), int(r.prior_value)) for r in split) == [(0, 40), (50, 0)]
    assert [(int(r.current_value), int(r.prior_value)) for r in merged] == [(50, 40)]


def test_ambiguous_leader_fails(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "premium_bookings": SALES, "agent_directory": DIRECTORY + [(200, "Wu Two")],
        "branch_names": BRANCHES, "area_names": AREAS})
    with pytest.raises(Exception, match="ambiguous"):
        kpis.team_unit_names(spark, folder).collect()


def test_same_named_leaders_merge_in_rollup(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "premium_bookings": [booking(1, 1, "YX", 1, 101, 100, 200, "2015-06-01", 10, 5),
                             booking(2, 2, "YX", 1, 101, 300, 201, "2015-06-02", 20, 5)],
        "agent_directory": [(100, "Li"), (300, "Li"), (200, "Wu"), (201, "Xu")],
        "branch_names": BRANCHES, "area_names": AREAS})
    out = mart.kpi_mart_refresh(spark, folder, as_of=date(2015, 7, 2), mode="lookback")
    dept = [v for k, v in _values(out) if k[0] == "YX" and k[1] == "dept" and k[4] == "Li Dept"]
    assert dept == [(30, 0)]


def test_unknown_branch_stays_null(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "premium_bookings": [booking(1, 1, "YX", 9, 901, 100, 200, "2015-06-01", 10, 5)],
        "agent_directory": DIRECTORY, "branch_names": BRANCHES, "area_names": AREAS})
    out = mart.kpi_mart_refresh(spark, folder, as_of=date(2015, 7, 2), mode="lookback")
    branch = [k for k, _ in _values(out) if k[0] == "YX" and k[1] == "branch"]
    assert sorted(branch, key=str) == sorted([("YX", "branch", None, "", "", ""),
                                              ("YX", "branch", "TOTAL", "", "", "")], key=str)


def test_leap_day_has_empty_prior(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "premium_bookings": [booking(1, 1, "YX", 1, 101, 100, 200, "2016-02-29", 10, 5),
                             booking(2, 1, "YX", 1, 101, 100, 200, "2015-02-28", 99, 50)],
        "agent_directory": DIRECTORY, "branch_names": BRANCHES, "area_names": AREAS})
    out = mart.daily_kpis(spark, folder, as_of=date(2016, 2, 29))
    rows = out.where(F.col("kpi") == "gross_premium").collect()
    assert [(int(r.current_value), int(r.prior_value), r.period_key) for r in rows] == [(10, 0, 20160229)]


def test_supervisor_duplicates_count_twice(spark, tmp_path):
    snap = (201506, 7, "AS ", 1, 101, "Li Dept ", "Wu Team")
    folder = write_inputs(spark, str(tmp_path), {
        "agent_history": [snap, snap, (201406, 7, "AG", 1, 101, "Li Dept", "Wu Team")],
        "branch_names": BRANCHES, "area_names": AREAS})
    rows = kpis.supervisor_headcount(spark, folder, month=201506).collect()
    assert [(r.dept_name, r.team_name, r.current_value, r.prior_value) for r in rows] == [("Li Dept", "Wu Team", 2, 0)]
