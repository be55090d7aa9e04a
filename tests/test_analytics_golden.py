"""Hand-built cases for the analytics jobs' ranking, share and naming rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from kpiloom.plans import analytics

from .tables import booking, write_inputs

# Made-up bookings and directory entries for the test.
SALES = [
    booking(1, 1, "YX", 1, 101, 100, 200, "2025-06-01", 500, 100),
    booking(2, 2, "SZ", 1, 101, 100, 200, "2025-06-02", -500, -100),
    booking(3, 3, "YX", 1, 102, 100, None, "2025-06-03", 300, 100),
    booking(4, 4, "YX", 1, 102, 100, 201, "2025-06-04", 300, 100),
    booking(5, 5, "SZ", 1, 101, 300, 202, "2025-06-05", 50, 10),
    booking(6, 5, "SZ", 1, 101, 300, 202, "2024-06-05", 100, 10),
    booking(7, 6, "SZ", 1, 101, 400, 203, "2025-06-06", 70, 10),
]
DIRECTORY = [(1, " Zed"), (1, "Amy "), (3, None)]


def folder_of(spark, tmp_path):
    return write_inputs(spark, str(tmp_path), {"premium_bookings": SALES, "agent_directory": DIRECTORY})


def test_channel_share_counts_refunds_and_can_leave_zero_to_one(spark, tmp_path):
    folder = folder_of(spark, tmp_path)
    rows = {(r.branch_id, r.month_key): r for r in analytics.channel_mix(spark, folder).collect()}
    june = rows[(1, 202506)]
    assert (int(june.yx_gross), int(june.sz_gross)) == (1100, -380)
    assert abs(june.yx_share - 1100 / 720) < 1e-12
    assert rows[(1, 202406)].yx_share == 0.0


def test_top_teams_break_ties_with_nulls_last(spark, tmp_path):
    rows = analytics.top_teams(spark, folder_of(spark, tmp_path), month=202506).orderBy("rank").collect()
    order = [(r.rank, r.channel, r.area_id, r.team_leader_id, int(r.gross_premium)) for r in rows]
    assert order[:3] == [(1, "YX", 101, 200, 500), (2, "YX", 102, 201, 300), (3, "YX", 102, None, 300)]


def test_department_growth_ranks_null_growth_last(spark, tmp_path):
    rows = (analytics.dept_growth_ranking(spark, folder_of(spark, tmp_path), month=202506)
            .where(F.col("channel") == "SZ").orderBy("rank").collect())
    assert [(r.dept_leader_id, r.growth, r.rank) for r in rows] == [(300, -0.5, 1), (100, None, 2), (400, None, 3)]


def test_leaderboard_takes_the_least_trimmed_name(spark, tmp_path):
    rows = {r.agent_id: r.agent_name for r in analytics.agent_leaderboard(spark, folder_of(spark, tmp_path)).collect()}
    assert rows[1] == "Amy" and rows[3] is None and rows[4] is None
