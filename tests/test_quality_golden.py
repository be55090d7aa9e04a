"""Hand-built cases for the data-quality checks' edge rules."""

from __future__ import annotations

from datetime import date

from kpiloom.plans import quality

from .tables import booking, write_inputs

# Made-up directory, roster, snapshots and bookings for the test.
DIRECTORY = [(100, "Li"), (101, "Li "), (200, "Wu"), (201, "Wu"), (7, "Agent Seven")]
BRANCHES = [(1, "North")]
AREAS = [(101, "Harbour")]


def test_same_named_leaders_under_one_parent(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "premium_bookings": [booking(1, 7, "YX", 1, 101, 100, 200, "2015-06-01", 10, 5),
                             booking(2, 7, "YX", 1, 101, 101, 201, "2015-06-02", 10, 5),
                             booking(3, 7, "SZ", 1, 101, 100, 200, "2015-06-02", 10, 5)],
        "agent_directory": DIRECTORY, "branch_names": BRANCHES, "area_names": AREAS})
    rows = sorted((r.level, r.channel, r.dept_name, r.team_name, tuple(r.leaders))
                  for r in quality.shared_unit_names(spark, folder).collect())
    # "Li" and "Li " trim to one label; teams share "Wu Team" only within each department label.
    assert rows == [("dept", "YX", "Li Dept", None, (100, 101)), ("team", "YX", "Li Dept", "Wu Team", (200, 201))]


def test_gap_months_split_intervals_and_give_no_grade_change(spark, tmp_path):
    history = [(201501, 7, "AG", 1, 101, "Li Dept", "Wu Team"), (201502, 7, "AG ", 1, 101, "Li Dept ", "Wu Team"),
               (201504, 7, "AS", 1, 101, "Li Dept", "Wu Team"), (201505, 7, "UM", 1, 101, "Li Dept", None),
               (201505, 7, "UM", 1, 101, "Li Dept", None)]
    folder = write_inputs(spark, str(tmp_path), {"agent_history": history})
    intervals = sorted((r.from_month, r.to_month, r.months, r.agent_type)
                       for r in quality.agent_assignment_intervals(spark, folder).collect())
    assert intervals == [(201501, 201502, 2, "AG"), (201504, 201504, 1, "AS"), (201505, 201505, 1, "UM")]
    changes = sorted((r.month_key, r.old_type, r.new_type) for r in quality.grade_changes(spark, folder).collect())
    assert changes == [(201505, "AS", "UM")]


def test_org_drift_treats_null_leaders_as_equal(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "premium_bookings": [booking(1, 7, "YX", 1, 101, None, 200, "2015-06-01", 10, 5),
                             booking(2, 7, "YX", 1, 101, 100, 200, "2015-06-09", 10, 5),
                             booking(2, 7, "YX", 1, 101, 100, 200, "2015-06-09", 10, 5)],
        "agent_roster": [(7, "YX", 1, 101, None, 200, date(2010, 1, 1), None)]})
    rows = [(r.agent_id, r.drifted, r.total, r.last_drift_date) for r in quality.org_drift(spark, folder).collect()]
    assert rows == [(7, 1, 2, date(2015, 6, 9))]


def test_roster_anomalies(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), {
        "agent_roster": [(7, "YX ", 1, 101, 100, 200, date(2015, 1, 1), date(2014, 1, 1)),
                         (8, "TM", 1, 101, 100, 200, None, None)],
        "agent_directory": DIRECTORY})
    rows = sorted((r.agent_id, r.issue) for r in quality.roster_anomalies(spark, folder).collect())
    assert rows == [(7, "leave_before_hire"), (8, "no_hire_date"), (8, "not_in_directory"), (8, "unknown_channel")]
