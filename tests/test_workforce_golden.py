"""Hand-worked roster cases: agents without a hire date, and activity counted once per copy."""

from __future__ import annotations

from datetime import date, datetime

from kpiloom.operators.approx import approx_active_agents
from kpiloom.operators.measures import headcount_flow
from kpiloom.operators.usage import user_report_activity


def test_agents_without_a_hire_date_count_nowhere(spark):
    # Made-up agents of one team: an old hand, a joiner, a leaver and one without a hire date.
    rows = [(1, date(2020, 1, 1), None), (2, date(2025, 6, 10), None), (3, date(2020, 1, 1), date(2025, 6, 20)),
            (4, None, date(2025, 6, 20))]
    roster = spark.createDataFrame([("YX ", 1, 10, 5, 6, a, h, l) for a, h, l in rows],
                                   "channel string, branch_id int, area_id int, dept_leader_id long, "
                                   "team_leader_id long, agent_id long, hire_date date, leave_date date")
    got = headcount_flow(roster, date(2025, 6, 1), date(2025, 6, 30)).first()
    assert (got.opening, got.joiners, got.leavers, got.closing) == (2, 1, 1, 2)


def test_copies_of_a_booking_count_once(spark):
    rows = [(1, 7, 1), (1, 7, 1), (2, 7, 1), (3, 8, 1), (4, 9, 2)]  # made-up bookings, the first one re-sent
    bookings = spark.createDataFrame([(*r, date(2025, 6, 1)) for r in rows],
                                     "booking_id long, agent_id long, branch_id int, sale_date date")
    got = {r.branch_id: (r.agents_estimate, r.bookings) for r in approx_active_agents(bookings).collect()}
    assert got == {1: (2, 3), 2: (1, 1)}


def test_user_activity(spark):
    rows = [("u", "a", datetime(2025, 1, 1, 9)), ("u", "a", datetime(2025, 1, 1, 10)), ("u", "b", datetime(2025, 1, 1, 11)),
            ("u", "a", datetime(2025, 1, 3, 9)), ("v", None, datetime(2025, 1, 2, 9))]  # made-up visits
    visits = spark.createDataFrame(rows, "user_id string, report_id string, visited_at timestamp_ntz")
    got = {r.user_id: (r.visits, r.reports, r.first_visit.hour, r.last_visit.day, r.active_days)
           for r in user_report_activity(visits).collect()}
    assert got == {"u": (4, 2, 9, 3, 2), "v": (1, 0, 9, 2, 1)}
