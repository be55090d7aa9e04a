"""Hand-worked cases: moves between production bands, the agent panel and the month-end forecast."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from kpiloom.plans import analytics

from .tables import booking, write_inputs


def sale(key, agent, day, amount, booked=None, channel="YX"):
    return booking(key, agent, channel, 1, 1, 10, 11, day, amount, amount, datetime.fromisoformat(booked or f"{day} 12:00:00"))


def snapshot(month, agent, grade="AG  "):
    return month, agent, grade, 1, 1, None, None


INPUTS = {
    "premium_bookings": [
        # Agent 1 sells in November, January and February; agent 2 only in January, in two channels.
        sale(1, 1, "2024-11-05", 500), sale(1, 1, "2024-11-05", 500), sale(2, 1, "2025-01-20", 2000),
        sale(3, 1, "2025-02-03", 40000), sale(4, 2, "2025-01-08", -10), sale(5, 2, "2025-01-09", 900, channel="SZ "),
        # January's second half brought 2000, of which 700 were recorded in February.
        sale(6, 3, "2025-01-31", 700, "2025-02-20 08:00:00")],
    "agent_history": [snapshot(202411, 1), snapshot(202411, 1), snapshot(202412, 1), snapshot(202502, 1, "AS"), snapshot(202412, 2),
                      snapshot(202501, 9)],
    "agent_roster": [(1, "YX", 1, 1, 10, 11, date(2024, 12, 31), None), (2, "YX", 1, 1, 10, 11, None, None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("agents")), INPUTS)


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_band_transitions(spark, folder):
    assert rows(analytics.band_transitions(spark, folder)) == [
        ("SZ", 202501, "none", "0", 1), ("SZ", 202502, "0", "none", 1),
        ("YX", 202412, "0", "none", 1),
        ("YX", 202501, "none", "0", 1), ("YX", 202501, "none", "1k", 1), ("YX", 202501, "none", "negative", 1),
        ("YX", 202502, "0", "none", 1), ("YX", 202502, "1k", "30k", 1), ("YX", 202502, "negative", "none", 1)]


def test_agent_month_panel(spark, folder):
    assert rows(analytics.agent_month_panel(spark, folder)) == [
        (202411, 1, "AG", 1, 1, -1, 500, 1, 500, 0), (202412, 1, "AG", 1, 1, 0, 0, 0, 500, 1), (202412, 2, "AG", 1, 1, None, 0, 0, 0, None),
        (202501, 9, "AG", 1, 1, None, 0, 0, 0, None), (202502, 1, "AS", 1, 1, 2, 40000, 1, 42500, 0)]


def test_month_end_forecast(spark, folder):
    found = {r.month_key: tuple(r)[2:] for r in analytics.month_end_forecast(spark, folder, date(2025, 2, 15)).collect()}
    assert len(found) == 13
    # By mid-January 890 were recorded, and November had gained nothing after its middle.
    assert found[202501] == (890, 890.0, 0, 2890)
    # November gained nothing later and January 2000: half of that in the median. What came after the 15th isn't known yet.
    assert found[202502] == (40000, 41000.0, 0, None)
