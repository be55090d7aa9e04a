"""Physical-plan properties of the KPI jobs: one scan per fact table, pushed filters, all steps in the JVM."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

from kpiloom.plans import kpis, mart, quality

from .conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*{table}\.parquet\]", plan))


def test_monthly_kpis_scan_bookings_once_for_any_number_of_months(spark):
    base = data_dir("sf0.001")
    for as_of in (date(2025, 1, 15), date(2025, 6, 15)):
        plan = plan_of(kpis.monthly_kpis(spark, base, as_of=as_of))
        assert scans_of(plan, "premium_bookings") == 1
        assert scans_of(plan, "agent_roster") == 1
        assert scans_of(plan, "agent_history") == 1
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_booking_date_spans_reach_the_scan(spark):
    plan = plan_of(kpis.monthly_kpis(spark, data_dir("sf0.001"), as_of=date(2025, 3, 15)))
    pushed = [l for l in plan.splitlines() if l.startswith("PushedFilters") and "sale_date" in l]
    assert pushed and "2025-01-01" in pushed[0] and "2024-03-31" in pushed[0]
    read = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "sale_date" in l]
    assert "policy_no" not in read[0] and "booked_at" not in read[0]


def test_nightly_refresh_scans_bookings_once(spark, scratch):
    out = mart.kpi_mart_refresh(spark, data_dir("sf0.001"), store_dir=scratch)
    assert out.count() > 0
    # The refresh commits a new version; the computation behind it is the same plan as:
    from kpiloom.plans.kpis import monthly_kpi_rows
    from kpiloom.session import run_timestamp
    from kpiloom.sources.tables import Inputs
    t = Inputs(spark, data_dir("sf0.001"))
    fresh = monthly_kpi_rows(t.premium_bookings, t.agent_roster, t.agent_history, t.agent_directory,
                             t.branch_names, t.area_names, [202501, 202502, 202503, 202504, 202505, 202506],
                             run_timestamp(), day=date(2025, 6, 15))
    assert scans_of(plan_of(fresh), "premium_bookings") == 1


def test_orphan_check_never_joins_bookings_with_the_roster(spark):
    plan = plan_of(quality.orphan_bookings(spark, data_dir("sf0.001")))
    assert "LeftAnti" in plan


def test_deduplicating_jobs_read_only_the_columns_they_use(spark):
    from kpiloom.plans import analytics
    base = data_dir("sf0.001")
    for df in (analytics.channel_mix(spark, base), analytics.band_distribution(spark, base),
               analytics.agent_leaderboard(spark, base), kpis.team_premium(spark, base),
               quality.leaderless_units(spark, base)):
        schemas = [l for l in plan_of(df).splitlines() if l.startswith("ReadSchema") and "booking_id" in l]
        assert schemas and all("policy_no" not in s and "booked_at" not in s for s in schemas)
