"""KPI jobs over the de-duplicated bookings table equal those over the raw bookings, with less work."""

from __future__ import annotations

from datetime import date

from kpiloom.plans import ingest, kpis, mart
from kpiloom.sources.schemas import STORE_COLUMNS

from .conftest import data_dir
from .test_plans import plan_of

VALUES = [c for c in STORE_COLUMNS if c != "processed_at"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*VALUES).collect()), key=str)


def test_same_kpis_from_the_deduplicated_table(spark, scratch):
    base = data_dir("sf0.01")
    table = f"{scratch}/bookings"
    dedup = ingest.deduplicated_bookings(spark, base, out_dir=table)
    assert dedup.count() == dedup.select("booking_id").distinct().count()
    raw = kpis.monthly_kpis(spark, base)
    fast = kpis.monthly_kpis(spark, base, bookings_table=table)
    assert rows(raw) == rows(fast)
    # One exchange fewer (no de-duplication), and only the needed sale months are read.
    assert plan_of(fast).count("Exchange") < plan_of(raw).count("Exchange")
    assert "PartitionFilters: [sale_month" in plan_of(fast) and "INSET" in plan_of(fast)
    day = mart.daily_kpis(spark, base, as_of=date(2025, 6, 15), store_dir=f"{scratch}/a")
    day_fast = mart.daily_kpis(spark, base, as_of=date(2025, 6, 15), store_dir=f"{scratch}/b",
                               bookings_table=table)
    assert rows(day) == rows(day_fast)
