"""Stored-table refreshes: slice replacement, day retention, idempotence and resumable backfill."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import kpis, mart
from kpiloom.sources.schemas import STORE_COLUMNS

from .tables import booking, write_inputs

# Made-up directory, organisation names and sales for the test.
DIRECTORY = [(100, "Li"), (200, "Wu")]
BRANCHES = [(1, "North")]
AREAS = [(101, "Harbour")]
OLD = datetime(2015, 1, 1, 19, 30)


def stored(channel, kpi, period, cur, pri=0, level="team", team="Wu Team"):
    """A made-up row of an earlier run."""
    return (channel, level, "North", "Harbour", "Li Dept", team, kpi, period, Decimal(cur), Decimal(pri), OLD)


STORE = [
    stored("YX", "gross_premium", 201412, 1),
    stored("YX", "gross_premium", 201411, 7),
    stored("YX", "gross_premium", 201411, 7),
    stored("SZ", "gross_premium", 201412, 5),
    stored("SZ", "supervisors", 201412, 3),
    stored("YX", "supervisors", 201412, 4),
    stored("YX", "gross_premium", 20141230, 9),
    stored("ALL", "gross_premium", 201412, 99, level="dept", team=""),
]
SALES = [
    booking(1, 1, "YX", 1, 101, 100, 200, "2014-12-05", 100, 60),
    booking(2, 1, "YX", 1, 101, 100, 200, "2014-12-31", 50, 30),
    booking(3, 1, "YX", 1, 101, 100, 200, "2015-06-15", 70, 10),
    booking(4, 1, "YX", 1, 101, 100, 200, "2015-06-16", 30, 10),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("refresh")), {
        "premium_bookings": SALES, "agent_directory": DIRECTORY, "branch_names": BRANCHES,
        "area_names": AREAS, "kpi_store": STORE})


def _rows(df, cols=tuple(c for c in STORE_COLUMNS if c != "processed_at")):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_incremental_refresh_replaces_lookback_month_only(spark, folder, scratch):
    out = mart.incremental_refresh(spark, folder, as_of=date(2015, 1, 2), store_dir=scratch)
    got = _rows(out)
    # Outside the replaced slices everything stays, repeats included.
    kept = [r for r in got if r[7] != 201412 or (r[0], r[6]) in {("SZ", "supervisors"), ("ALL", "gross_premium")}]
    assert len([r for r in kept if r[7] == 201411]) == 2
    assert any(r[0] == "SZ" and r[6] == "supervisors" for r in kept)
    assert any(r[7] == 20141230 for r in kept)
    # The replaced YX gross slice holds the recomputed value; the empty SZ slice is cleared.
    yx = [r for r in got if r[:2] == ("YX", "team") and r[6] == "gross_premium" and r[7] == 201412]
    assert [(r[8], r[9]) for r in yx] == [(Decimal("150.0000"), Decimal("0E-4"))]
    assert not [r for r in got if r[0] == "SZ" and r[6] == "gross_premium" and r[7] == 201412]
    assert not [r for r in got if r[0] == "YX" and r[6] == "supervisors" and r[7] == 201412]
    # A second run changes nothing but processing times.
    again = mart.incremental_refresh(spark, folder, as_of=date(2015, 1, 2), store_dir=scratch)
    assert _rows(again) == got


def test_daily_runs_keep_only_the_last_day(spark, folder, scratch):
    mart.daily_kpis(spark, folder, as_of=date(2015, 6, 15), store_dir=scratch)
    day = mart.daily_kpis(spark, folder, as_of=date(2015, 6, 16), store_dir=scratch)
    store = mart.open_store(spark, scratch).read()
    days = {r.period_key for r in store.collect() if len(str(r.period_key)) == 8}
    assert days == {20150616}
    gross = day.where(F.col("kpi") == "gross_premium").first()
    assert (int(gross.current_value), int(gross.prior_value)) == (30, 0)


def test_nightly_refresh_is_idempotent_and_ignores_old_derived_rows(spark, folder, scratch):
    first = mart.kpi_mart_refresh(spark, folder, as_of=date(2015, 1, 2), store_dir=scratch)
    second = mart.kpi_mart_refresh(spark, folder, as_of=date(2015, 1, 2), store_dir=scratch)
    assert _rows(first) == _rows(second)
    assert not first.where((F.col("channel") == "ALL") & (F.col("current_value") == 99)).count()
    # Old day rows are gone; only as-of's day remains.
    assert {r.period_key for r in first.collect() if len(str(r.period_key)) == 8} <= {20150102}


def test_backfill_resumes_without_duplicates(spark, folder, scratch):
    # A first run stops after March; a partial write of April was never committed.
    mart.mart_backfill_resume(spark, folder, as_of=date(2015, 3, 15), first_month=201501, store_dir=scratch)
    spark.createDataFrame([stored("YX", "gross_premium", 201504, 1)[:7] + (201504,) + stored("YX", "gross_premium", 201504, 1)[8:]],
                          mart.KPI_STORE).write.parquet(f"{scratch}/data/201504/stopped")
    done = mart.mart_backfill_resume(spark, folder, as_of=date(2015, 6, 15), first_month=201501, store_dir=scratch)
    expected = kpis.monthly_kpis(spark, folder, as_of=date(2015, 6, 15))
    assert _rows(done) == _rows(expected)


def test_refreshed_mart_satisfies_its_invariants(spark, scratch):
    from kpiloom.operators.mart import mart_invariants
    from .conftest import data_dir
    out = mart.kpi_mart_refresh(spark, data_dir("sf0.001"), store_dir=scratch)
    assert out.count() > 0
    broken = mart_invariants(out).collect()
    assert broken == []
    # Every level carries its own total row per channel, KPI and period.
    per_slice = out.groupBy("channel", "level", "kpi", "period_key").agg(
        F.count_if(F.col("branch_name") == "TOTAL").alias("totals"))
    assert per_slice.where(F.col("totals") != 1).count() == 0
