"""The nightly and evening refreshes equal their definitions composed from reference SQL."""

from __future__ import annotations

from datetime import date

import duckdb
import pyarrow as pa
import pytest

from kpiloom.config import BOOKING_KPIS, HEADCOUNT_KPI
from kpiloom.plans import mart
from kpiloom.plans.sql import reference_sql

from .compare import assert_same_rows, duck
from .conftest import data_dir

SQL = reference_sql()
COLS = "channel, level, branch_name, area_name, dept_name, team_name, kpi, period_key, current_value, prior_value"
ELEVEN = ", ".join(f"'{k}'" for k in BOOKING_KPIS + (HEADCOUNT_KPI,))


def in_slices(months: str) -> str:
    return (f"level = 'team' AND period_key IN ({months}) AND ((channel IN ('YX', 'SZ') AND kpi IN ({ELEVEN}))"
            " OR (channel = 'YX' AND kpi = 'supervisors'))")


@pytest.mark.parametrize("mode,as_of,months", [
    ("full", date(2025, 6, 15), "202501, 202502, 202503, 202504, 202505, 202506"),
    ("lookback", date(2025, 6, 1), "202505"),
])
def test_nightly_refresh_matches_composed_sql(spark, scratch, mode, as_of, months):
    base = data_dir("sf0.001")
    con = duck(base)
    kept = con.sql(f"""SELECT {COLS} FROM kpi_store
                       WHERE channel IN ('YX', 'SZ') AND level = 'team' AND branch_name IS DISTINCT FROM 'TOTAL'
                         AND length(CAST(abs(period_key) AS VARCHAR)) = 6 AND NOT ({in_slices(months)})""").to_arrow_table()
    fresh = con.sql(f"SELECT {COLS} FROM ({SQL['monthly_kpis']}) WHERE period_key IN ({months})").to_arrow_table()
    day_sql = SQL["daily_kpis"].replace("2025-06-15", as_of.isoformat()).replace("2024-06-15", as_of.replace(year=2024).isoformat())
    day_sql = day_sql.replace("20250615", as_of.strftime("%Y%m%d"))
    day = con.sql(f"SELECT {COLS} FROM ({day_sql})").to_arrow_table()
    rows = pa.concat_tables([t.cast(kept.schema) for t in (kept, fresh, day)])
    derived = duckdb.connect()
    derived.register("base_rows", rows)
    derived.execute(f"CREATE VIEW kpi_store AS SELECT {COLS}, NULL::TIMESTAMP AS processed_at FROM base_rows")
    out = mart.kpi_mart_refresh(spark, base, as_of=as_of, mode=mode, store_dir=scratch)
    assert_same_rows(out, derived, SQL["kpi_mart_derive"])


def test_unknown_mode_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        mart.kpi_mart_refresh(spark, data_dir("sf0.001"), mode="weekly", store_dir=scratch)


def test_evening_refresh_matches_composed_sql(spark, scratch):
    base = data_dir("sf0.001")
    con = duck(base)
    expected = f"""SELECT {COLS} FROM kpi_store WHERE NOT ({in_slices('202505')})
                   UNION ALL
                   SELECT {COLS} FROM ({SQL['monthly_kpis']}) WHERE period_key = 202505"""
    out = mart.incremental_refresh(spark, base, as_of=date(2025, 6, 2), store_dir=scratch)
    assert_same_rows(out, con, expected)
