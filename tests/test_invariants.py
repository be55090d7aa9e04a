"""Laws the KPI rows obey on the sf0.01 data set."""

from __future__ import annotations

from pyspark.sql import functions as F

from kpiloom.config import BAND_KPIS
from kpiloom.plans import kpis

from .conftest import data_dir


def test_band_counts_never_rise_with_the_threshold(spark):
    rows = kpis.monthly_kpis(spark, data_dir("sf0.01")).where(F.col("kpi").isin(*BAND_KPIS))
    wide = (rows.groupBy("channel", "branch_name", "area_name", "dept_name", "team_name", "period_key")
            .pivot("kpi", list(BAND_KPIS)).agg(F.sum("current_value")))
    broken = wide.where(" OR ".join(f"{a} < {b}" for a, b in zip(BAND_KPIS, BAND_KPIS[1:])))
    assert wide.count() > 0 and broken.count() == 0


def test_producer_bands_never_exceed_active_agents(spark):
    bands = kpis.producer_bands(spark, data_dir("sf0.01"))
    assert bands.count() > 0
    assert bands.where(" OR ".join(f"{a} < {b}" for a, b in zip(BAND_KPIS, BAND_KPIS[1:]))).count() == 0
