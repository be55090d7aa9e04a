"""Approximate aggregates stay within their stated error of a brute-force exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kpiloom.operators import analytics, approx, usage
from kpiloom.sources.tables import read_table

from .conftest import data_dir

BASE = "sf0.01"


def test_distinct_users_within_five_percent(spark):
    visits = usage.visit_records(read_table(spark, data_dir(BASE), "visit_log"))
    est = approx.approx_distinct_users(visits)
    exact = visits.groupBy("report_id").agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "report_id", "full").collect()
    assert all(r.users_estimate is not None and r.exact is not None and r.visits == r.n for r in rows)
    errors = [abs(r.users_estimate - r.exact) / r.exact for r in rows]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.10


def test_active_agents_within_three_percent(spark):
    bookings = read_table(spark, data_dir(BASE), "premium_bookings")
    est = approx.approx_active_agents(bookings)
    exact = (bookings.where(F.col("sale_date").isNotNull())
             .groupBy("branch_id", (F.year("sale_date") * 100 + F.month("sale_date")).cast("int").alias("month_key"))
             .agg(F.count_distinct("agent_id").alias("exact"), F.count_distinct("booking_id").alias("b")))
    rows = est.join(exact, ["branch_id", "month_key"], "full").collect()
    errors = [abs(r.agents_estimate - r.exact) / r.exact for r in rows]
    assert all(r.bookings == r.b for r in rows)
    assert sum(e <= 0.03 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.06


def test_quantiles_within_one_percent_rank(spark):
    bookings = read_table(spark, data_dir(BASE), "premium_bookings")
    est = {(r.channel, r.month_key): r for r in approx.approx_production_quantiles(bookings).collect()}
    values: dict = {}
    for r in analytics.agent_month_standard(bookings).collect():
        values.setdefault((r.channel, r.month_key), []).append(float(r.s))
    assert set(est) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[key].agents == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, est[key].p50), (0.9, est[key].p90), (0.99, est[key].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(rk - target) <= slack for rk in ranks), (key, q)


def test_top_reports_heavy_hitters(spark):
    log = read_table(spark, data_dir(BASE), "visit_log")
    ids = usage.logged_report_ids(log)
    n = ids.count()
    exact = {r.report_id: r["count"] for r in ids.groupBy("report_id").count().collect()}
    got = {r.report_id: r.visits_estimate for r in approx.approx_top_reports(log).collect()}
    assert len(got) <= 20
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert all(k in got for k, v in exact.items() if v > twentieth + 0.002 * n)


def test_heavy_hitter_summary_bound_with_tiny_capacity(spark):
    # A capacity far below the number of distinct ids still bounds each undercount by N / (capacity + 1).
    log = read_table(spark, data_dir(BASE), "visit_log")
    ids = usage.logged_report_ids(log)
    n = ids.count()
    exact = {r.report_id: r["count"] for r in ids.groupBy("report_id").count().collect()}
    est = (approx.heavy_hitter_summaries(ids, "report_id", 50)
           .groupBy("report_id").agg(F.sum("n").alias("n")).collect())
    got = {r.report_id: r.n for r in est}
    assert all(0 <= exact[k] - got.get(k, 0) <= n / 51 + 1 for k in exact)
