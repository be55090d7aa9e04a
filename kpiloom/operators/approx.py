"""Approximate aggregates for dashboards: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna summary
built into Spark; both merge map-side, so memory per group is bounded. Heavy hitters
use mergeable Misra-Gries summaries built per partition with pandas.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.periods import month_key
from kpiloom.operators.analytics import agent_month_standard
from kpiloom.operators.usage import logged_report_ids


def approx_distinct_users(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users and exact visits per report."""
    return (visits.groupBy("report_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
                 F.count(F.lit(1)).alias("visits")))


def approx_production_quantiles(bookings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of agent monthly standard premium."""
    q = F.percentile_approx(F.col("s"), [0.5, 0.9, 0.99], accuracy)
    return (agent_month_standard(bookings)
            .groupBy("channel", "month_key")
            .agg(F.count(F.lit(1)).alias("agents"), q.alias("_q"))
            .select("channel", "month_key", "agents",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def approx_active_agents(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct selling agents and exact distinct bookings per branch and month."""
    once = (bookings.where(F.col("sale_date").isNotNull())
            .select("booking_id", "agent_id", "branch_id", month_key(F.col("sale_date")).alias("month_key"))
            .distinct())
    return (once.groupBy("branch_id", "month_key")
            .agg(F.approx_count_distinct("agent_id", rsd).alias("agents_estimate"),
                 F.count("booking_id").alias("bookings")))


def heavy_hitter_summaries(ids: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column``: at most ``capacity`` rows each.

    Each estimate undercounts by at most the partition's rows / (capacity + 1), so
    after summing the summaries every estimate is within N / (capacity + 1).
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas

        counts: dict = {}
        for pdf in batches:
            for k, v in pdf[column].value_counts(dropna=False).items():
                counts[k] = counts.get(k, 0) + int(v)
            if len(counts) > capacity:
                # Misra-Gries merge: subtract the (capacity+1)-th largest count, keep positives.
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        yield pandas.DataFrame({column: list(counts.keys()), "n": list(counts.values())})

    return ids.select(column).mapInPandas(summarise, f"{column} string, n long")


def approx_top_reports(log: DataFrame, top: int = 20, capacity: int = 2000) -> DataFrame:
    """The most visited report ids with estimates within N / (capacity + 1) visits."""
    summaries = heavy_hitter_summaries(logged_report_ids(log), "report_id", capacity)
    return (summaries.groupBy("report_id").agg(F.sum("n").alias("visits_estimate"))
            .orderBy(F.col("visits_estimate").desc(), F.col("report_id").asc())
            .limit(top))
