"""Ingestion jobs: clean tables, quarantine with reasons, reruns that replace, reconciliation."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from kpiloom.plans import ingest, mart
from kpiloom.sources.schemas import KPI_STORE
from kpiloom.sources.store import CommittedTable

from .tables import booking, write_inputs

# Made-up bookings, directory entries and snapshots for the test.
BOOKINGS = [
    booking(1, 1, "YX  ", 1, 101, 100, 200, "2015-06-01", 10, 5),
    booking(1, 1, "YX  ", 1, 101, 100, 200, "2015-06-01", 10, 5),
    booking(2, 1, " TM", 1, 101, 100, 200, "2015-06-02", 10, 5),
    booking(3, 1, "SZ", 1, 101, 100, 200, None, 10, 5),
    booking(4, 1, "SZ", 1, 101, 100, 200, "2015-06-03", None, None),
    booking(5, 1, "SZ", 1, 101, 100, 200, "2015-06-03", 7, None),
]
DIRECTORY = [(1, "Li "), (1, "Li"), (2, "Wu"), (2, "Xu"), (3, None), (4, " Ma　")]
HISTORY = [(201506, 1, "AS ", 1, 101, "Li Dept  ", None), (201506, 1, "AS ", 1, 101, "Li Dept  ", None),
           (201507, 1, "UM", 1, 101, " Li Dept", "Wu Team ")]


def test_bookings_ingest(spark, tmp_path, scratch):
    folder = write_inputs(spark, str(tmp_path), {"premium_bookings": BOOKINGS})
    clean = ingest.bookings_ingest(spark, folder, out_dir=scratch)
    assert sorted((r.booking_id, r.channel) for r in clean.collect()) == [(1, "YX"), (2, "TM")]
    quarantine = CommittedTable(spark, f"{scratch}/quarantine", ingest.QUARANTINED_BOOKINGS).read()
    assert sorted((r.booking_id, r.reason) for r in quarantine.collect()) == [
        (3, "null_sale_date"), (4, "null_gross_premium"), (5, "null_standard_premium")]
    # A rerun replaces what readers see instead of appending.
    again = ingest.bookings_ingest(spark, folder, out_dir=scratch)
    assert again.count() == 2


def test_directory_ingest(spark, tmp_path, scratch):
    folder = write_inputs(spark, str(tmp_path), {"agent_directory": DIRECTORY})
    clean = {r.agent_id: r.agent_name for r in ingest.directory_ingest(spark, folder, out_dir=scratch).collect()}
    assert clean == {1: "Li", 3: None, 4: "Ma　"}
    quarantine = CommittedTable(spark, f"{scratch}/quarantine", ingest.QUARANTINED_DIRECTORY).read()
    assert sorted(r.agent_name for r in quarantine.collect()) == ["Wu", "Xu"]


def test_history_ingest(spark, tmp_path, scratch):
    folder = write_inputs(spark, str(tmp_path), {"agent_history": HISTORY})
    ingest.history_ingest(spark, folder, out_dir=scratch)
    rows = sorted(tuple(r) for r in ingest.history_ingest(spark, folder, out_dir=scratch).collect())
    assert rows == [(201506, 1, "AS", 1, 101, "Li Dept", None), (201507, 1, "UM", 1, 101, " Li Dept", "Wu Team")]


def test_reconciliation_lists_only_differences(spark):
    at = datetime(2015, 7, 1)
    row = ("YX", "team", "B", "A", "Li Dept", "Wu Team", "gross_premium", 201506)
    stored = spark.createDataFrame([row + (Decimal(10), Decimal(0), at), row[:6] + ("agents_1k", 201506, Decimal(1), Decimal(0), at),
                                    row[:6] + ("agents_3k", 201506, Decimal(1), Decimal(0), at)], KPI_STORE)
    fresh = spark.createDataFrame([row + (Decimal(10), Decimal(0), at), row[:6] + ("agents_1k", 201506, Decimal(2), Decimal(0), at),
                                   row[:6] + ("active_agents", 201506, Decimal(2), Decimal(0), at)], KPI_STORE)
    out = mart.reconcile(stored, fresh).orderBy("kpi").collect()
    assert [(r.kpi, r.status) for r in out] == [("active_agents", "only_fresh"), ("agents_1k", "differs"),
                                                ("agents_3k", "only_stored")]
    assert out[1].stored_current == 1 and out[1].fresh_current == 2
    assert not mart.reconcile(stored, stored).where(F.col("status").isNotNull()).count()
