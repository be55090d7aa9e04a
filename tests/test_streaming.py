"""Streams give the batch results however the input is split, stopped and restarted."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from kpiloom.plans.sql import reference_sql
from kpiloom.sources.schemas import PREMIUM_BOOKINGS
from kpiloom.sources.tables import read_table
from kpiloom.streaming import bookings as sb
from kpiloom.streaming.sinks import file_stream

from .compare import assert_same_rows, duck
from .conftest import data_dir

CHUNKS = 5


def land_in_chunks(spark, base, name, landing, first, last):
    """Deliver chunks ``first``..``last`` of a table, in table order, as files of a landing folder."""
    rows = read_table(spark, base, name).withColumn("_pos", F.monotonically_increasing_id())
    rows = rows.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("_pos")) - 1)
    for i in range(first, last + 1):
        staging = f"{landing}_staging/{i}"
        rows.where(F.col("_chunk") == i).drop("_pos", "_chunk").coalesce(1).write.parquet(staging)
        part = glob.glob(f"{staging}/part-*.parquet")[0]
        os.rename(part, f"{landing}/chunk-{i:03d}.parquet")


@pytest.fixture()
def base():
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")


def two_phase(spark, base, name, schema, scratch, run):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land_in_chunks(spark, base, name, landing, 0, 1)
    run(file_stream(spark, landing, schema, max_files=1), f"{scratch}/out")
    # Restart after a stop, with the rest of the data arriving meanwhile.
    land_in_chunks(spark, base, name, landing, 2, CHUNKS - 1)
    return run(file_stream(spark, landing, schema, max_files=2), f"{scratch}/out")


def test_team_premium_stream(spark, base, scratch):
    out = two_phase(spark, base, "premium_bookings", PREMIUM_BOOKINGS, scratch,
                    lambda s, o: sb.run_team_totals(spark, s, o))
    assert_same_rows(out, duck(base), reference_sql()["streaming_team_premium"])


def test_upsert_log_compaction_keeps_latest_rows(spark, scratch):
    from pyspark.sql import types as T
    from kpiloom.streaming.sinks import UpsertLog
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = UpsertLog(spark, scratch, schema, ("k",), compact_every=3)
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [("b", 1)], [("b", 2), (None, 5)], [("a", 3)]]):
        log.write_batch(spark.createDataFrame(rows, schema), batch_id)
    log.write_batch(spark.createDataFrame([("a", 99)], schema), 4)  # a replayed batch changes nothing
    assert sorted(map(tuple, log.read().collect()), key=str) == sorted([("a", 3), ("b", 2), (None, 5)], key=str)
    assert len(log.table.committed()) < 5


def test_keyed_ledger_compaction_and_replay(spark, scratch):
    from pyspark.sql import types as T
    from kpiloom.streaming.sinks import KeyedLedger
    schema = T.StructType([T.StructField("booking_id", T.LongType()), T.StructField("sale_month", T.IntegerType())])
    ledger = KeyedLedger(spark, scratch, schema, compact_every=3)
    batches = [[(1, 201501), (2, 201502)], [(2, 201502), (3, 201501)], [(1, 201501)], [(4, 201503)], [(3, 201501), (5, 201502)]]
    fresh = [sorted(r.booking_id for r in ledger.merge(spark.createDataFrame(b, schema), i).collect())
             for i, b in enumerate(batches)]
    assert fresh == [[1, 2], [3], [], [4], [5]]
    assert sorted(r.booking_id for r in ledger.read().collect()) == [1, 2, 3, 4, 5]
    # Single-batch folders were merged, and a replayed batch still gets exactly its own rows.
    assert len(set(ledger.table.committed().values())) < len(batches)
    assert sorted(r.booking_id for r in ledger.merge(spark.createDataFrame(batches[1], schema), 1).collect()) == [3]


def test_replaying_the_compacting_batch_changes_nothing(spark, scratch):
    from pyspark.sql import types as T
    from kpiloom.streaming.sinks import UpsertLog
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = UpsertLog(spark, scratch, schema, ("k",), compact_every=1)
    for batch_id in range(2):
        log.write_batch(spark.createDataFrame([("a", 10 * (batch_id + 1))], schema), batch_id)
    log.write_batch(spark.createDataFrame([("a", 30)], schema), 1)
    assert [tuple(r) for r in log.read().collect()] == [("a", 20)]
