"""The committed table: readers see whole versions, parts replace independently, nothing is deleted."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import types as T

from kpiloom.sources.store import CommittedTable

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def test_whole_table_replacement(spark, scratch):
    table = CommittedTable(spark, scratch, SCHEMA, partition_by=("k",))
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    first = table.committed()["all"]
    table.write(spark.createDataFrame([(3, "c")], SCHEMA))
    assert sorted(tuple(r) for r in table.read().collect()) == [(3, "c")]
    # The previous version is still on disk, untouched.
    assert os.path.isdir(first.removeprefix("file:"))


def test_parts_and_uncommitted_writes(spark, scratch):
    table = CommittedTable(spark, scratch, SCHEMA, partition_by=("k",), part_column="k")
    table.write_parts(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), ["1", "2"])
    # A write that stopped before its commit record is invisible.
    spark.createDataFrame([(2, "partial")], SCHEMA).write.parquet(f"{scratch}/data/2/unfinished")
    table.write_parts(spark.createDataFrame([(2, "b2")], SCHEMA), ["2"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b2")]
    assert set(table.committed()) == {"1", "2"}


def test_empty_write_commits_an_empty_version(spark, scratch):
    table = CommittedTable(spark, scratch, SCHEMA)
    table.write(spark.createDataFrame([(1, "a")], SCHEMA))
    table.write(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0


def test_parts_override_the_whole_table(spark, scratch):
    table = CommittedTable(spark, scratch, SCHEMA, part_column="k")
    table.write(spark.createDataFrame([(0, "old"), (1, "old"), (9, "kept")], SCHEMA))
    for i in range(8):
        table.write(spark.createDataFrame([(i % 2, f"v{i}")], SCHEMA), part=str(i % 2))
    assert sorted(tuple(r) for r in table.read().collect()) == [(0, "v6"), (1, "v7"), (9, "kept")]
    # A version that was being written when its job stopped is passed over.
    (Path(scratch) / "_versions" / "stopped.draft").write_text("{")
    assert set(table.committed()) == {"all", "0", "1"}
    table.write(spark.createDataFrame([(5, "new")], SCHEMA))
    assert [tuple(r) for r in table.read().collect()] == [(5, "new")]


def test_a_large_month_is_written_by_several_tasks(spark, scratch):
    from pyspark.sql import functions as F
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("month", T.IntegerType())])
    rows = spark.range(0, 200_000, 1, 8).select(F.xxhash64("id").alias("id"), F.lit(202501).alias("month"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        path = CommittedTable(spark, scratch, schema, partition_by=("month",)).write(rows)
    finally:
        spark.conf.set(size, before)
    files = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
    assert files > 1
