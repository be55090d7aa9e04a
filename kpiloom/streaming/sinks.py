"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpiloom.sources.store import WHOLE, CommittedTable
from kpiloom.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest first, at most ``max_files`` per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files: int = 1000) -> DataFrame:
    """A table of a data folder as a stream, whether it is one file or a folder of files.

    A stream takes a single file only by a pattern, hence the one-letter class.
    """
    return file_stream(spark, f"{table_path(base_dir, name)[:-1]}[t]", schema, max_files)


def batch_part(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class UpsertLog:
    """A result table fed by update-mode micro-batches: the newest row per key wins.

    Each batch's changed rows are committed as one part named after the batch id, so a
    batch replayed after a restart is recognised and skipped. Readers see, per key,
    the row of the greatest batch id. Every ``compact_every`` batches the current rows
    are committed as a whole-table snapshot, which supersedes the batch parts before it,
    so reads stay proportional to the result, not to the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: tuple[str, ...],
                 compact_every: int = 50, partition_by: tuple[str, ...] = ()):
        self.key = tuple(key)
        self.schema = schema
        self.compact_every = compact_every
        self.table = CommittedTable(spark, root, T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]),
                                    partition_by)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        part = batch_part(batch_id)
        committed = self.table.committed()
        if part not in committed:
            self.table.write(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), part=part)
            if len(committed) + 1 > self.compact_every:
                # Under the batch's name too, so that this batch is recognised if replayed.
                self.table.write_parts(self._latest_rows(), [WHOLE, part])

    def _latest_rows(self) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.key] + ["batch_id"]
        latest = F.max_by(F.struct(*values), "batch_id")
        return (self.table.read().groupBy(*self.key).agg(latest.alias("_v"))
                .select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def read(self) -> DataFrame:
        return self._latest_rows().drop("batch_id")


class KeyedLedger:
    """Rows keyed by an id, each id kept once, in a table partitioned by a month column.

    A micro-batch's rows are anti-joined with the ledger only in the months the batch
    touches (a partition-pruned read), and the new rows are committed as the batch's part,
    tagged with the batch id. The ledger replaces unbounded de-duplication state: it is
    plain Parquet that grows with the data, and a replayed batch gets back exactly the
    rows it committed before. Every ``compact_every`` batches the single-batch folders are
    merged into one, so reads do not slow down with the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "booking_id",
                 month: str = "sale_month", compact_every: int = 50):
        self.spark = spark
        self.key = key
        self.month = month
        self.compact_every = compact_every
        self.table = CommittedTable(spark, root, T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]),
                                    partition_by=(month,))

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit the rows whose key is new; returns them (the same rows when replayed)."""
        part = batch_part(batch_id)
        if part not in self.table.committed():
            rows = rows.persist()
            try:
                months = [r[0] for r in rows.select(self.month).distinct().collect()]
                known = self.table.read().where(F.col(self.month).isin(months)).select(self.key)
                fresh = rows.dropDuplicates([self.key]).join(known, self.key, "left_anti")
                self.table.write(fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")), part=part)
            finally:
                rows.unpersist()
            self.table.compact_singles(self.compact_every)
        folder = self.table.committed()[part]
        return (self.spark.read.schema(self.table.schema).parquet(folder)
                .where(F.col("batch_id") == batch_id).drop("batch_id"))

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def run_available(stream: DataFrame, checkpoint: str, output_mode: str = "update",
                  sink: Callable[[DataFrame, int], None] | None = None, path: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress goes to ``checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if sink is not None:
        writer = writer.foreachBatch(sink)
        q = writer.start()
    else:
        q = writer.format("parquet").option("path", path).start()
    q.awaitTermination()
    return q
