"""Intermediate tables in the shared folder of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.session import new_work_dir

# Lets Spark delete a query's shuffle files once it has ended. A written table needs them no more.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like ``saved``, with the folder written."""
    spark = df.sparkSession
    path, before = new_work_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path), path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and lets later joins deal the rows out anew
    (and split large groups), as a scan has no partitioning of its own.
    """
    return saved_at(df, name)[0]


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``saved_at`` wrote in this run and that nothing reads any more."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
