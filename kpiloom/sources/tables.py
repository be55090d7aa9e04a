"""Scans of the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kpiloom.sources.schemas import DEDUPLICATED_BOOKINGS, TABLES
from kpiloom.sources.store import CommittedTable
from kpiloom.sources.text import read_catalog_lines, read_log_lines

# Tables that may also come as ``<name>.txt``, with their readers.
TEXT_TABLES = {"visit_log": read_log_lines, "report_catalog": read_catalog_lines}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from Parquet with its declared schema.

    A missing or renamed column fails here, as Spark would read it as NULL; a changed
    type fails in the scan. Without a Parquet table, the access log and the report catalog
    are read from ``##``-separated text, ``<name>.txt``.
    """
    path, schema = table_path(base_dir, name), TABLES[name]
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if name not in TEXT_TABLES or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return TEXT_TABLES[name](spark, f"{base_dir.rstrip('/')}/{name}.txt")
    types = {f.name.lower(): f.dataType for f in stored.schema}
    missing = [c for c in schema.names if c not in types]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if all(types[f.name] == f.dataType for f in schema):
        return stored.select(*schema.names)
    return spark.read.schema(schema).parquet(path)


class Inputs:
    """Lazy access to the input tables of one data folder.

    ``bookings_table`` names a de-duplicated bookings table (see
    ``plans.ingest.deduplicated_bookings``) to read instead of the raw bookings; jobs
    then skip their de-duplication shuffle and prune sale-month partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str, bookings_table: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.bookings_table = bookings_table

    @property
    def deduplicated(self) -> bool:
        return self.bookings_table is not None

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name == "premium_bookings" and self.bookings_table:
            return CommittedTable(self.spark, self.bookings_table, DEDUPLICATED_BOOKINGS,
                                  partition_by=("sale_month",)).read()
        return read_table(self.spark, self.base_dir, name)
