"""Build small input folders from hand-written rows for golden tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from kpiloom.sources.schemas import TABLES
from kpiloom.sources.tables import table_path


def write_inputs(spark: SparkSession, folder: str, rows: dict[str, list]) -> str:
    """Write every input table (empty unless given) as ``<folder>/<name>.parquet``."""
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def booking(i, agent, channel, branch, area, dept, team, day, gross, standard, booked=None):
    d = date.fromisoformat(day) if day else None
    return (i, f"P{i:012d}", agent, channel, branch, area, dept, team, d,
            None if gross is None else Decimal(str(gross)), None if standard is None else Decimal(str(standard)),
            booked or datetime.combine(d or date(2015, 1, 1), datetime.min.time()))
