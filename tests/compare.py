"""Result comparison helpers: Spark frames against DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from kpiloom.sources.schemas import TABLES
from kpiloom.sources.tables import table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every input table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.0001")).normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (date, datetime, str, bool)) or v is None:
        return v
    return v


def rows_of(values, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in values)


def assert_same_rows(spark_df, con, sql: str, ignore=("processed_at",)):
    """Spark's rows equal the SQL's rows as a multiset, over the SQL's columns."""
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in ignore]
    expected = rows_of([dict(zip(rel.columns, r)) for r in rel.fetchall()], cols)
    got = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
