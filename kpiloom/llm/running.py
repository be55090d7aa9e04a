"""Running totals that don't need all rows of a key in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.shared import saved


def running(df: DataFrame, key: str, order: list, totals: dict[str, tuple[Callable, str]], name: str) -> DataFrame:
    """Add a running total over the rows of ``key`` in ``order``, this row included, for each of ``totals``.

    ``totals`` maps a new column to (aggregate, column), the aggregate being ``F.sum`` or ``F.bit_xor``.
    Rows are dealt out by ranges of key and order. Each range adds up its own rows; a key that crosses ranges
    gets what its earlier ranges hold, one row a range, on top.
    """
    ranged = saved(df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), name)
    own = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(key, "_range").agg(*[add(c).alias(new) for new, (add, c) in totals.items()])
    held = held.select(key, "_range", *[add(new).over(before).alias(f"_{new}") for new, (add, _) in totals.items()])
    held = held.where(F.col(f"_{next(iter(totals))}").isNotNull())

    def joined(new: str, add: Callable) -> Column:
        more = F.coalesce(F.col(f"_{new}"), F.lit(0))
        return F.col(new) + more if add is F.sum else F.col(new).bitwiseXOR(more)

    return (ranged.withColumns({new: add(c).over(own) for new, (add, c) in totals.items()})
            .join(held, [key, "_range"], "left")
            .select(*df.columns, *[joined(new, add).alias(new) for new, (add, _) in totals.items()]))
