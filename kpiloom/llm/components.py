"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.shared import saved


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with the least neighbour of u, or u itself, as ``least``."""
    least = saved(links.groupBy("u").agg(F.min("v").alias("least")), "least")
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (u, v), root being its component's least node.

    Alternates two steps that keep components whole: every node hands its larger neighbours, then
    its smaller ones, to its least neighbour. Few rounds turn each component into a star. Every round
    is written to the shared folder; all of it stays distributed. Null and looped links are ignored.
    """
    links = saved(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = saved(_linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .distinct(), "links")
        found = _linked_to_least(larger)
        links = saved(found.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .unionByName(larger.groupBy("u").agg(F.min("v").alias("v"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
        before = now
