"""The trie of conversations that begin alike, and the tokens that sharing their beginnings saves.

A node is a distinct sequence of first turns; the conversations that start with it are its members. The
turns of a conversation are laid out in columns, eight to a row, and one ROLLUP over these columns counts
all prefixes of a row together. Longer conversations continue in further rows. A further row is keyed by
the node at which the row before it ended, named by a hash of all turns so far, so that all rows of all
conversations go through the same ROLLUP, however long they are.

Sums over subtrees come from a second ROLLUP: what a node adds is booked on its smallest member, which is a
member of all nodes above, too.

Defined results: turns are ordered by number, nulls first; turns of one number by role, the beginning of the text
and its hash. Null roles and texts are empty ones. Repeated rows are turns of their own. Rows without a
conversation id are left out. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.line_frequency import words
from kpiloom.llm.running import running
from kpiloom.llm.shared import saved

TURNS = 8  # a row
NODE = ["depth", "x", "y"]
ROW = ["at", "kx", "ky"]
# Conversation ids that one piece of a node's list spans.
SPAN = 1024


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` in the order of their conversation, with ``place`` counted from 1."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    keyed = turns.where(F.col("conv_id").isNotNull()).withColumns(
        {"_role": role, "_head": F.substring(text, 1, 32), "_hash": F.xxhash64(role, text), "_one": F.lit(1)})
    order = [F.asc_nulls_first("turn"), F.asc("_role"), F.asc("_head"), F.asc("_hash")]
    return running(keyed, "conv_id", order, {"place": (F.sum, "_one")}, "turns").drop("_role", "_head", "_hash", "_one")


def _xor(columns: list[Column]) -> Column:
    out = F.lit(0).cast("long")
    for c in columns:
        out = out.bitwiseXOR(F.coalesce(c, F.lit(0)))
    return out


def _rows(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The turns of each conversation as structs t1 to t8 of (x, y, words), a row for every eight.

    ``at`` counts the turns before the row, ``kx`` and ``ky`` hash them. x and y hash a turn and its place.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    short = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("text"),
                         F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                         F.size(words(text)).cast("long").alias("words"))
    placed = numbered(short).select(
        "conv_id", (F.col("place") - 1).alias("i"), F.xxhash64("place", "a", "b").alias("x"),
        F.xxhash64("place", "b", "a").alias("y"), "words")
    # Conversations without turns have an empty first row.
    empty = ids.select("conv_id", F.lit(0).cast("long").alias("i"), *[F.lit(None).cast("long").alias(c)
                                                                      for c in ("x", "y", "words")])
    slot, parts = F.col("i") % TURNS, ("x", "y", "words")
    rows = placed.unionByName(empty).groupBy("conv_id", (F.col("i") - slot).alias("at")).agg(
        *[F.max(F.when(slot == k, F.col(c))).alias(f"{c}{k}") for k in range(TURNS) for c in parts],
        *[F.coalesce(F.bit_xor(c), F.lit(0)).alias(f"own_{c}") for c in ("x", "y")])
    keyed = running(rows, "conv_id", ["at"], {"kx": (F.bit_xor, "own_x"), "ky": (F.bit_xor, "own_y")}, "turn-rows")
    return keyed.select(
        "conv_id", "at", F.col("kx").bitwiseXOR(F.col("own_x")).alias("kx"), F.col("ky").bitwiseXOR(F.col("own_y")).alias("ky"),
        *[F.when(F.col(f"x{k}").isNotNull(), F.struct(*[F.col(f"{c}{k}").alias(c) for c in parts])).alias(f"t{k + 1}")
          for k in range(TURNS)])


def _prefixes(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the members of every node, with the node's key, its parent's and its last turn's words."""
    turns = [f"t{k + 1}" for k in range(TURNS)]
    last = f"element_at(array({', '.join(turns)}), cast(level AS int))"
    rolled = rows.sparkSession.sql(f"""
        SELECT * FROM (
            SELECT {', '.join(ROW + turns)}, {TURNS} - bit_count(grouping_id()) AS level, {totals}
            FROM {{rows}} GROUP BY {', '.join(ROW)}, ROLLUP({', '.join(turns)}))
        WHERE CASE WHEN level = 0 THEN at = 0 ELSE {last} IS NOT NULL END""", rows=rows)
    end = F.when(F.col("level") > 0, F.expr(last))
    x, y = (_xor([F.col(f"k{c}"), *[F.col(t)[c] for t in turns]]) for c in "xy")
    return rolled.select("*", (F.col("at") + F.col("level")).alias("depth"), x.alias("x"), y.alias("y"),
                         F.coalesce(end["words"], F.lit(0)).alias("words"), _xor([x, end["x"]]).alias("up_x"),
                         _xor([y, end["y"]]).alias("up_y")).drop(*ROW, *turns, "level")


def _ends(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and comma-joined.

    Each task hashes the lists of its nodes piece by piece and never holds a whole one.
    """
    turns = [f"t{k + 1}" for k in range(TURNS)]
    ends = rows.groupBy("conv_id").agg(
        F.sum(sum(F.col(t).isNotNull().cast("int") for t in turns)).alias("depth"),
        *[F.bit_xor(_xor([F.col(t)[c] for t in turns])).alias(c) for c in "xy"])
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / SPAN).alias("span"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *this, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
                if this == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = this, hashlib.sha256()
                digest.update(ids.encode())
            yield from _batch(done)
        if node:
            yield from _batch([(*node, digest.hexdigest())])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "ids")
            .mapInArrow(digested, "depth long, x long, y long, ends_sha256 string"))


def _batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NODE, "ends_sha256"])


def build(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``ids`` names all conversations (conv_id) if some of them have no turns; these are members of the root.
    A node is named by its smallest member ``conv_id`` and its ``depth``. ``saved_tokens`` adds up, over its
    subtree, the words of each node's last turn for all members but one.
    """
    ids = (turns if ids is None else ids).select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    rows = saved(_rows(turns, ids), "turn-rows")
    nodes = saved(_prefixes(rows, "min(conv_id) AS conv_id, count(*) AS n_convs")
                  .withColumn("saves", (F.col("n_convs") - 1) * F.col("words")), "nodes")
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"),
                                                 F.col("up_y").alias("y")).agg(F.count("*").alias("n_children")))
    nodes = saved(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")
    # What the smallest members carry: their nodes' savings, and whether a leaf is named after them.
    carried = nodes.groupBy("conv_id").agg(F.sum("saves").alias("saves"),
                                           F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    sums = (_prefixes(rows.join(carried, "conv_id", "left").fillna(0, ["saves", "leaves"]),
                      "count(*) AS n, sum(saves) AS below, sum(leaves) AS n_leaves")
            .where("n > 1").select(*NODE, "below", "n_leaves"))
    # The smallest member also carries what nodes above save; nodes of one member save nothing.
    above = running(nodes.where("n_convs > 1").select("conv_id", *NODE, "saves"), "conv_id", ["depth"],
                    {"to_here": (F.sum, "saves")}, "savings")
    sums = saved(above.join(sums, NODE).select(
        *NODE, "n_leaves", (F.col("below") - F.col("to_here") + F.col("saves")).alias("saved_tokens")), "subtrees")
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0 AND n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"),
        F.col("conv_id").alias("parent"))
    parent = F.when(F.col("depth") == 1, F.lit(root and root["conv_id"])).otherwise(F.col("parent"))
    return (nodes.join(parents, ["depth", "up_x", "up_y"], "left").join(sums, NODE, "left").join(_ends(rows), NODE, "left")
            .select("conv_id", "depth", parent.cast("long").alias("parent_conv_id"), "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
