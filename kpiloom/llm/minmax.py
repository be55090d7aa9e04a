"""Near duplicates among word shingles, found by min-max hashing.

A document is the set of its distinct 4-word shingles. Under each of 64 permutations of the shingles' hashes,
both the least and the greatest value are kept, so one evaluation gives two samples of the similarity. The
128 samples are cut into 32 bands of four. Two sets that share four fifths of their shingles miss each other
in all bands once in 20 million cases. Equal sets are one set from then on. Three steps find the groups:

1. Every set of a bucket is compared with the bucket's first set, on all shingles.
2. Buckets whose sets still lie in several groups may hide more links. Their sets fall into families: two sets
   that are linked must share one of their rarest shingles (as many as may differ, and one more).
3. In each family, the sets outside its largest group are compared with the whole family, in blocks of
   bounded size that report which groups are linked, never pairs of sets.

So a crowd of copies costs one comparison each, a passage that many different texts share costs none, and
nothing is capped.

Defined results: texts without words (null, empty, white space) have no shingles and are linked with nothing,
not even each other. Fewer words than a shingle are one shingle. Repeated rows are copies. A row without an id names
no group; it is kept if its whole group has no ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.components import components
from kpiloom.llm.shared import saved
from kpiloom.llm.textbytes import chunks

PERMUTATIONS, BAND = 64, 4
PRINT_SCHEMA = "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>"
# Shingles in a block of sets and in the part of the family it is compared with.
BLOCK, PART = 1_000_000, 4_000_000


def shingles(text: bytes, size: int = 4) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; only A-Z are lower-cased and only ASCII white space
    cuts words."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - size].tolist()]
    hashed = xxhash.xxh3_64_intdigest
    return np.unique(np.array([hashed(joined[a:b]) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64))


def bands(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of bucket numbers for each of the non-empty sets that begin at ``starts`` in ``flat``."""
    draw = np.random.default_rng(7)
    masks, factors = draw.integers(0, 1 << 63, (2, PERMUTATIONS), np.uint64)
    samples = np.empty((2 * PERMUTATIONS, len(starts)), np.uint64)
    for k, (mask, factor) in enumerate(zip(masks, factors | np.uint64(1))):
        moved = (flat ^ mask) * factor
        samples[2 * k] = np.minimum.reduceat(moved, starts)
        samples[2 * k + 1] = np.maximum.reduceat(moved, starts)
    grouped = samples.reshape(-1, BAND, len(starts))
    keys = np.repeat(np.arange(len(grouped), dtype=np.uint64)[:, None], len(starts), 1)
    for i in range(BAND):
        keys = (keys ^ grouped[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.T


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).view(np.int64)))


def prints(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text_key, text) with set size, digest and buckets in place of the text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            own = [shingles((t or "").encode()) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(s) for s in own])
            flat, filled = np.concatenate(own), sizes > 0
            filed = np.zeros((0, 2 * PERMUTATIONS // BAND), np.uint64)
            if filled.any():
                filed = bands(flat, (np.cumsum(sizes) - sizes)[filled])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in own]), _lists(filed.ravel(), filled * filed.shape[1])],
                ["doc_id", "text_key", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(hashed, PRINT_SCHEMA)


def sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """node, n_shingles and shingles of the documents named in ``wanted`` (doc_id, text_key, node)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            own = [shingles(t.encode()) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(s) for s in own])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sizes), _lists(np.concatenate(own), sizes)],
                                             ["node", "n_shingles", "shingles"])

    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_key"] == wanted["text_key"])
    return (docs.join(wanted, same).select("node", "text")
            .mapInArrow(hashed, "node long, n_shingles long, shingles array<long>").dropDuplicates(["node"]))


def _linked(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def confirmed(pairs: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """Those pairs (u, v) whose sets share ``percent`` of all their shingles."""
    size = F.col("n_shingles")
    u = own.select(F.col("node").alias("u"), F.col("shingles").alias("us"), size.alias("un"))
    v = own.select(F.col("node").alias("v"), F.col("shingles").alias("vs"), size.alias("vn"))
    sized = pairs.join(u.drop("us"), "u").join(v.drop("vs"), "v")
    sized = saved(sized.where(_linked(F.least("un", "vn"), F.col("un"), F.col("vn"), percent)).select("u", "v"), "pairs")
    return sized.join(u, "u").join(v, "v").where(
        _linked(F.size(F.array_intersect("us", "vs")), F.col("un"), F.col("vn"), percent)).select("u", "v")


def families(own: DataFrame, percent: int) -> DataFrame:
    """(node, family) of the sets that share one of their rarest shingles with another one."""
    held = own.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    least_common = F.floor((percent * F.col("n_shingles") + 99) / 100)
    # Shingles of one set alone are its rarest ones. They take up places, but lead nowhere.
    rarest = (held.join(shared, "shingle").groupBy("node", "n_shingles")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
              .withColumn("places", (F.size("shared") - least_common + 1).cast("int")).where("places > 0")
              .select("node", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("rare"))
              .select("node", "rare.shingle"))
    rarest = saved(rarest, "rare-shingles")
    # A frequent shingle's sets are linked in 32 portions, then the portions with each other.
    dealt = rarest.withColumn("portion", F.pmod(F.xxhash64("node"), F.lit(32)))
    first = dealt.groupBy("shingle", "portion").agg(F.min("node").alias("v"))
    least = first.groupBy("shingle").agg(F.min("v").alias("w"))
    links = dealt.join(first, ["shingle", "portion"]).select(F.col("node").alias("u"), "v").unionByName(
        first.join(least, "shingle").select(F.col("v").alias("u"), F.col("w").alias("v")))
    return components(links.where("u != v").distinct()).withColumnRenamed("root", "family")


def _across(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    """Pairs of groups linked by a set of each table (group, shingles)."""
    def flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = table["shingles"].combine_chunks()
        return (lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]),
                table["group"].to_numpy())

    values, bounds, groups = flat(left)
    sizes, order = np.diff(bounds), np.argsort(values)
    owner, values = np.repeat(np.arange(len(groups)), sizes)[order], values[order]
    others, ends, other_groups = flat(right)
    low = np.searchsorted(values, others)
    times = np.searchsorted(values, others, "right") - low
    found = [np.zeros((0, 2), np.int64)]
    for i, group in enumerate(other_groups):
        own = slice(ends[i], ends[i + 1])
        n = times[own]
        places = np.repeat(low[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owner[places], minlength=len(groups))
        hit = np.unique(groups[100 * common >= percent * (sizes + len(n) - common)])
        hit = hit[hit != group]
        found.append(np.stack([hit, np.full(len(hit), group)], 1))
    return np.unique(np.concatenate(found), axis=0)


def group_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between groups of the same family; members are (family, group, node, n_shingles, shingles)."""
    counts = members.groupBy("family", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    stats = (counts.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("size").alias("all"),
                                          F.max_by("size", F.struct("n", "group")).alias("in_main"))
             .where("all > in_main").select("family", "main", F.ceil((F.col("all") - F.col("in_main")) / BLOCK).alias("blocks"),
                                            F.ceil(F.col("all") / PART).alias("parts")))
    placed = members.join(stats, "family").withColumn("place", F.xxhash64("node"))
    asked = (placed.where("group != main").withColumn("block", F.pmod("place", "blocks"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    against = (placed.withColumn("part", F.pmod("place", "parts"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    keys, columns = ["family", "block", "part"], ["family", "block", "part", "group", "shingles"]

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _across(left, right, percent) if left.num_rows and right.num_rows else np.zeros((0, 2), np.int64)
        return pa.table({"u": found[:, 0], "v": found[:, 1]})

    asked = asked.select(*[F.col(c).alias(c) for c in columns])  # new columns, told apart from the other side's
    return (asked.groupBy(*keys).cogroup(against.select(*columns).groupBy(*keys))
            .applyInArrow(compared, "u long, v long"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (least doc_id reachable over links) and kept of every document."""
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    found = saved(prints(docs).withColumn("row", F.monotonically_increasing_id()), "set-prints")
    groups = saved(found.groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first")), "equal-sets")
    filed = (found.where("n_shingles > 0").join(groups.select(F.col("node").alias("row")), "row", "left_semi")
             .select(F.col("row").alias("node"), F.explode("bands").alias("bucket")))
    first = filed.groupBy("bucket").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = saved(filed.join(first, "bucket").withColumnRenamed("node", "u"), "buckets")
    # Only documents that met others are read and hashed again, for their whole sets.
    wanted = found.join(met.select(F.col("u").alias("row")).distinct(), "row", "left_semi")
    own = saved(sets(docs, wanted.select("doc_id", "text_key", F.col("row").alias("node"))), "whole-sets")
    linked = components(confirmed(met.where("u != v").select("u", "v").distinct(), own, percent))
    linked = saved(linked.select(F.col("node").alias("u"), F.col("root").alias("group")), "groups")
    met = met.join(linked, "u", "left").withColumn("group", F.coalesce("group", "u"))
    mixed = met.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("bucket")
    open_sets = saved(met.join(mixed, "bucket", "left_semi").select(F.col("u").alias("node"), "group").distinct(), "open-sets")
    left = saved(own.join(open_sets, "node"), "open-sets")
    more = components(group_links(left.join(families(left, percent), "node"), percent))
    more = more.select(F.col("node").alias("group"), "root")
    rooted = (groups.join(linked, groups["node"] == linked["u"], "left").withColumn("group", F.coalesce("group", "node"))
              .join(more, "group", "left").select("digest", "first", "node", F.coalesce("root", "group").alias("root")))
    rooted = saved(rooted, "roots")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = saved(rooted.join(least, "root").select("digest", "component_id"), "components")
    # Documents without shingles are groups of their own.
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "digest").join(named, "digest").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
