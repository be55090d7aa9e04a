"""SimHash near-duplicates, found through a generalised pigeonhole index.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes have
it set. Two documents are linked when their fingerprints differ in few bits. To find these pairs, the
bits are dealt into parts, correlated bits together. Each part gets a threshold of its own; if they
add up to the distance minus the number of parts plus one, every linked pair is within the threshold
of some part. Dynamic programming picks the thresholds (and the number of parts) for which the bit
statistics of all fingerprints promise the fewest candidates. Fingerprints that agree on a part but
for its threshold meet in a bucket, where all pairs are verified.

Buckets of many fingerprints, as large groups of near copies make them, are not paired up. Their
members are sent to every fingerprint one bit away (for a distance of 2): two fingerprints meet there
exactly if they are linked, and no such meeting has more than 65 members, which one link each joins.

Defined results: texts without words (null, empty, white space) have fingerprint 0; fewer words than a
shingle count as one shingle. Repeated rows share their fingerprint and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.components import components
from kpiloom.llm.shared import saved
from kpiloom.llm.textbytes import chunks

BITS = 64
SEED = 42
# Members above which a bucket is not paired up.
PAIRED = 48


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text; only A-Z are lower-cased and only ASCII white space cuts words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - size].tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long with the 64 bits) of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            prints = [fingerprint((t or "").encode(), shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8)
            bits = np.unpackbits(raw.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(total.ravel(), n).astype(np.int64))],
            ["cell", "n"])

    rows = (prints.select("fingerprint").mapInArrow(counted, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for r in rows:
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def bit_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits dealt into parts of nearly equal size, each grown by its most correlated bits."""
    share = both / max(n, 1)
    mean = share.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for i in range(parts):
        own = [left.pop(0)]
        while len(own) < (BITS + i) // parts:
            own.append(left.pop(int(np.argmax(related[np.ix_(own, left)].sum(0)))))
        out.append(sorted(own))
    return out


def thresholds(n: int, both: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Expected work and the threshold of each part (-1: unused) that makes it least."""
    n = max(n, 1)
    one = both.diagonal() / n
    differ = 2 * one * (1 - one)
    # plans[s]: least work with thresholds + 1 adding up to s so far.
    plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in parts:
        within = np.zeros(distance + 1)  # chance of exactly so many differing bits
        within[0] = 1
        for p in differ[bits]:
            within[1:] = within[1:] * (1 - p) + within[:-1] * p
            within[0] *= 1 - p
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (work, chosen) in plans.items():
            for t in range(-1, distance - used + 1):
                cost = 0.0 if t < 0 else n * comb(len(bits), t) + n * n / 2 * within[:t + 1].sum()
                if used + t + 1 not in step or work + cost < step[used + t + 1][0]:
                    step[used + t + 1] = (work + cost, [*chosen, t])
        plans = step
    return plans[distance + 1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _buckets(parts: list[list[int]], chosen: list[int]) -> Column:
    """All (mask, kept bits) under which a fingerprint is filed."""
    masks = [_signed(sum(1 << b for b in bits if b not in free))
             for bits, t in zip(parts, chosen) if t >= 0 for free in combinations(bits, t)]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(masks)]))


def _joined_groups(groups: DataFrame) -> DataFrame:
    """One link from each member of a group to the group's least."""
    return (groups.select(F.array_min("own").alias("v"), F.explode("own").alias("u")).where("u != v").select("u", "v"))


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (u, v) between distinct fingerprints; their components are those of all pairs that
    differ in at most ``distance`` bits (1 or 2)."""
    n, both = bit_counts(prints)
    plans = []
    for count in range(1, distance + 2):
        parts = bit_parts(n, both, count)
        plans.append((*thresholds(n, both, parts, distance), parts))
    _, chosen, parts = min(plans, key=lambda p: p[0])
    filed = prints.select("fingerprint", _buckets(parts, chosen).alias("b")).select("fingerprint", "b.*")
    crowded = saved(filed.groupBy("mask", "bits").count().where(F.col("count") > PAIRED).drop("count"), "buckets")
    pairs = (filed.join(crowded, ["mask", "bits"], "left_anti").groupBy("mask", "bits")
             .agg(F.collect_list("fingerprint").alias("own")).where(F.size("own") > 1)
             .select("own", F.explode("own").alias("u")).select("u", F.explode("own").alias("v"))
             .where((F.col("u") > F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance)))
    members = filed.join(crowded, ["mask", "bits"], "left_semi").select("fingerprint").distinct()
    near = [0, *(_signed(1 << b) for b in range(BITS))]
    if distance == 1:  # two neighbours share a bucket once the differing bit is masked out
        meet = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(
            F.lit(~m).cast("long")).alias("at")) for i, m in enumerate(near[1:])]))
    else:
        meet = F.explode(F.array(*[F.struct(F.lit(0).alias("i"), F.col("fingerprint").bitwiseXOR(
            F.lit(m).cast("long")).alias("at")) for m in near]))
    met = (members.select("fingerprint", meet.alias("m")).groupBy("m")
           .agg(F.collect_list("fingerprint").alias("own")).where(F.size("own") > 1))
    return pairs.unionByName(_joined_groups(met))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id (least doc_id reachable over links) of every document."""
    if distance not in (1, 2):
        raise ValueError("the distance must be 1 or 2")
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    roots = components(links(groups.select("fingerprint"), distance))
    rooted = saved(groups.join(roots, groups["fingerprint"] == roots["node"], "left")
                   .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "roots")
    least = saved(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = saved(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
