"""Exact removal of long passages that occur more than once, with a logarithmic family of suffix arrays.

Only some suffixes are indexed: of all K-byte strings inside a passage of the wanted length, the one
with the least hash. Equal passages choose equal strings, so the suffixes that start there meet, and
one suffix in sixty or so is enough. Neighbouring passages that choose the same string form a run; its
suffix is stored with the run's place and a hash of all it spans.

A new batch of documents gets its own sorted array of suffixes. It is merge-scanned with the existing
levels: one sort-merge pass over the keys of the new array and of every level finds those that repeat.
Levels that hold as many batches as the new one are then merged with it, so there are never more than
about log2(batches) levels, and a suffix is written about log2(batches) times.

Repeated keys are then resolved. Where all runs of a key span the same bytes, all of their passages
repeat. Elsewhere (at the borders of a shared passage, around an edit) each distinct run is read from
its document once and every passage in it is compared by hash. Nothing is compared pairwise.

Defined results: null and empty texts have no bytes; texts shorter than a passage lose nothing.
Documents repeated with the same id and text count as two. Passages never cross documents; overlapping
ones, also in one document, count. Cuts are made by bytes and may split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.llm.shared import discard, saved, saved_at
from kpiloom.llm.textbytes import chunks, flat, mix

# K-byte strings among which a passage chooses.
CHOICES = 120
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
ENTRIES = "key long, spanned long, doc long, start int, n int, again boolean"


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


class Hashes:
    """Hashes of any stretch of a byte array, in constant time each."""

    def __init__(self, data: np.ndarray, kind: int):
        size = 1 << max(12, int(len(data)).bit_length())
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[kind][data] * _powers(_BASE, size)[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def each(self, size: int) -> np.ndarray:
        """Of all stretches of ``size`` bytes."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """All runs of neighbouring passages with the same chosen string, for a batch of texts."""
    piece = length - CHOICES + 1
    empty = np.zeros(0, np.int64)
    found = {k: [empty] for k in ("row", "start", "n", "key", "again")}
    if len(data) < length:
        return {k: v[0] for k, v in found.items()} | {"spanned": empty}
    hashed = Hashes(data, 0).each(piece)
    for row in np.flatnonzero(np.diff(offsets) >= length):
        first, end = offsets[row], offsets[row + 1]
        own = hashed[first:end - piece + 1]
        least = _least(own, CHOICES)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(start[1:], len(least)) - 1
        around = np.lib.stride_tricks.sliding_window_view(own, CHOICES)
        # The chosen string stands more than once in the run: its passages may repeat inside it.
        again = start + around[start].argmin(1) != last + CHOICES - 1 - around[last, ::-1].argmin(1)
        for name, values in (("row", np.full(len(start), row)), ("start", start), ("n", last - start + 1),
                             ("key", least[start]), ("again", again)):
            found[name].append(values)
    out = {k: np.concatenate(v[1:] or v) for k, v in found.items()}
    begin = offsets[out["row"]] + out["start"]
    out["spanned"] = Hashes(data, 1).of(begin, begin + out["n"] + length - 1) + out["n"].astype(np.uint64)
    return out


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The suffix array of each task's documents (doc, text), sorted by key."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            r = runs(*flat(batch.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(r["key"].view(np.int64)), pa.array(r["spanned"].view(np.int64)),
                 batch.column("doc").take(pa.array(r["row"])), pa.array(r["start"].astype(np.int32)),
                 pa.array(r["n"].astype(np.int32)), pa.array(r["again"].astype(bool))],
                ["key", "spanned", "doc", "start", "n", "again"])

    return docs.select("doc", "text").mapInArrow(found, ENTRIES).sortWithinPartitions("key")


def _keys(entries: DataFrame) -> DataFrame:
    """One row per key of an array: its runs, and the range of the hashes of what they span."""
    return entries.groupBy("key").agg(F.count("*").alias("runs"), F.max("again").alias("again"),
                                      F.min("spanned").alias("low"), F.max("spanned").alias("high"))


class SuffixIndex:
    """Levels of suffix arrays, each holding a power of two of batches."""

    def __init__(self, spark: SparkSession, length: int = 200):
        self.spark, self.length = spark, length
        self.levels: list[tuple[int, str]] = []  # batches and folder, largest first
        self.repeated: list[DataFrame] = []

    def entries(self, *folders: str) -> DataFrame:
        """The suffixes in these folders, by default those of all levels."""
        return self.spark.read.schema(ENTRIES).parquet(*(folders or [folder for _, folder in self.levels]))

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch (doc, text). Returns the keys that repeat in it or between it and the levels,
        and whether their runs span different bytes."""
        new, folder = saved_at(suffixes(docs, self.length), "suffixes")
        scanned, names = _keys(new).withColumn("new", F.struct("low", "high", "again")), ["new"]
        for _, level in self.levels:
            names.append(f"level{len(names)}")
            old = _keys(self.entries(level)).select("key", F.struct("low", "high", "again").alias(names[-1]))
            scanned = scanned.join(old.hint("merge"), "key", "left")
        met = F.filter(F.array(*names), lambda x: x.isNotNull())
        differ = ((F.array_min(F.transform(met, lambda x: x["low"])) != F.array_max(F.transform(met, lambda x: x["high"])))
                  | F.exists(met, lambda x: x["again"]))
        self.repeated.append(saved(scanned.where((F.col("runs") > 1) | F.col("again") | (F.size(met) > 1))
                                   .select("key", differ.alias("differ")), "repeated-keys"))
        size, equal = 1, [folder]
        while self.levels and self.levels[-1][0] == size:
            equal.append(self.levels.pop()[1])
            size *= 2
        if len(equal) > 1:
            # One scan deals the files of all these levels out to tasks; each merges its own into one array.
            _, folder = saved_at(self.entries(*equal).sortWithinPartitions("key"), "suffixes")
            for old in equal:
                discard(self.spark, old)
        self.levels.append((size, folder))
        return self.repeated[-1]

    def repeats(self, docs: DataFrame, keep_first: bool = False) -> DataFrame:
        """For every indexed document with repeated passages: doc, and the passages as runs
        (an array of start and n) over all batches so far. ``docs`` has the texts of all of them.
        With ``keep_first`` the first occurrence of every passage, by doc and place, is left out."""
        keys = self.repeated[0]
        for more in self.repeated[1:]:
            keys = keys.unionByName(more)
        if len(self.repeated) > 1:
            keys = keys.groupBy("key").agg(F.max("differ").alias("differ"))
        hits = saved(self.entries().join(saved(keys, "repeated-keys"), "key"), "repeats")
        place = F.struct("doc", "start", "n")
        whole, mixed = hits.where("not differ"), hits.where("differ")
        same = saved(mixed.groupBy("key", "spanned").agg(F.count("*").alias("runs"), F.min(place).alias("one")), "spans")
        if keep_first:
            firsts = whole.groupBy("key").agg(F.min(place).alias("one"))
            whole = whole.join(firsts.select("key", "one.*"), ["key", "doc", "start"], "left_anti")
            mixed = mixed.join(same.select("key", "one.*"), ["key", "doc", "start"], "left_anti")
        else:
            mixed = mixed.join(same.where("runs > 1").select("key", "spanned"), ["key", "spanned"])
        wanted = (same.select("key", "runs", "one.*").groupBy("doc")
                  .agg(F.collect_list(F.struct("key", "runs", "start", "n")).alias("wanted")))
        spans = saved(docs.join(wanted, "doc").select("doc", "text", "wanted")
                      .mapInArrow(_cut_out(self.length), "doc long, key long, runs long, start int, bytes binary"), "spans")
        places = "passage long, doc long, start int"
        if keep_first:
            passages = spans.mapInArrow(_places(self.length), places)
            first = saved(passages.groupBy("passage").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first"))
                          .where("n > 1").drop("n"), "passages")
            lone = passages.join(first, "passage").where(F.struct("doc", "start") != F.col("first"))
        else:
            common = saved(spans.mapInArrow(_passages(self.length), "passage long, runs long").groupBy("passage")
                           .agg(F.sum("runs").alias("runs")).where("runs > 1").select("passage"), "passages")
            lone = spans.where("runs = 1").mapInArrow(_places(self.length), places).join(common, "passage")
        found = (whole.select("doc", "start", "n").unionByName(mixed.select("doc", "start", "n"))
                 .unionByName(lone.select("doc", "start", F.lit(1).alias("n"))))
        return found.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))


def _cut_out(length: int):
    """The bytes that the wanted runs span."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "wanted"))):
                raw = text.encode()
                rows += [(doc, w["key"], w["runs"], w["start"], raw[w["start"]:w["start"] + w["n"] + length - 1])
                         for w in wanted]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc", "key", "runs", "start", "bytes"])
    return cut


def _hashed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Batches of spans with the hashes of their passages, and each passage's span and place in it."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            raw = part.column("bytes").cast(pa.large_binary())
            ends = np.cumsum([0, *(len(x) for x in raw.to_pylist())])
            data = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
            n = np.diff(ends) - length + 1
            span = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(span)) - np.repeat(np.cumsum(n) - n, n)
            start = ends[span] + place
            keys = part.column("key").to_numpy().view(np.uint64)
            yield part, Hashes(data, 1).of(start, start + length) ^ keys[span], span, place


def _passages(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, passage, span, _ in _hashed(batches, length):
            yield pa.RecordBatch.from_arrays(
                [pa.array(passage.view(np.int64)), pa.array(part.column("runs").to_numpy()[span])], ["passage", "runs"])
    return found


def _places(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, passage, span, place in _hashed(batches, length):
            yield pa.RecordBatch.from_arrays(
                [pa.array(passage.view(np.int64)), pa.array(part.column("doc").to_numpy()[span]),
                 pa.array((part.column("start").to_numpy()[span] + place).astype(np.int32))], ["passage", "doc", "start"])
    return found


def _removed(size: int, repeats: list[dict] | None, length: int) -> np.ndarray:
    """Borders (start, end, start, end, ...) of the maximal stretches that repeated passages cover."""
    change = np.zeros(size + 1, np.int32)
    for r in repeats or ():
        change[r["start"]] += 1
        change[r["start"] + r["n"] + length - 1] -= 1
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(covered[1:] != covered[:-1])


def deduplicate(docs: DataFrame, length: int = 200, batches: int = 2, keep_first: bool = False) -> DataFrame:
    """The documents (all their columns) with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans``, which replace columns of these names. Every byte that a repeated passage of ``length``
    bytes covers is removed; with ``keep_first`` one occurrence of each passage stays.

    The documents are indexed in as many batches as asked for; the result does not depend on them.
    """
    results = StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    added = results.names
    names = [c for c in docs.columns if c not in added]
    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.xxhash64("doc_id", text).alias("doc"), text.alias("text"),
                        F.struct(*(F.col(f"`{c}`") for c in names if c != "text")).alias("others"))
    index = SuffixIndex(docs.sparkSession, length)
    for i in range(batches):
        index.add(named.where(F.pmod("doc", F.lit(batches)) == i))
    repeats = saved(index.repeats(named.select("doc", "text"), keep_first), "repeats")
    for _, folder in index.levels:
        discard(docs.sparkSession, folder)
    joined = named.join(repeats, "doc", "left").select("text", "others", "repeats")

    def kept(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(parts):
            out = []
            for value, found in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
                raw = value.encode()
                edges = _removed(len(raw), found, length).tolist()
                stay = [0, *edges, len(raw)]
                out.append((b"".join(raw[a:b] for a, b in zip(stay[::2], stay[1::2])), len(raw),
                            sum(edges[1::2]) - sum(edges[::2]), len(edges) // 2))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text"), batch.column("others"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                ["text", "others", *added])

    return joined.mapInArrow(kept, StructType([joined.schema["text"], joined.schema["others"], *results])).select(
        *(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in names), *added)
