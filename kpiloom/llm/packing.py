"""Harmonic packing of tokenized documents into training sequences of a fixed length.

Lengths fall into classes by reciprocals of the capacity: class k holds pieces longer than
capacity / (k + 1) and at most capacity / k, and k such pieces always fill one sequence. So each
worker fills the sequences of every class on its own, by counting. A document longer than the
capacity is cut into full sequences first. Of the rest, a part of exactly capacity / k is cut off as
long as an uncut piece would leave much padding. What a worker can't fill at its end (fewer than k
pieces per class) is gathered from groups of workers and packed in a second, small round.

Defined results: null and empty texts consist of the end token only. Every token, the end tokens
included, lies in exactly one piece. Repeated rows are packed as documents of their own. An empty
table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm import bytebpe
from kpiloom.llm.shared import saved
from kpiloom.llm.textbytes import chunks

PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, worker long")
# Workers whose unfilled sequences are packed together.
GROUP = 8
ROWS = 20_000


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document."""
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fit = capacity // rest
        if rest <= capacity // 8 or capacity - fit * rest <= capacity // 64:
            out.append(rest)
            break
        out.append(capacity // (fit + 1))
        rest -= out[-1]
    return out


class Filler:
    """Fills the sequences of one worker; ``first`` and ``step`` keep its numbers its own."""

    def __init__(self, capacity: int, first: int, step: int):
        self.capacity, self.next, self.step = capacity, first, step
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        at = 0
        for piece in pieces:
            self.rows.append((*piece, self.next, at, None))
            at += piece[2]
        self.next += self.step

    def add(self, piece: tuple) -> None:
        kind = self.capacity // piece[2]
        own = self.open.setdefault(kind, [])
        own.append(piece)
        if len(own) == kind:
            self.close(self.open.pop(kind))

    def rest(self) -> list[tuple]:
        """The pieces of unfilled sequences, longest first (fewer than one sequence per class)."""
        return sorted((p for own in self.open.values() for p in own), key=lambda p: -p[2])

    def batch(self) -> pa.RecordBatch:
        names = [*PIECE, "sequence_id", "offset", "worker"]
        columns = list(zip(*self.rows)) or [[]] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _fill(vocabulary: str, capacity: int, end: int):
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, worker = bytebpe.load(vocabulary), TaskContext.get().partitionId()
        filler = Filler(capacity, worker << 33, 2)
        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*bpe.encode(text or ""), end], "<u4")
                raw, start = memoryview(ids.tobytes()), 0
                for length in cut(len(ids), capacity):
                    check = zlib.crc32(raw[4 * start:4 * (start + length)])
                    filler.add((doc_id, start, length, check, len(ids)))
                    start += length
            if len(filler.rows) > ROWS:
                yield filler.batch()
        filler.rows += [(*piece, None, None, worker) for piece in filler.rest()]
        yield filler.batch()
    return filled


def _refill(capacity: int):
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = Filler(capacity, (TaskContext.get().partitionId() << 33) + 1, 2)
        for batch in batches:
            for piece in zip(*(batch.column(c).to_pylist() for c in PIECE)):
                filler.add(piece)
            yield filler.batch()
        # First fit of the few pieces left, whatever their class.
        sequences: list[tuple[int, list[tuple]]] = []
        for piece in filler.rest():
            for i, (used, own) in enumerate(sequences):
                if used + piece[2] <= capacity:
                    sequences[i] = (used + piece[2], [*own, piece])
                    break
            else:
                sequences.append((piece[2], [piece]))
        for _, own in sequences:
            filler.close(own)
        yield filler.batch()
    return filled


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    first = saved(docs.select("doc_id", "text").mapInArrow(_fill(vocabulary, capacity, end), SCHEMA), "packing")
    rest = (first.where("sequence_id is null").repartition(F.floor(F.col("worker") / GROUP))
            .mapInArrow(_refill(capacity), SCHEMA))
    return first.where("sequence_id is not null").unionByName(rest).drop("worker")
