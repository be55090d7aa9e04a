"""Document quality classifier: learned hashed word and character n-gram vectors, averaged per
document, with a softmax output.

Words, word pairs, and 3- and 4-byte pieces are hashed into one table of vectors. A document is
the sum of its four averages (one per kind), so neither long nor short texts dominate. The vectors
and the output layer are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled documents. Since the output is linear in the vectors, a trained model folds
into one number per bucket, and a task scores whole texts with array look-ups.

Defined results: a null text scores as the empty text; an empty text gets the score of the model's
bias alone; rows with a null label are not learnt from; without any labelled row every document
scores 0.5. Repeated rows score alike. Columns other than the id and the text are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.textbytes import chunks, flat, mix, packed, row_sums, word_keys, words

BITS = 15
BUCKETS = 1 << BITS
# The pair of a word with itself, whatever the word: repetition as such.
SAME_PAIR = 0


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(64 - BITS)).astype(np.int32)


def _small_bucket(keys: np.ndarray, seed: int) -> np.ndarray:
    return ((keys * np.uint32(0x9E3779B1) + np.uint32(seed)) * np.uint32(0x85EBCA6B)
            >> np.uint32(32 - BITS)).astype(np.int32)


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers and row bounds of each kind of feature, for a batch of texts."""
    four, eight = packed(data)
    starts, ends, first = words(data, offsets)
    keys = word_keys(eight, starts, ends)
    pairs = _bucket(keys[:-1] * np.uint64(3) + keys[1:]) if len(keys) > 1 else np.zeros(0, np.int32)
    if len(keys) > 1:
        pairs[keys[:-1] == keys[1:]] = SAME_PAIR
    pairs = np.append(pairs, np.int32(1))[:len(keys)]
    return [(_bucket(keys), first), (pairs, first),
            (_small_bucket(four & np.uint32(0xFFFFFF), 7), offsets), (_small_bucket(four, 11), offsets)]


@dataclass
class QualityModel:
    """One weight per bucket and a bias: the trained vectors folded with the output layer."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text of the column."""
        data, offsets = flat(column)
        logit = np.full(len(offsets) - 1, self.bias)
        for buckets, bounds in features(data, offsets):
            logit += row_sums(self.weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its non-empty buckets and their shares."""
    for batch in chunks(batches):
        data, offsets = flat(batch.column("text"))
        kinds = features(data, offsets)
        ids, shares = [], []
        for row in range(batch.num_rows):
            x = np.zeros(BUCKETS, np.float32)
            for buckets, bounds in kinds:
                own = buckets[bounds[row]:bounds[row + 1]]
                x += np.bincount(own, minlength=BUCKETS).astype(np.float32) / max(len(own), 1)
            used = np.flatnonzero(x)
            ids.append(used.astype(np.uint16).tobytes())
            shares.append(x[used].astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(shares, pa.binary()), batch.column("label")],
            ["ids", "shares", "label"])


def train(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 2500, size: int = 8,
          epochs: int = 8, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Learn ``label`` (0 or 1) of ``labels`` by doc_id from at most ``max_rows`` labelled texts.

    The sample is the labelled ids with the smallest hash, so it is the same on every run. Only
    its feature counts reach the driver.
    """
    sample = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
            .mapInArrow(_sparse, "ids binary, shares binary, label int").limit(2 * max_rows).collect())
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    if not rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    rows.sort(key=lambda r: (r["ids"], r["shares"], r["label"]))
    squares = np.full((BUCKETS, 1), 1e-6, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = [rows[i] for i in order[at:at + 64]]
            x = np.zeros((len(batch), BUCKETS), np.float32)
            for i, r in enumerate(batch):
                x[i, np.frombuffer(r["ids"], np.uint16)] = np.frombuffer(r["shares"], np.float16)
            inner = x @ vectors
            logits = inner @ output + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), [r["label"] for r in batch]] -= 1
            p /= len(batch)
            step = x.T @ (p @ output.T)
            output -= rate * (inner.T @ p)
            bias -= rate * p.sum(0)
            squares += (step ** 2).mean(1, keepdims=True)
            vectors -= rate * 0.2 * step / np.sqrt(squares)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def select(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= least))

    return docs.mapInArrow(chosen, docs.schema)
