"""BPE encoding and decoding through a lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a minimal acyclic
transducer: words that end alike share their states, and the numbers on a word's path add up to
its place in the list of outputs. The automaton is one file of flat arrays that every worker process
maps into memory. A task looks up each different word of its batch there; words outside the lexicon
are merged exactly with the tokenizer's own ranks. The ids are therefore those of the tokenizer,
whatever the lexicon holds; it only saves merging.

Defined results: null and empty texts have no ids and decode to the empty text. Texts of any length
are encoded whole. Repeated rows give equal results; other columns are left alone.
"""

from __future__ import annotations

import functools
import io
import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm import bytebpe
from kpiloom.llm.shared import saved
from kpiloom.llm.textbytes import chunks
from kpiloom.session import new_work_dir

# Words a worker remembers between batches before it starts afresh.
REMEMBERED = 400_000


def compile_words(words: Iterable[bytes]) -> dict[str, np.ndarray]:
    """A minimal automaton over the distinct words, as arrays sorted by (state, byte).

    ``edge`` is 256 * state + byte, ``target`` the next state and ``add`` what the step adds to the
    word's number; ``final`` marks states that end a word. A word's number is its sorted place.
    """
    register: dict[tuple, int] = {}
    finals: list[bool] = []
    sizes: list[int] = []
    edges: list[tuple[int, int, int, int]] = []

    def frozen(node: list) -> int:
        """The number of the state equal to ``node`` = [ends a word, [(byte, state)]]."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            state = register[key] = len(finals)
            total = int(node[0])
            for byte, target in node[1]:
                edges.append((state * 256 + byte, target, total, 0))
                total += sizes[target]
            finals.append(node[0])
            sizes.append(total)
        return register[key]

    path: list[list] = [[False, []]]  # open states along the last word
    last = b""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], frozen(node)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((last[len(path) - 1], frozen(node)))
    root = frozen(path[0])
    table = np.array(sorted(edges), np.int64).reshape(-1, 4)
    return {"edge": table[:, 0], "target": table[:, 1], "add": table[:, 2],
            "final": np.array(finals), "root": np.array([root])}


def find(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Number of each word in the lexicon, or -1: all words walk the automaton side by side."""
    number = np.zeros(len(words), np.int64)
    if not len(words) or not len(lexicon["edge"]):
        return number - 1
    size = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
    start = np.cumsum(size) - size
    state = np.full(len(words), int(lexicon["root"][0]))
    alive = np.arange(len(words))
    out = np.full(len(words), -1, np.int64)
    step = 0
    while len(alive):
        ended = size[alive] == step
        done = alive[ended]
        out[done] = np.where(lexicon["final"][state[done]], number[done], -1)
        alive = alive[~ended]
        edge = state[alive] * 256 + data[start[alive] + step]
        at = np.minimum(np.searchsorted(lexicon["edge"], edge), len(lexicon["edge"]) - 1)
        known = lexicon["edge"][at] == edge
        alive, at = alive[known], at[known]
        state[alive] = lexicon["target"][at]
        number[alive] += lexicon["add"][at]
        step += 1
    return out


def frequent_words(docs: DataFrame, max_words: int, min_count: int = 8) -> list[str]:
    """The most frequent space-separated words of all documents (``max_words`` at most).

    Words seen less than ``min_count`` times are left out; merging them costs less than counting them further.
    A histogram of the counts (16 steps for every doubling) gives the count from which on all words fit, so
    that only these words come to the driver, from however many tasks.
    """
    counts = (docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
              .where((F.col("count") >= min_count) & (F.col("word") != "")))
    counts = saved(counts.withColumn("step", F.floor(16 * F.log2("count"))), "word-counts")
    fits, least = 0, None
    for step, n in counts.groupBy("step").agg(F.count("*")).orderBy(F.desc("step")).collect():
        fits += n
        if fits > max_words:
            break
        least = step
    return [] if least is None else [r["word"] for r in counts.where(F.col("step") >= least).select("word").collect()]


def build(docs: DataFrame, vocabulary: str, max_words: int = 50_000) -> str:
    """Compile the lexicon and hand its file to all executors; returns the file's name there."""
    bpe = bytebpe.load(vocabulary)
    pieces = {p.encode() for w in frequent_words(docs, max_words) for p in bpe.split(" " + w)}
    lexicon = compile_words(pieces)
    ids = [bpe.merger.encode_ordinary(p.decode()) for p in sorted(pieces)]
    lexicon["ids"] = np.array(list(chain.from_iterable(ids)), np.int64)
    lexicon["bounds"] = np.cumsum([0, *map(len, ids)])
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    content = io.BytesIO()
    for key in ("edge", "target", "add", "final", "root", "ids", "bounds"):
        np.save(content, lexicon[key].astype(np.int64))
    context = docs.sparkSession.sparkContext
    path = f"{new_work_dir(docs.sparkSession, 'lexicon')}/{name}"
    shared = context._jvm.org.apache.hadoop.fs.Path(path)
    file = shared.getFileSystem(context._jsc.hadoopConfiguration()).create(shared, False)
    file.write(content.getvalue())
    file.close()
    context.addFile(path)
    return name


@functools.lru_cache(2)
def _mapped(name: str) -> dict[str, np.ndarray]:
    """The arrays of a lexicon file, mapped into memory."""
    path = SparkFiles.get(name)
    out = {}
    with open(path, "rb") as file:
        for key in ("edge", "target", "add", "final", "root", "ids", "bounds"):
            np.lib.format.read_magic(file)
            shape, _, kind = np.lib.format.read_array_header_1_0(file)
            out[key] = (np.memmap(path, kind, "r", file.tell(), shape) if shape[0] else np.zeros(0, kind))
            file.seek(shape[0] * kind.itemsize, os.SEEK_CUR)
    return out


class Encoder:
    """Encodes batches of texts, remembering the words seen so far."""

    def __init__(self, vocabulary: str, lexicon: dict[str, np.ndarray]):
        self.bpe = bytebpe.load(vocabulary)
        self.lexicon = lexicon
        self.ids: dict[str, str] = {}  # decimal ids of a word, each followed by a comma
        self.bytes: dict[str, bytes] = {}  # the bytes that these ids stand for

    def _learn(self, words: set[str]) -> None:
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
            self.bytes.clear()
        new = [w for w in words if w not in self.ids]
        numbers = find(self.lexicon, [w.encode() for w in new])
        bounds, ids = self.lexicon["bounds"], self.lexicon["ids"]
        merge, tokens = self.bpe.merger.encode_ordinary, self.bpe.tokens
        for word, number in zip(new, numbers.tolist()):
            own = merge(word) if number < 0 else ids[bounds[number]:bounds[number + 1]].tolist()
            self.ids[word] = "%d," * len(own) % tuple(own)
            self.bytes[word] = b"".join([tokens[i] for i in own])

    def round_trip(self, texts: list[str]) -> tuple[list[str], list[str]]:
        """The ids of every text, in decimal, joined by commas, and the texts they decode to."""
        split = self.bpe.split
        cut = [[p if i % 2 else split(p) for i, p in enumerate(self.bpe.parts(t))] for t in texts]
        self._learn(set(chain.from_iterable(p for parts in cut for p in parts[::2])))
        ids, own = self.ids.__getitem__, self.bytes.__getitem__
        return (["".join(f"{self.bpe.special[p]}," if i % 2 else "".join(map(ids, p))
                         for i, p in enumerate(parts))[:-1] for parts in cut],
                [b"".join(p.encode() if i % 2 else b"".join(map(own, p))
                          for i, p in enumerate(parts)).decode("utf-8", "replace") for parts in cut])


def encode(docs: DataFrame, vocabulary: str, lexicon: str) -> DataFrame:
    """doc_id, n_tokens, ids (decimal, comma-joined) and the text decoded from them, per document."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, _mapped(lexicon))
        for batch in chunks(batches):
            ids, decoded = encoder.round_trip([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([i.count(",") + (i != "") for i in ids], pa.int64()),
                 pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids string, decoded string")
