"""Toxicity scores that see through disguised words, by noisy-channel decoding.

A writer who hides a word is modelled as a noisy channel: letters become look-alike digits or
symbols ("1d10t"), are repeated ("stuuupid") or spread out ("i d i o t", "s.c.u.m"). Words with
such marks are decoded: every character opens a few readings, and a Viterbi search over that
lattice takes the likeliest string under a letter trigram model counted over all documents. Every
separator is then either dropped or a word border, whichever gives the likelier words, so that
sentences spread out whole fall into words ("y o u i d i o t"). The restored text is then scored:
word beginnings that labelled toxic documents use far more often than others are evidence, and a
logistic curve turns a document's evidence into a probability. Letters and words are counted over all
documents, evidence and the curve over all labelled ones.

Defined results: null and empty texts carry no evidence and get the lowest score of the model;
null labels are not learnt from; without toxic examples every document scores the base rate.
Repeated rows score alike. Texts are read whole, whatever their length.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.shared import saved
from kpiloom.llm.textbytes import chunks, flat, mix, packed, prefix_keys, row_sums, words

# Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
PREFIXES = (4, 5, 6, 8)
# Log-probabilities of the channel: a repeated letter is dropped, a separator is dropped, a separator
# is a word border, and a word is none of the known ones.
DROP_REPEAT, DROP_SEPARATOR, BORDER, UNKNOWN = -0.5, -0.1, -1.5, -8.0
# Pieces between separators that one word may have.
LONGEST = 32
# Letters besides a to z with letter statistics of their own; rarer ones share theirs.
OWN_LETTERS = 100

_PLAIN = re.compile(r"[^\W\d_]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_NOT_WORD = ~_LETTER
_NOT_WORD[128:] = False
# Bytes of a character, by its first byte.
_SIZE = np.ones(256, np.int64)
_SIZE[0xC0:], _SIZE[0xE0:], _SIZE[0xF0:] = 2, 3, 4
_LEET = np.zeros(256, bool)
_LEET[[ord(c) for c in LOOKALIKES]] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[ord(c) for c in SEPARATORS]] = True


@dataclass
class LetterModel:
    codes: dict[str, int]  # of every letter found; 0 is a word border
    logs: np.ndarray  # log-probability of each code after two others

    def code(self, letter: str) -> int:
        return self.codes.get(letter, len(self.logs) - 1)


def _is_letter(char: str) -> bool:
    return char.isalpha() or unicodedata.category(char)[0] == "M"


def _points(column: pa.Array) -> np.ndarray:
    """The code points of all texts in lower case."""
    text = flat(column)[0].tobytes().decode("utf-8", "replace").lower()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _summed(docs: DataFrame, count) -> dict[int, int]:
    """Occurrences of each number that ``count`` counts in text columns, over all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in chunks(batches):
            own = count(batch.column("text"))
            if len(own) > len(total):
                own, total = total, own
            total[:len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["item", "n"])

    rows = (docs.select("text").mapInArrow(counted, "item long, n long")
            .groupBy("item").agg(F.sum("n").alias("n")).collect())
    return {r["item"]: r["n"] for r in rows}


def letter_model(docs: DataFrame) -> LetterModel:
    """How likely each letter is after two others, over all documents and in any script."""
    seen = _summed(docs, lambda column: np.bincount(_points(column)))
    others = sorted((c for c in seen if c > 127 and _is_letter(chr(c))), key=lambda c: (-seen[c], c))
    size = 28 + min(len(others), OWN_LETTERS)
    codes = {chr(96 + i): i for i in range(1, 27)} | {chr(c): min(27 + i, size - 1) for i, c in enumerate(others)}

    def grams(column: pa.Array) -> np.ndarray:
        table = np.zeros(0x110000, np.int64)
        table[[ord(c) for c in codes]] = list(codes.values())
        code = table[_points(column)]
        return np.bincount((code[:-2] * size + code[1:-1]) * size + code[2:])

    counts = np.full(size ** 3, 0.1)
    for gram, n in _summed(docs, grams).items():
        counts[gram] += n
    counts = counts.reshape(size, size, size)
    return LetterModel(codes, np.log(counts / counts.sum(2, keepdims=True)))


def divided(pieces: list[str], model: LetterModel, known: dict[str, float]) -> str:
    """The likeliest words that the pieces between separators make up; ``known`` has log-probabilities."""
    best, back = [0.0], [0]
    for end in range(1, len(pieces) + 1):
        best.append(-np.inf)
        back.append(end - 1)
    for start in range(len(pieces)):
        word, spelled, a, b = "", best[start] + BORDER, 0, 0
        for end in range(start + 1, min(len(pieces), start + LONGEST) + 1):
            for letter in pieces[end - 1]:
                c = model.code(letter)
                spelled += model.logs[a, b, c]
                a, b = b, c
            word += pieces[end - 1]
            dropped = DROP_SEPARATOR * (end - start - 1)
            score = dropped + max(spelled + model.logs[a, b, 0] + UNKNOWN, best[start] + BORDER + known.get(word, -np.inf))
            if score > best[end]:
                best[end], back[end] = score, start
    found, end = [], len(pieces)
    while end:
        found.append("".join(pieces[back[end]:end]))
        end = back[end]
    return " ".join(reversed(found))


def decode(token: str, model: LetterModel, known: dict[str, float] | None = None) -> str:
    """The likeliest plain spelling of one lower-case disguised stretch, as one or more words."""
    # (letters before the last, last letter) -> (log-probability, spelling as nested pairs)
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    previous = ""
    inner = max((i for i, char in enumerate(token) if char.isalnum()), default=-1)
    for at, char in enumerate(token):
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def keep(state: tuple[int, int], score: float, text: tuple | None, into=step) -> None:
            if state not in into or into[state][0] < score:
                into[state] = (score, text)

        readings = char if _is_letter(char) else LOOKALIKES.get(char, "")
        for (a, b), (score, text) in paths.items():
            for letter in readings:
                c = model.code(letter)
                keep((b, c), score + model.logs[a, b, c], (text, letter))
            if char == previous:
                keep((a, b), score + DROP_REPEAT, text)
            if not readings or (at > inner and not _is_letter(char)):  # "idiot!" may just end in a mark
                keep((a, b), score + DROP_SEPARATOR, (text, " "))
        paths, previous = step, char
    _, text = max(((score + model.logs[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda p: p[0])
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return divided("".join(reversed(letters)).split(), model, known or {})


def disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """Row, start and end of every stretch that looks disguised, in lower-case text bytes."""
    starts, ends, first = words(data, offsets)
    if not len(starts):
        return []
    letter, leet = ~_NOT_WORD[data], _LEET[data]
    marked = np.zeros(len(starts), bool)

    def mark(found: np.ndarray, size: int) -> None:
        """Marks the words that hold the ``size`` bytes from a found position on."""
        at = np.flatnonzero(found)
        word = np.searchsorted(starts, at, "right") - 1
        marked[word[at + size <= ends[word]]] = True

    mark(leet[:-1] & letter[1:], 2)
    mark(letter[:-1] & leet[1:], 2)
    for n in (1, 2, 3):  # a letter of n bytes, three times
        if len(data) >= 3 * n:
            same = data[:-n] == data[n:]
            stop = len(data) - 3 * n + 1
            thrice = letter[:stop] & (_SIZE[data[:stop]] == n)
            for k in range(2 * n):
                thrice &= same[k:k + stop]
            mark(thrice, 3 * n)
    if len(data) > 4:
        apart = _SEPARATOR[data] & (data != 32)
        mark(letter[:-4] & apart[1:-3] & letter[2:-2] & apart[3:-1] & letter[4:], 5)
    row_of = np.searchsorted(first, np.arange(len(starts)), "right") - 1
    found = [(int(row_of[i]), int(starts[i]), int(ends[i])) for i in np.flatnonzero(marked)]
    # Three or more single characters in a row are one word spread out.
    single = np.concatenate([[False], (ends - starts == _SIZE[data[starts]]) & (letter | leet)[starts], [False]])
    edges = np.flatnonzero(single[1:] != single[:-1])
    for a, b in edges.reshape(-1, 2):
        if b - a >= 3:
            for row in range(row_of[a], row_of[b - 1] + 1):
                own = [i for i in (max(a, first[row]), min(b, first[row + 1]))]
                if own[1] - own[0] >= 3:
                    found.append((row, int(starts[own[0]]), int(ends[own[1] - 1])))
    return found


def restored(data: np.ndarray, offsets: np.ndarray, model: LetterModel,
             known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """The decoded spellings of each row's disguised words, as space-separated text, without those
    that stand there openly ("idiot!")."""
    texts: list[list[bytes]] = [[] for _ in range(len(offsets) - 1)]
    seen: dict[bytes, bytes] = {}
    for row, start, end in disguised(data, offsets):
        token = data[start:end].tobytes()
        if token not in seen:
            text = token.decode("utf-8", "replace").lower()
            plain = set(_PLAIN.findall(text))
            seen[token] = " ".join(w for w in decode(text, model, known).split() if w not in plain).encode()
        texts[row].append(seen[token])
    joined = [b" ".join(t) for t in texts]
    return (np.frombuffer(b"".join(joined), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in joined])]).astype(np.int64))


def beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the first 4, 5, 6 and 8 bytes of each word (0 where it is shorter), and row bounds."""
    _, eight = packed(data)
    starts, ends, first = words(data, offsets, _NOT_WORD)
    return [np.where(ends - starts >= n, mix(prefix_keys(eight, starts, ends, n) + np.uint64(n)), np.uint64(0))
            for n in PREFIXES], first


@dataclass
class ToxicityModel:
    letters: LetterModel
    known: dict[str, float]
    keys: np.ndarray  # sorted
    weights: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Summed evidence of the words of each restored text."""
        data, offsets = flat(column)
        data = _LOWER[data]
        total = np.zeros(len(offsets) - 1)
        if not len(self.keys):
            return total
        likely = np.zeros(1 << 20, bool)
        likely[self.keys >> np.uint64(44)] = True
        for part in ((data, offsets), restored(data, offsets, self.letters, self.known)):
            kinds, first = beginnings(*part)
            best = np.zeros(len(kinds[0]))
            for keys in kinds:
                at = np.flatnonzero(likely[keys >> np.uint64(44)])
                found = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
                hit = self.keys[found] == keys[at]
                best[at[hit]] = np.maximum(best[at[hit]], self.weights[found[hit]])
            total += row_sums(best, first)
        return total

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(self.evidence(column)) + self.bias, -30, 30)))


def _different_words(letters: LetterModel, known: dict[str, float]):
    """Each text's different words of 4 bytes or more: their first 8 bytes as integers, in alphabetical order."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = flat(batch.column("text"))
            data = _LOWER[data]
            sources = []
            for part in ((data, offsets), restored(data, offsets, letters, known)):
                starts, ends, first = words(*part, _NOT_WORD)
                sources.append((prefix_keys(packed(part[0])[1], starts, ends, 8).byteswap(), first))
            own = [np.unique(np.concatenate([heads[first[row]:first[row + 1]] for heads, first in sources]))
                   for row in range(batch.num_rows)]
            own = [heads[(heads >> np.uint64(32)) & np.uint64(255) != 0] for heads in own]
            bounds = np.cumsum([0, *map(len, own)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(own).view(np.int64)))],
                ["doc_id", "words"])
    return listed


def _counted_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every key of ``beginnings``, the documents (n) and the toxic documents (t) of a batch that have it."""
    for batch in batches:
        column = batch.column("words")
        size = column.value_lengths().to_numpy(zero_copy_only=False)
        heads = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        toxic = np.repeat(batch.column("label").to_numpy(zero_copy_only=False) == 1, size)
        opens = np.zeros(len(heads) + 1, bool)
        opens[np.cumsum(size) - size] = True
        for n in PREFIXES:
            # Words that begin alike are neighbours, so the first of them stands for the document.
            shift = np.uint64(64 - 8 * n)
            begin = heads >> shift
            new = opens[:-1].copy()
            new[1:] |= begin[1:] != begin[:-1]
            new &= begin & np.uint64(255) != 0
            keys, at = np.unique(mix((begin[new] << shift).byteswap() + np.uint64(n)), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.bincount(at, minlength=len(keys))),
                 pa.array(np.bincount(at[toxic[new]], minlength=len(keys)))], ["key", "n", "t"])


def known_words(docs: DataFrame, limit: int) -> dict[str, float]:
    """Log-probabilities of the ``limit`` most frequent words that occur three times or more in all documents.

    A histogram of the counts (16 steps for every doubling) tells which words can be among them, so that few
    others come to the driver.
    """
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))
    counts = saved(docs.select(word.alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
                   .where("n > 2").withColumn("step", F.floor(16 * F.log2("n"))), "known-words")
    found, least = 0, 0
    for step, n in counts.groupBy("step").agg(F.count("*")).orderBy(F.desc("step")).collect():
        found, least = found + n, step
        if found >= limit:
            break
    rows = counts.where(F.col("step") >= least).orderBy(F.desc("n"), "word").limit(limit).collect()
    total = sum(r["n"] for r in rows)
    return {r["word"]: float(np.log(r["n"] / total)) for r in rows}


def logistic_curve(points: DataFrame, pull: float = 0.1, steps: int = 30) -> tuple[float, float]:
    """Slope and bias of the likeliest logistic curve through all rows (``x``, ``label``).

    Newton's method with a slight pull to 0; Spark sums up the rows in every step. A step that makes the fit
    worse is halved.
    """
    x, y = F.col("x"), F.col("label")

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss, its slopes and its curvature."""
        z = x * float(beta[0]) + float(beta[1])
        p = 1 / (1 + F.exp(-z))
        loss, gx, g, hxx, hx, h = (v or 0.0 for v in points.select(x, y, z.alias("z"), p.alias("p")).agg(
            F.sum(F.expr("greatest(z, 0) + log1p(exp(-abs(z))) - label * z")), F.sum(F.expr("(p - label) * x")),
            F.sum(F.expr("p - label")), F.sum(F.expr("p * (1 - p) * x * x")), F.sum(F.expr("p * (1 - p) * x")),
            F.sum(F.expr("p * (1 - p)"))).first())
        return (loss + pull / 2 * beta @ beta, np.array([gx, g]) + pull * beta,
                np.array([[hxx, hx], [hx, h]]) + pull * np.eye(2))

    beta = np.zeros(2)
    loss, slopes, curvature = sums(beta)
    step = np.linalg.solve(curvature, slopes)
    for _ in range(steps):
        if np.abs(step).max() < 1e-9:
            break
        new = sums(beta - step)
        if new[0] > loss * (1 + 1e-12):
            step = step / 2
            continue
        beta, (loss, slopes, curvature) = beta - step, new
        step = np.linalg.solve(curvature, slopes)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, label: str, max_keys: int = 20000, max_words: int = 50000) -> ToxicityModel:
    """Learn from all labelled documents; the letter model and the known words come from all documents.

    At most ``max_keys`` word beginnings, the strongest, become evidence. The ``max_words`` most frequent
    words help to tell words apart that are spread out.
    """
    letters = letter_model(docs)
    labelled = saved(labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
                     .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")), "labelled-documents")
    totals = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    toxic, clean = totals["toxic"] or 0, totals["n"] - (totals["toxic"] or 0)
    empty = ToxicityModel(letters, {}, np.zeros(0, np.uint64), np.zeros(0), 0.0,
                          float(np.log((toxic + 0.5) / (clean + 0.5))))
    if not toxic or not clean:
        return empty
    known = known_words(docs, max_words)
    weight = (F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1)))
    # The labels can be as many as the documents. They meet each document's different words, not its text.
    rows = (docs.select("doc_id", "text").mapInArrow(_different_words(letters, known), "doc_id long, words array<long>")
            .join(labelled.hint("merge"), "doc_id").select("words", "label")
            .mapInArrow(_counted_beginnings, "key long, n long, t long")
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
            .where(F.col("t") >= max(3, 0.02 * toxic)).withColumn("weight", weight).where("weight > 3.5")
            .orderBy(F.desc("weight"), "key").limit(max_keys).select("key", "weight").collect())
    if not rows:
        return empty
    keys = np.array([r["key"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(letters, known, keys[order], np.array([r["weight"] for r in rows])[order])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.log1p(model.evidence(batch.column("text"))))], ["doc_id", "x"])

    points = docs.select("doc_id", "text").mapInArrow(weighed, "doc_id long, x double").join(labelled, "doc_id")
    model.slope, model.bias = logistic_curve(saved(points.select("x", "label"), "evidence"))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
