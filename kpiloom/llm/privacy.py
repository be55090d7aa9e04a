"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for the rest.

The patterns find emails, IP addresses, card and phone numbers in their usual forms. The field finds
what they miss: numbers written in other ways, addresses spelled out, and secrets such as keys and
passwords. It scores whole candidate spans (up to ``LONGEST`` words) by features that only a whole span
has, such as its number of digits, its check digit or its shape, and dynamic programming picks the best
division of the words into spans and types at once. Only words near a digit, an "@", a spelled-out dot or
a name of secrets ("password", "key") are looked at, so plain prose costs one scan.

The field is trained on invented examples that ``examples`` makes, by stochastic gradient ascent on the
likelihood of their division.

Defined results: null and empty texts have no spans. Offsets count code points, ends are exclusive.
Pattern spans always stay; a span of the field that touches one is dropped. Repeated rows give equal
results; other columns are left alone. Texts are read whole and in linear time.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kpiloom.llm.textbytes import chunks

KINDS = ("email", "ip", "card", "phone", "secret")
LONGEST = 7
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 11:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text)
                  if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


# ---- the field ----

_CUE = re.compile(r"(?i)(pass(word|wd)?|pwd|token|secret|api.?key|key)\W*$")
_PHONE_CUE = re.compile(r"(?i)(tel|phone|call|fax|mobile)\W*$")
_OUTER = " .,;:!?\"'()[]{}<>"
_SHAPES = [re.compile(p) for p in (
    r"(?i)[\w.%+-]+ ?(@|[(\[ ]at[)\] ]) ?[\w-]+((\.| \. |[(\[ ]dot[)\] ]) ?[\w-]+)+",  # an address, maybe spelled out
    r"[0-9]{1,3}( ?[.] ?[0-9]{1,3}){3}",  # four small numbers
    r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",  # a national phone number
    r"(\+|00)[0-9][0-9 ().-]{7,20}[0-9]",  # an international one
    r"[0-9]{4}([ .-]?[0-9]{4}){3}",  # a card number in groups
    r"(?=[A-Z]*[0-9])[A-Z0-9]{16,}",  # an upper-case key
    r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}",  # a hexadecimal key
    r"(?i)(pass(word|wd)?|pwd|token|secret|api.?key|key) ?[=:] ?\W?[\w+/-]{8,}",  # a secret with its name
    r"(?i)[\w-]*(pass(word|wd)?|pwd|token|secret|key) ?= ?\W?\S{6,}",  # one that is assigned
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:]+)?", r"v?[0-9]+(\.[0-9]+){0,2}", r"[A-Za-z]+")]  # date, version, word


def span_features(text: str, start: int, end: int, n_words: int) -> list[float]:
    """What a candidate span looks like as a whole."""
    own = text[start:end].strip(_OUTER)
    digits = _NOT_DIGIT.sub("", own)
    before = text[max(0, start - 14):start]
    n = len(digits)
    return [1.0, float(n_words == 1), float(n_words - 1), *(float(bool(s.fullmatch(own))) for s in _SHAPES),
            float(n == 0), float(9 <= n <= 15), float(12 <= n <= 19 and luhn(digits)), float(n > 19),
            float(bool(_CUE.search(before))), float(bool(_PHONE_CUE.search(before))),
            float("@" in own), float(own[:1] in "+("), float(any(c.isalpha() for c in own))]


N_FEATURES = len(span_features("a", 0, 1, 1))


def _candidates(text: str, words: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all spans of up to ``LONGEST`` words, at [last word, words before it]."""
    out = np.zeros((len(words), LONGEST, N_FEATURES))
    valid = np.zeros((len(words), LONGEST), bool)
    for j, (_, end) in enumerate(words):
        for back in range(min(j + 1, LONGEST)):
            out[j, back] = span_features(text, words[j - back][0], end, back + 1)
            valid[j, back] = True
    return out, valid


def _scores(features: np.ndarray, valid: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of every span and type; type 0, no personal data, holds single words at score 0."""
    scores = np.full((*valid.shape, len(KINDS) + 1), -np.inf)
    scores[:, :, 1:] = np.where(valid[:, :, None], features @ weights, -np.inf)
    scores[:, 0, 0] = 0
    return scores


def divide(text: str, words: list[tuple[int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best division of the words: (first word, last word, type) of its typed spans."""
    scores = _scores(*_candidates(text, words), weights)
    kind, top = scores.argmax(2), scores.max(2)
    best, back = [0.0], []
    for j in range(len(words)):
        options = [best[j - b] + top[j, b] for b in range(min(j + 1, LONGEST))]
        b = int(np.argmax(options))
        best.append(options[b])
        back.append(b)
    out, j = [], len(words) - 1
    while j >= 0:
        if kind[j, back[j]]:
            out.append((j - back[j], j, int(kind[j, back[j]]) - 1))
        j -= back[j] + 1
    return out[::-1]


def _gradient(scores: np.ndarray, features: np.ndarray, truth: list[tuple[int, int, int]]) -> np.ndarray:
    """Gradient of the log-likelihood of the true division."""
    n = len(scores)
    mass = np.logaddexp.reduce(scores, axis=2)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    for j in range(n):
        ahead[j + 1] = np.logaddexp.reduce([ahead[j - b] + mass[j, b] for b in range(min(j + 1, LONGEST))])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([mass[i + b, b] + behind[i + b + 1] for b in range(min(n - i, LONGEST))])
    start = np.maximum(np.arange(n)[:, None] - np.arange(LONGEST), 0)
    chance = np.exp(scores[:, :, 1:] + (ahead[start] + behind[1:, None] - ahead[n])[:, :, None])
    for first, last, kind in truth:
        chance[last, last - first, kind] -= 1
    return -np.einsum("jbf,jbk->fk", features, chance)


def examples(n: int, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Invented sentences with marked personal data, and look-alikes that are none."""
    r = random.Random(seed)
    digits = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    some = lambda letters, k: "".join(r.choice(letters) for _ in range(k))
    word = lambda: some("aeiounrstlhd", r.randint(1, 9))

    def card() -> str:
        body = digits(15)
        body += next(d for d in "0123456789" if luhn(body + d))
        return r.choice(["", " ", "-", "."]).join(body[i:i + 4] for i in range(0, 16, 4))

    def letters_only() -> str:
        value = r.choice([str, str, str.upper])(some("abcdefghijklmnopqrstuvwxyz", r.randint(8, 24)))
        return r.choice(["password={}", "PASSWORD={}", "pwd={}", "secret = \"{}\"", "token={}", "api_key={}", "password: {}"]).format(value)

    made = {
        "email": lambda: r.choice([str, str, str.upper, str.title])(r.choice(
            ["{}@{}.com", "{}.7@{}.co.uk", "{} @ {} . com", "{} at {} dot com", "{} [at] {} [dot] org"]).format(word(), word())),
        "ip": lambda: r.choice([".", " . "]).join(str(r.randint(1, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: r.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "0049 {} {} {}"]).format(digits(3), digits(3), digits(4)),
        "secret": lambda: letters_only() if r.random() < 0.4 else r.choice(["password={}", "token = \"{}\"", "api_key: {}", "{}"]).format(
            r.choice([some("0123456789abcdef", r.choice([18, 32, 40])), "AKIA" + some("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16)])),
    }
    plain = [lambda: f"version {r.randint(1, 9)}.{r.randint(0, 9)}.", lambda: str(r.randint(1, 99999)), lambda: f"{r.randint(1990, 2030)}",
             lambda: f"20{digits(2)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}", lambda: f"${digits(2)},{digits(3)}.{digits(2)}",
             lambda: f"{digits(3)} {digits(3)}", lambda: f"@{word()}", lambda: word() + digits(2), lambda: f"{r.randint(1, 20)}:{digits(2)}",
             lambda: " ".join(digits(r.randint(1, 5)) for _ in range(r.randint(3, 9))), lambda: f"the dot {word()}", lambda: "key " + word(),
             lambda: r.choice(["password {}", "secret {}", "the token is {}", "key: {}", "a secret: {}"]).format(word())]
    out = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(r.randint(1, 4)):
            text += "".join(word() + " " for _ in range(r.randint(1, 4)))
            if r.random() < 0.5:
                kind = r.choice(KINDS)
                value = made[kind]()
                if kind == "secret" and r.random() < 0.3:
                    text += r.choice(["key ", "token ", "password: "])
                spans.append((len(text), len(text) + len(value), kind))
            else:
                value = r.choice(plain)()
            text += value + r.choice([" ", " ", ", ", ". "])
        out.append((text + word(), spans))
    return out


_WORD = re.compile(r"\S+")


@lru_cache(1)
def train(n: int = 700, epochs: int = 8, rate: float = 1.0) -> np.ndarray:
    """Feature weights per type, from ``n`` invented examples."""
    weights, squares = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-3)
    ready = []
    for text, spans in examples(n):
        words = [m.span() for m in _WORD.finditer(text)]
        firsts = [w[0] for w in words]
        truth = []
        for start, end, kind in spans:
            first = firsts.index(start)
            last = max(i for i, w in enumerate(words) if w[0] < end)
            if last - first < LONGEST:
                truth.append((first, last, KINDS.index(kind)))
        ready.append((*_candidates(text, words), truth))
    for _ in range(epochs):
        for features, valid, truth in ready:
            step = _gradient(_scores(features, valid, weights), features, truth) - 1e-4 * weights
            squares += step ** 2
            weights += rate * step / np.sqrt(squares)
    return weights


_HINT = re.compile(r"[0-9@]")
# Names of secrets and spelled-out dots, in any case; the first letter alone rules out most places.
_NAME = re.compile(r"[PpTtSsKkDd](?i:(?<=p)(?:ass(?:word|wd)?|wd)|(?<=t)oken|(?<=s)ecret|(?<=k)ey"
                   r"|(?<=[ (\[]d)ot(?=[ )\]]))(?![A-Za-z])")
AROUND = 40


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of words around digits, "@", spelled-out dots and names of secrets."""
    hints = [m.start() for m in _HINT.finditer(text)]
    named = [m.start() for m in _NAME.finditer(text)]
    start = end = None
    for hint in sorted(hints + named) if named else hints:
        if end is not None and hint - AROUND <= end:
            end = hint + AROUND
            continue
        if end is not None:
            yield start, end
        start, end = max(0, hint - AROUND), hint + AROUND
    if end is not None:
        yield start, min(end, len(text))


def find(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and those together with the field's."""
    base = pattern_spans(text)
    found = []
    for start, end in regions(text):
        while start > 0 and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        words = [m.span() for m in _WORD.finditer(text, start, end)]
        for first, last, kind in divide(text, words, weights):
            a, b = words[first][0], words[last][1]
            a += len(text[a:b]) - len(text[a:b].lstrip(_OUTER))
            b -= len(text[a:b]) - len(text[a:b].rstrip(_OUTER))
            if a < b:
                found.append((a, b, KINDS[kind]))
    taken, at, out = sorted(base), 0, []
    furthest = 0
    for span in sorted(set(found)):
        while at < len(taken) and taken[at][0] < span[1]:
            furthest = max(furthest, taken[at][1])
            at += 1
        if furthest <= span[0]:
            out.append(span)
            furthest = span[1]
    return base, sorted(base + out, key=_order)


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def annotate(docs: DataFrame) -> DataFrame:
    """doc_id, base_spans and spans of every document, and the counts of pattern spans by kind."""
    weights = train()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base, spans = find(text or "", weights)
                kinds = [s[2] for s in base]
                rows.append((*(kinds.count(k) for k in KINDS[:4]), written(base), written(spans)))
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in their texts replaced; all columns stay. A null text stays null."""
    weights = train()
    names = docs.columns

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [t and redacted(t, find(t, weights)[1]) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names)

    return docs.mapInArrow(cleaned, docs.schema)
