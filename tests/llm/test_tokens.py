"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kpiloom.llm import lexicon, packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(vocabulary, rows):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows]


def test_round_trip(docs, rows, vocabulary, expected):
    got = lexicon.encode(docs, vocabulary, lexicon.build(docs, vocabulary, max_words=50)).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids, r.decoded) for r in got) == sorted(
        (i or -1, len(ids), ",".join(map(str, ids)), t or "") for (i, ids), (_, t) in zip(expected, rows))


def test_only_words_that_fit_are_collected(spark):
    text = "often " * 9 + "common " * 5 + "some " * 3 + "other " * 3 + "once"
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    found = {n: set(lexicon.frequent_words(docs, n, min_count=2)) for n in (0, 1, 2, 3, 9)}
    assert found == {0: set(), 1: {"often"}, 2: {"often", "common"}, 3: {"often", "common"},
                     9: {"often", "common", "some", "other"}}


def test_lexicon_numbers_words_by_place():
    words = sorted({b"ing", b"sing", b"singing", b"ring", b"r", "ä".encode(), b"ringing"})
    built = lexicon.compile_words(words)
    assert lexicon.find(built, [*words, b"", b"rin", b"rings", b"x"]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    # Words that end alike share states.
    assert len(built["edge"]) < sum(map(len, words)) / 2 + 3


def test_packing_keeps_every_token_once(docs, vocabulary, expected):
    got = packing.pack(docs, vocabulary, capacity=128).collect()
    tokens = defaultdict(list)
    for i, ids in expected:
        tokens[i].append([*ids, 0])
    whole, sequences = defaultdict(int), defaultdict(list)
    for r in got:
        own = next(t for t in tokens[r.doc_id] if len(t) == r.doc_tokens)
        assert zlib.crc32(np.array(own[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        whole[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: sum(map(len, t)) for i, t in tokens.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(whole.values()) > 0.9 * 128 * len(sequences)


def test_pieces_fill_their_class():
    for tokens in range(1, 3000):
        pieces = packing.cut(tokens, 1024)
        assert sum(pieces) == tokens and all(0 < p <= 1024 for p in pieces)


def test_no_documents(nothing, vocabulary):
    assert packing.pack(nothing, vocabulary).count() == 0
    assert lexicon.encode(nothing, vocabulary, lexicon.build(nothing, vocabulary)).count() == 0
