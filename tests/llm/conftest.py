"""Made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeilmnorstu") for _ in range(r.randint(2, 8))) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    shared = prose(1, 80)
    long = prose(2, 3000)
    rows = [(1, shared), (2, shared), (3, prose(3, 40) + " " + shared + " " + prose(4, 40)), (4, None), (5, ""),
            (6, " \t\n"), (7, "Word"), (8, "ä€😀 " * 90), (9, long), (10, long.replace("a", "e", 1)), (11, prose(5, 100)),
            (11, prose(5, 100)), (12, "ab ab ab " * 60), (13, "<|endoftext|> x<|endoftext|>  y"), (None, prose(6, 60))]
    # Near copies of one text, each with another word at the end.
    return rows + [(100 + i, prose(7, 400) + f" w{i}") for i in range(60)]


@pytest.fixture(scope="session")
def rows():
    return texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents, with a column whose name the operators use inside."""
    full = [(i, t, "en", None if i == 7 else f"s{(i or 0) % 3}", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
