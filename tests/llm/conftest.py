"""Small tables of made-up texts, with the odd rows that every operator must take."""

import random

import pytest

WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("n", "l", "st", "r") for c in ("a", "e", "o", "im")]


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, copies, a repeated row, and extra columns with common names."""
    base = prose(1)
    rows = [
        (1, base, "a"), (2, base, "a"), (3, base + " one more", None), (4, None, "b"), (5, "", "b"), (6, " \n\t", None),
        (7, "two words", "b"), (8, "aa" * 3000, "c"), (9, prose(2, 20_000), "c"), (10, prose(3), "a"), (10, prose(3), "a"),
        (11, "é\U0001f600 " * 80, "b"), (None, prose(4), "a"), (12, "same line\n" * 40, "b"),
    ]
    return spark.createDataFrame(
        [(i, t, "en", s, None, 0, 0, "x") for i, t, s in rows],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, component bigint, node string",
    )


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 1), (10, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
