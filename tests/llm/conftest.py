"""Small documents with everything that real tables get wrong; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, quality int, evidence string, ids int, "
             "component_id string, fingerprint int, leader int, accepted string")


def sentence(words: int, seed: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    common = sentence(120, 1)
    return [(1, common), (2, common), (2, common), (3, common + " once more"), (4, None), (5, ""), (6, " \n\t "), (7, "!!! ???"),
            (8, "É" * 40_000), (9, sentence(9_000, 2)), (10, "the the the " * 900), (None, common), (None, None), (11, "Ünïcödé 中文 🙂 x"),
            (12, sentence(30, 3) + " <|endoftext|> " + sentence(700, 4)), (13, "a  b  c　d \r\n e" * 400), (14, sentence(1, 5))]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table whose other columns clash with names that the operators use."""
    rows = [(i, t, ["en", "de", None][n % 3], ["a", None][n % 2], None, n, "x", n, "x", n, n, "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
