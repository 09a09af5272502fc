"""A small table of odd documents that every operator must take."""

from __future__ import annotations

import pytest

from nextcart.session import ship_package

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n int, place string, stratum string"
LONG = " ".join(f"word{i}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Missing values, empty and very long texts, equal texts, a repeated row; made up for the test."""
    texts = [None, "", "  \n\t ", "one", "the end of the day is the start of the night", LONG, "é ü \U0001f600 <|x|> \\", LONG]
    rows = [(i, t, "en", "a", 0, 1, "p", "s") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "no id", None, None, None, None, None, None), (99, None, None, "b", 0, 1, "p", "s")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    ship_package(spark)
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
