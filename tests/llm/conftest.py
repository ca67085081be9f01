from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def docs(spark, small):
    return spark.read.parquet(os.path.join(small, "documents.parquet"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, repeats, an empty and a long text, and columns named like results."""
    long = " ".join("w{}".format(i % 977) for i in range(60_000))
    passage = " ".join("p{}".format(i) for i in range(60))
    rows = [
        (1, passage, "x"), (1, passage, "x"), (2, passage + " end", None), (3, "", "y"), (4, None, "y"), (None, passage, "z"),
        (None, "only once", "z"), (5, long, "l"), (6, "Only  ONCE", "l"), (7, "\n \n", "l"), (8, "a " * 80, "l"), (9, "é\tü 中文 x", "l"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, keys string").selectExpr("*", "1 AS ids", "2 AS node", "3 AS n_words", "4 AS items", "5 AS name")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
