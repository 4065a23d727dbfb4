"""Small tables that the tests make up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A function from texts to documents with odd extra columns."""

    def make(values, ids=None):
        rows = [(i, t, None, "x", 0.5) for i, t in zip(ids or range(len(values)), values, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, score double")

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
