from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) pairs, with columns whose names jobs also use inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, score string, key int")

    return build
