"""Shared dataset fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(sample_tables) -> str:
    """Return the path to a corpus of 1,000 documents, plus pages, embeddings and conversations."""
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def corpus_documents(corpus) -> list[dict]:
    """Return the rows of the corpus's ``documents`` table."""
    return pq.read_table(os.path.join(corpus, "documents.parquet")).to_pylist()
