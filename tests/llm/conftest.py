"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from featurewatch.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec


@pytest.fixture(scope="session")
def docs(table):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: table("doc_id long, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the shared test corpus as a mapping from document ID to text."""
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer():
    """Return the reference tokenizer whose token IDs the codec must match."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
