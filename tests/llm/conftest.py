"""Shared tokenizer and corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from vouchermart.llm.codec import Codec


@pytest.fixture(scope="session")
def codec(spark):
    return Codec(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """Return a (doc_id, text) tuple for each sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
