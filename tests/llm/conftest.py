"""Shared fixtures for sample corpora and tokenizers."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from shelflake.llm.byte_pairs import BytePairTokenizer
from shelflake.llm.vocabularies import BYTE_BPE_FILE, read_vocabulary


@pytest.fixture(scope="session")
def small_corpus(test_data: str) -> str:
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(test_data: str) -> str:
    """Return the path to a corpus with enough labels to train the classifiers."""
    return os.path.join(test_data, "sf0.1")


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer(read_vocabulary(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_ids(tokenizer: BytePairTokenizer):
    """Return a reference encoder that uses the `tokenizers` library and appends the end-of-document token ID."""
    reference_tokenizer = Tokenizer.from_buffer(tokenizer.definition)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]
