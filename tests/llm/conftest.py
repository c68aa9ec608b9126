"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from millrace.llm.lattice import Vocabulary
from millrace.llm.plans import PIECE_VOCABULARY
from millrace.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.texts import DOCUMENT_SCHEMA


@pytest.fixture
def numbered(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a document DataFrame from texts, with sequential ids from 0."""
    return lambda *texts: frame(DOCUMENT_SCHEMA, *enumerate(texts))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")
