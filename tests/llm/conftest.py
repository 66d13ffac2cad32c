"""Fixtures for tokenizer files and test documents, including edge cases with conflicting column names."""

import os
from pathlib import Path

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, frame, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(frame(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
