import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return with_conflicting_columns(spark, [])


@pytest.fixture(scope="session")
def small_corpus(test_data):
    """Path to a corpus of 200 documents."""
    return test_data / "sf0.001"


@pytest.fixture(scope="session")
def medium_corpus(test_data):
    """Path to a corpus of 1,000 documents."""
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
