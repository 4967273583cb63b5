import os
from pathlib import Path

import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return ``(doc_id, text)`` for each sample document."""
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
