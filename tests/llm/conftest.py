"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the tokenizer vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizers.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins to force shuffles and hot-key salting, as on a large table."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
