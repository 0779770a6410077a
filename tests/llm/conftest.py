"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from haulometer.llm import keys
from haulometer.llm.tokenizer import DEFAULT_VOCABULARY
from haulometer.operators import ranges


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a full text's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def short_ranges(monkeypatch):
    """Split even small inputs into many ranges to simulate a large table."""
    monkeypatch.setattr(ranges, "ROWS_PER_CANDIDATE", 2)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join shuffles, as it would on very large tables."""
    monkeypatch.setattr(keys, "BROADCAST_FILE_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
