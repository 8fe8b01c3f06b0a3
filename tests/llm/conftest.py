"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the vocabulary directory."""

import base64
from functools import partial
from pathlib import Path

import pytest
import tiktoken

from hoopmill.llm import queries
from hoopmill.llm.pretokens import SPLIT_PATTERN
from tests.llm import corpora


@pytest.fixture
def documents(spark):
    return partial(corpora.documents, spark)


@pytest.fixture
def small_batches(configure):
    """Reduce the Arrow batch size so that groups span batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


@pytest.fixture(scope="session")
def library_encoding():
    lines = (
        Path(queries.resolve_tokenizer_path(queries.ENCODING_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
