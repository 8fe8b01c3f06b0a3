"""Tests for word-level passage deduplication against brute-force window counts."""

import random

import pytest

from hoopmill.llm.substring_dedup import remove_repeated_passages
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    HEAVILY_DUPLICATED_DOCS,
    sort_rows,
    random_text,
)


def expected(rows, window):
    return sort_rows(plain.expected_span_removals(rows, window, plain.words, " ".join))


def test_removes_passages_of_at_least_window_length_at_any_alignment(documents):
    rows = [*EDGE_CASE_DOCS]
    for shift in range(19):
        for length in (34, 35):
            passage = random_text(f"{shift}+{length}", length)
            for prefix_len in (shift, 2 * shift + 1):
                doc_id = 100 + len(rows)
                rows.append(
                    (doc_id, f"{random_text(doc_id, prefix_len)} {passage} end{doc_id}")
                )
    actual = values(remove_repeated_passages(documents(rows)))
    assert actual == expected(rows, 35)
    assert [row[2] for row in actual if row[0] in range(100, 200)] == [
        0,
        0,
        35,
        35,
    ] * 19


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("window", "vocabulary", "max_hits"), [(1, 900, 9), (6, 4, 20), (9, 2, 0)]
)
def test_removes_dense_repeats_with_hot_blocks(documents, window, vocabulary, max_hits):
    rng = random.Random(window)
    rows = [(n, random_text(n, rng.randrange(40), vocabulary)) for n in range(50)]
    result_df = remove_repeated_passages(
        documents(rows), window, max_hits, shard_bytes=300
    )
    assert values(result_df) == expected(rows, window)


def test_rejects_zero_length_window(documents):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents([]), window=0)


def test_returns_one_result_per_duplicate_row(documents):
    assert values(
        remove_repeated_passages(documents(HEAVILY_DUPLICATED_DOCS))
    ) == expected(HEAVILY_DUPLICATED_DOCS, 35)
