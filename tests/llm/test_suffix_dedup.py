"""Tests for suffix arrays and byte-level deduplication against naive sorting and window counts."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unhex

from hoopmill.llm import suffix_array, suffix_dedup
from hoopmill.llm.arrays import lengths_to_offsets
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    HEAVILY_DUPLICATED_DOCS,
    sort_rows,
    random_text,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xfe", b"a" * 9, b"\0" * 17]), max_size=25
)


def expected(rows, window):
    return sort_rows(plain.expected_span_removals(rows, window, str.encode, bytes))


@settings(deadline=None)
@given(REPETITIVE_CHUNKS.map(b"".join) | st.binary())
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array.build_suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp = suffix_array.compute_lcp(data, order)
    assert predecessors[order[1:]].tolist() == order[:-1].tolist()
    prefixes = [
        commonprefix([text[pos:], text[prev:]]) for pos, prev in enumerate(predecessors)
    ]
    assert lcp.tolist() == list(map(len, prefixes))


@settings(deadline=None)
@given(
    st.lists(
        st.text("\0ab", min_size=4, max_size=20).map(str.encode), min_size=1, max_size=9
    ),
    st.integers(0, 3),
    st.integers(1, 60),
)
def test_merged_shards_match_single_suffix_array(segments, num_local_segments, limit):
    text = b"".join(segment + b"\xff" for segment in segments)
    offsets = lengths_to_offsets([len(segment) + 1 for segment in segments])
    data = np.frombuffer(text, np.uint8)
    actual = suffix_dedup.find_repeated_windows(
        data, offsets, num_local_segments, 4, limit
    )
    windows = [text[start : start + 4] for start in range(len(text))]
    assert actual.tolist() == [
        b"\xff" not in w and windows.count(w) > 1 for w in windows
    ]


def test_removes_byte_strings_of_at_least_window_length(documents):
    rows = [*EDGE_CASE_DOCS]
    for length in (199, 200, 201):
        passage = random_text(length, 99)[:length]
        rows += [(length, f"({passage})"), (1000 + length, f"<{passage}>")]
    actual = values(suffix_dedup.remove_repeated_bytes(documents(rows)))
    assert actual == expected(rows, 200)
    assert [row[2] for row in actual if row[0] in (199, 200, 201)] == [0, 200, 201]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(("window", "max_visitors"), [(1, 2), (24, 3), (24, 1000)])
def test_deduplicates_across_shards_with_and_without_hot_anchors(
    documents, window, max_visitors
):
    rng = random.Random(window)
    lines = [
        random_text(n, rng.randrange(1, 12)) + rng.choice(" é中") for n in range(12)
    ]
    rows = [
        (n, "".join(rng.choices(lines, k=n % 7)) + chr(64 + 4 * n)) for n in range(40)
    ]
    result_df = suffix_dedup.remove_repeated_bytes(
        documents(rows), window, max_visitors, 320
    )
    assert values(result_df) == expected(rows, window)


def test_invalid_utf8_is_read_as_replacement_characters(documents):
    malformed_df = documents([(1, "61FF62")]).withColumn(
        "text", unhex("text").cast("string")
    )
    assert values(suffix_dedup.remove_repeated_bytes(malformed_df), "kept") == [
        "a�b".encode()
    ]


def test_returns_one_result_per_duplicate_row(documents):
    assert values(
        suffix_dedup.remove_repeated_bytes(documents(HEAVILY_DUPLICATED_DOCS))
    ) == expected(HEAVILY_DUPLICATED_DOCS, 200)
