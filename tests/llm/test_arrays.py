"""Tests for the shared array utilities, checked against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmill.llm import arrays, words
from hoopmill.llm.spans import SpanRemoval
from tests.llm import plain

SMALL_NUMBERS = st.lists(st.integers(1, 3), max_size=40)
no_deadline = settings(deadline=None)


@no_deadline
@given(SMALL_NUMBERS, st.integers(1, 12))
def test_rolling_hashes_are_equal_iff_windows_are_equal(numbers, width):
    hashes = arrays.rolling_hashes(np.array(numbers, np.uint8), width).tolist()
    windows = [tuple(numbers[i : i + width]) for i in range(len(numbers))]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@no_deadline
@given(SMALL_NUMBERS, st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(numbers, width):
    actual = arrays.sliding_argmin(np.array(numbers, np.uint64) << 32, width)
    expected = [
        numbers.index(min(numbers[i : i + width]), i) for i in range(len(numbers))
    ]
    assert actual.tolist() == expected


@no_deadline
@given(SMALL_NUMBERS, st.integers(1, 9))
def test_rebatch_by_group_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        table["key"][start:stop].to_pylist()
        for table, offsets in arrays.rebatch_by_group(batches, ["key"])
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


@no_deadline
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0a\x00é", max_size=12), min_size=1))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    actual = arrays.build_list_array(
        *words.split_words(pa.array(["skipped", *texts])[1:])
    )
    assert actual.to_pylist() == [list(plain.words(text)) for text in texts]


def test_word_hash_uses_every_byte_and_is_position_independent():
    distinct = [
        char * size + end
        for char in "a\0"
        for size in range(1, 40)
        for end in ("", "b")
    ]
    distinct += ["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    hashes, reversed_hashes = (
        words.hash_words(pa.array(distinct[::step])) for step in (1, -1)
    )
    assert len(set(hashes.tolist())) == len(distinct)
    assert hashes.tolist() == reversed_hashes[::-1].tolist()


def test_spans_merge_within_a_row_but_not_across_rows():
    rows, starts, stops = np.array(
        [(0, 2, 4), (0, 1, 2), (2, 0, 3), (2, 1, 2), (2, 4, 5)]
    ).T
    removal = SpanRemoval(np.array([0, 4, 4, 9]), rows, starts, stops)
    spans = [
        [tuple(span.values()) for span in row] for row in removal.spans().to_pylist()
    ]
    assert spans == [[(1, 4)], [], [(0, 3), (4, 5)]]
    keep_mask, offsets = removal.kept()
    assert (np.flatnonzero(keep_mask).tolist(), offsets.tolist()) == (
        [0, 7],
        [0, 1, 1, 2],
    )
