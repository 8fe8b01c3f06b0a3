"""Suffix array construction, longest common prefixes (LCP) and search for one shard of bytes."""

import numpy as np

from hoopmill.llm.arrays import byte_windows

# Two ranks and a position must fit in one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
MAX_BYTES = _POSITION_MASK - _INITIAL_DEPTH


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by their leading five bytes. Each round sorts the groups that still
    have ties by the rank of the suffix ``depth`` bytes ahead, which doubles the depth. A rank is
    the index at which its group starts, so fully sorted groups are never revisited.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    indices = np.arange(size)
    # Shorter suffixes sort first, so positions past the end get the lowest ranks.
    ranks = np.empty(size + _INITIAL_DEPTH, np.int32)
    ranks[size:] = np.arange(_INITIAL_DEPTH)[::-1]
    keys = (byte_windows(data, ">u8")[:-1] >> 8 * (8 - _INITIAL_DEPTH)).view(np.int64)
    suffixes, depth = indices, _INITIAL_DEPTH
    while len(keys):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & _POSITION_MASK
        keys >>= _POSITION_BITS
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        group_starts = np.maximum.accumulate(indices * is_boundary[:-1])
        suffix_array[indices] = suffixes
        ranks[suffixes] = group_starts.astype(np.int32) + _INITIAL_DEPTH

        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes.take(tied)
        indices = indices.take(tied)
        keys = group_starts.take(tied) << _POSITION_BITS | ranks[depth:].take(suffixes)
        depth *= 2
    return suffix_array


def compute_lcp(
    data: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, in text order.

    This is a vectorized form of Kasai's algorithm: in text order, the LCP drops by at most one per
    position. It drops by exactly one wherever the same byte precedes both suffixes, so only the
    remaining (irreducible) positions are compared, and a running maximum propagates their lengths.
    """
    positions = np.arange(len(data))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.concatenate([[len(data)], suffix_array])[:-1]
    prev_bytes = np.concatenate([np.array([-1], np.int16), data])
    irreducible = np.flatnonzero(prev_bytes[:-1] != prev_bytes.take(predecessors))
    match_ends = np.zeros_like(suffix_array)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors.take(irreducible)
    )
    return predecessors, np.maximum(np.maximum.accumulate(match_ends) - positions, 0)


def find_strings(
    windows: np.ndarray, suffix_array: np.ndarray, needles: np.ndarray
) -> np.ndarray:
    """Binary search for each needle and return a position where it occurs, or -1 if absent.

    ``windows`` is a sliding-window view of the shard, with a needle-length string at each position.
    """
    # Search in chunks: with more needles than positions, NumPy would first copy the whole view.
    chunks = np.split(
        needles, range(len(suffix_array), len(needles), len(suffix_array))
    )
    indices = np.concatenate(
        [np.searchsorted(windows, chunk, sorter=suffix_array) for chunk in chunks]
    )
    positions = suffix_array.take(indices, mode="clip")
    return np.where(windows[positions] == needles, positions, -1)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, doubling the stride for pairs that still match."""
    lanes = byte_windows(data, "<u8").copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(lanes.take(left) ^ lanes.take(right)).astype(
        np.int64
    )
    active, stride = np.flatnonzero(lengths == 8), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(stride)
        chunks = [
            lanes.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        ]
        matched_bytes = _count_trailing_zero_bytes(chunks[0] ^ chunks[1])
        matched_bytes[:, 1:] *= np.logical_and.accumulate(
            matched_bytes[:, :-1] == 8, axis=1
        )
        increments = matched_bytes.sum(axis=1, dtype=np.int64)
        lengths[active] += increments
        active, stride = (
            active[
                (increments == 8 * stride) & (lengths[active] < max_lengths[active])
            ],
            2 * stride,
        )
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the low-order zero bytes of each 64-bit integer."""
    return np.bitwise_count(~values & (values - 1)) >> 3
