"""Vectorized application of BPE merges to batches of pre-tokens."""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hoopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    unpack_binary_array,
    lengths_to_offsets,
    row_sums,
)

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.int64).min


class MergeTable:
    """A vocabulary's merge rules, stored in an open-addressing hash table keyed by token pair.

    ``byte_ids`` maps each byte to its token id, ``pair_ranks`` maps each mergeable token pair to
    its rank, and ``merged_ids`` maps each rank to the id of the resulting token.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        pair_ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._products = np.array(merged_ids, np.int32)
        self._bits = (3 * len(pair_ranks) + 1).bit_length()
        self._pairs = np.full(1 << self._bits, _EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)

        pairs = np.array([left << 32 | right for left, right in pair_ranks], np.int64)
        ranks = np.array(list(pair_ranks.values()), np.int32)
        slots = self._first_slots(pairs)
        while len(pairs):
            is_empty = self._pairs[slots] == _EMPTY_SLOT
            self._pairs[slots[is_empty]] = pairs[is_empty]
            inserted = self._pairs[slots] == pairs
            self._ranks[slots[inserted]] = ranks[inserted]
            pairs, ranks = pairs[~inserted], ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._pairs)

    def apply(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the flattened token ids and each pre-token's offsets.

        Pre-tokens are bucketed by length into padded matrices. The cost is quadratic in the matrix
        width, so the rare pre-token that exceeds the widest bucket uses an equivalent heap-based
        merge instead.
        """
        data, offsets = unpack_binary_array(pretokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = self._byte_ids[data]
        for prev_width, width in pairwise((1, *BUCKET_WIDTHS)):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            mask = np.arange(width) < lengths[bucket, None]
            indices = (starts[bucket, None] + np.arange(width))[mask]
            matrix = np.full(mask.shape, _PAD, np.int32)
            matrix[mask] = tokens[indices]
            tokens[indices] = self._merge_rows(matrix)[mask]
        if len(oversized := np.flatnonzero(lengths > BUCKET_WIDTHS[-1])):
            occupied = self._pairs != _EMPTY_SLOT
            ranks = dict(
                zip(self._pairs[occupied].tolist(), self._ranks[occupied].tolist())
            )
            for index in oversized:
                span = slice(offsets[index], offsets[index + 1])
                tokens[span] = self._merge_long(tokens[span].tolist(), ranks)
        is_token = tokens != _PAD
        return tokens[is_token], lengths_to_offsets(row_sums(is_token, offsets))

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Repeatedly merge each row's leftmost lowest-rank pair until no row has a merge left."""
        merged = np.full_like(matrix, _PAD)
        rows = np.arange(len(matrix))
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PAD)
        ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            active = min_rank != _NO_MERGE
            merged[rows[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
            rows, tokens, ranks, pos, min_rank = (
                x[active] for x in (rows, tokens, ranks, pos, min_rank)
            )

            in_prefix = np.arange(tokens.shape[1] - 1) <= pos[:, None]
            tokens = np.where(in_prefix, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row = np.arange(len(rows))
            merged_id = self._products[min_rank]
            tokens[row, pos] = merged_id
            ranks[row, pos - 1] = self._rank(tokens[row, pos - 1], merged_id)
            ranks[row, pos] = self._rank(merged_id, tokens[row, pos + 1])
        return merged

    def _merge_long(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one pre-token using a heap and a linked list; removed tokens become padding."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(left: int) -> int | None:
            if left < 0 or next_pos[left] == size:
                return None
            return ranks.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = [
            rank * size + pos
            for pos in range(size)
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if rank != rank_at(pos):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._products[rank]), _PAD
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := rank_at(left)) is not None:
                    heapq.heappush(heap, rank * size + left)
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(pairs)
        found = self._pairs.take(slots)
        probing = np.flatnonzero((found != pairs) & (found != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._pairs)
            found = self._pairs[slots[probing]]
            probing = probing[(found != pairs[probing]) & (found != _EMPTY_SLOT)]
        return self._ranks.take(slots).reshape(left.shape)

    def _first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )
