"""Scan an inverted list of vectors one block of dimensions at a time, pruning candidates early.

After a random rotation, the fraction of a squared distance contributed by the first ``d`` of ``D``
dimensions follows Beta(d/2, (D - d)/2). This allows a hypothesis test after each block, with the
null hypothesis that the candidate is no further from the query than its current k-th neighbour. If
the partial distance rejects that at the chosen significance level, the remaining dimensions are
skipped. Candidates that pass every test are scored by exact cosine similarity on the original
vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoopmill.llm.arrays import build_binary_array, distinct, concat_ranges, run_offsets
from hoopmill.llm.vector_lists import BLOCK_DIMENSIONS, VectorBatch

CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, list long"

_QUERY_BATCH_SIZE = 256
_FIRST_STRIP, _WIDEST_STRIP = 32, 1024
_MAX_BATCH_VALUES = 1 << 21
# Dense matrix multiplication is much cheaper per pair, so use it while most pairs remain.
_COMPACTION_THRESHOLD = 0.5
# Upper bound on the float32 rounding error in the squared distance of two unit vectors.
_ROUNDING_TOLERANCE = 2e-5
_QUANTILE_CELLS = 1 << 14


@dataclass(frozen=True)
class Segment:
    """The part of an inverted list stored in one shard, sorted by ``ids``.

    ``columns`` holds the rotated vectors in dimension blocks, while ``values`` and ``norms`` hold
    the original vectors and their norms. ``copies`` counts each vector's preceding duplicates.
    """

    ids: np.ndarray
    copies: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: VectorBatch) -> "Segment":
        """Build a segment from vectors sorted by id."""
        values = vectors.values
        if (values.astype(np.float32) == values).all():
            values = values.astype(np.float32)
        return cls(
            ids,
            _count_prior_duplicates(values),
            vectors.column_blocks(),
            values,
            vectors.norms,
        )

    @classmethod
    def unpack(cls, packed: pa.ListScalar) -> "Segment":
        """Deserialize a segment from an Arrow scalar holding the output of :meth:`pack`."""
        ids, copies, columns, values, norms = (part.as_buffer() for part in packed)
        ids = np.frombuffer(ids, np.int64)
        dtype = np.float32 if len(values) == len(columns) else np.float64
        return cls(
            ids,
            np.frombuffer(copies, np.int32),
            np.frombuffer(columns, np.float32).reshape(-1, len(ids), BLOCK_DIMENSIONS),
            np.frombuffer(values, dtype).reshape(len(ids), -1),
            np.frombuffer(norms),
        )

    def pack(self) -> list[bytes]:
        """Serialize each array to bytes, so the segment can be stored as a single row."""
        return [array.tobytes() for array in vars(self).values()]

    def only(self, mask: np.ndarray) -> "Segment":
        """Filter by ``mask``, which must select at least one vector, and recount duplicates."""
        values = self.values[mask]
        columns = self.columns[:, mask]
        return Segment(
            self.ids[mask],
            _count_prior_duplicates(values),
            columns,
            values,
            self.norms[mask],
        )


class Scan:
    """Tracks the top ``k`` neighbours of each query across the segments scanned so far.

    Attributes:
        floors: The minimum cosine similarity a candidate must reach, per query.
        dimensions_read: The number of dimensions read so far, over all query-candidate pairs.
    """

    def __init__(
        self, ids: np.ndarray, queries: VectorBatch, k: int, significance: float
    ) -> None:
        self.floors = np.full(len(ids), -np.inf)
        self.dimensions_read = 0
        self._ids = ids
        self._queries = queries
        self._k = k
        self._columns = queries.column_blocks()
        self._squares = (queries.rotated**2).sum(axis=1)
        self._shares = compute_critical_ratios(len(self._columns), significance)[
            :, None
        ]
        self._scores = np.full((len(ids), k), -np.inf)
        self._found = np.zeros((len(ids), k, 2), np.int64)

    def visit(self, list_id: int, segment: Segment, query_indices: np.ndarray) -> None:
        """Scan a segment of list ``list_id`` for the queries at ``query_indices``."""
        # Ties go to the smaller id, so only the first k + 1 duplicates matter (one may be the query).
        eligible = np.flatnonzero(segment.copies <= self._k)
        start = 0
        while start < len(eligible):
            # Score thresholds rise fastest early on, so start with small candidate batches.
            candidate_batch = eligible[
                start : start + min(max(start // 2, _FIRST_STRIP), _WIDEST_STRIP)
            ]
            candidate_blocks = segment.columns.take(candidate_batch, axis=1)
            for query_start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                query_batch = query_indices[
                    query_start : query_start + _QUERY_BATCH_SIZE
                ]
                query_idx, candidate_idx = self._survivors(
                    query_batch, candidate_blocks
                )
                self._admit(
                    list_id,
                    segment,
                    query_batch[query_idx],
                    candidate_batch[candidate_idx],
                )
            start += len(candidate_batch)

    def found(self) -> pa.Table:
        """Return the neighbours found so far as a table matching :data:`CANDIDATES_SCHEMA`."""
        is_filled = np.isfinite(self._scores)
        columns = {
            "query_id": self._ids[np.nonzero(is_filled)[0]],
            "vec_id": self._found[is_filled, 0],
            "score": self._scores[is_filled],
            "list": self._found[is_filled, 1],
        }
        return pa.table(columns)

    def _survivors(
        self, query_batch: np.ndarray, candidate_blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that pass every pruning test.

        Uses a dense matrix while most pairs remain, then switches to a sparse list of pairs.
        """
        query_blocks = self._columns.take(query_batch, axis=1)
        sq_radii = self._squares[query_batch] + 1 - 2 * self.floors[query_batch]
        thresholds = (self._shares * sq_radii + _ROUNDING_TOLERANCE).astype(np.float32)

        partial_dist = np.zeros(
            (len(query_batch), candidate_blocks.shape[1]), np.float32
        )
        is_active = np.ones(partial_dist.shape, bool)
        for block, (query_block, candidate_block) in enumerate(
            zip(query_blocks, candidate_blocks)
        ):
            partial_dist += (query_block**2).sum(axis=1)[:, None] + (
                candidate_block**2
            ).sum(axis=1)
            partial_dist -= 2 * query_block @ candidate_block.T
            is_active &= partial_dist <= thresholds[block][:, None]
            self.dimensions_read += BLOCK_DIMENSIONS * is_active.size
            if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
                break

        pairs = np.flatnonzero(is_active)
        (query_idx, candidate_idx), partial_dist = np.divmod(
            pairs, is_active.shape[1]
        ), partial_dist.take(pairs)
        for next_block in range(block + 1, len(query_blocks)):
            diffs = query_blocks[next_block].take(query_idx, axis=0) - candidate_blocks[
                next_block
            ].take(candidate_idx, axis=0)
            partial_dist += np.einsum("pd,pd->p", diffs, diffs)
            self.dimensions_read += diffs.size
            passed = np.flatnonzero(
                partial_dist <= thresholds[next_block].take(query_idx)
            )
            query_idx = query_idx[passed]
            candidate_idx = candidate_idx[passed]
            partial_dist = partial_dist[passed]
        return query_idx, candidate_idx

    def _admit(
        self, list_id: int, segment: Segment, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> None:
        """Compute exact scores for the given pairs and merge them into each query's top k."""
        scores = np.empty(len(query_idx))
        batch_size = _MAX_BATCH_VALUES // segment.values.shape[1] + 1
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            products = (
                self._queries.values[query_idx[batch]] * segment.values[row_idx[batch]]
            )
            scores[batch] = products.sum(axis=1)
        scores /= self._queries.norms[query_idx] * segment.norms[row_idx]
        qualifies = (scores >= self.floors[query_idx]) & (
            segment.ids[row_idx] != self._ids[query_idx]
        )
        if not qualifies.any():
            return

        updated = np.unique(query_idx[qualifies])
        new_neighbours = np.column_stack(
            [segment.ids[row_idx[qualifies]], np.full(qualifies.sum(), list_id)]
        )
        query_idx = np.concatenate([query_idx[qualifies], np.repeat(updated, self._k)])
        scores = np.concatenate([scores[qualifies], self._scores[updated].ravel()])
        neighbours = np.concatenate(
            [new_neighbours, self._found[updated].reshape(-1, 2)]
        )
        order = np.lexsort((neighbours[:, 0], -scores, query_idx))
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(self._k)]
        self._scores[updated], self._found[updated] = scores[top_k], neighbours[top_k]
        self.floors[updated] = np.maximum(self.floors[updated], scores[top_k[:, -1]])


def compute_critical_ratios(num_blocks: int, significance: float) -> np.ndarray:
    """Return the critical ratio of partial to total squared distance after each block.

    Each ratio is exceeded with probability ``significance``.
    """
    ratios = np.ones(num_blocks)
    grid = (np.arange(_QUANTILE_CELLS) + 0.5) / _QUANTILE_CELLS
    for num_read in range(1, num_blocks):
        alpha = num_read * BLOCK_DIMENSIONS / 2
        beta = (num_blocks - num_read) * BLOCK_DIMENSIONS / 2
        log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
        tails = np.exp(log_density - log_density.max())[::-1].cumsum()
        ratios[num_read - 1] -= (
            np.searchsorted(tails, significance * tails[-1]) / _QUANTILE_CELLS
        )
    return ratios


def _count_prior_duplicates(values: np.ndarray) -> np.ndarray:
    num_rows, num_dims = values.shape
    _, group_ids = distinct(
        build_binary_array(values.ravel(), num_dims * np.arange(num_rows + 1))
    )
    duplicate_counts = np.empty(num_rows, np.int32)
    duplicate_counts[np.argsort(group_ids, kind="stable")] = concat_ranges(
        0, np.bincount(group_ids)
    )
    return duplicate_counts
