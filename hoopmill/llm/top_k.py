"""Exact top-k maximum inner product search using columnar branch and bound.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one task. A task
stores its candidates in columnar layout and accumulates scores one block of dimensions at a time.
The remaining dimensions contribute at most the product of the two vectors' remaining norms, so a
candidate is pruned as soon as this upper bound rules it out of a query's top k.

The rare vectors whose scores might overflow int64 are scored separately with arbitrary precision.
"""

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    transform,
)

from hoopmill.llm.arrays import (
    unpack_list_array,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)

_BLOCK_DIMENSIONS = 8
_QUERY_BATCH_SIZE = 128
_FIRST_STRIP, _WIDEST_STRIP = 64, 2048
_COMPACTION_THRESHOLD = 1 / 4
_MAX_INT64_SAFE_NORM = 2.0**30
# Any sum of products of two doubles fits in this many bytes.
_BIGINT_SCORE_BYTES = 264
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "wide": pa.binary(),
    }
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of the integers ``floor(scale * x)``, stored as doubles.

    Drops rows with a null id or vector, or with a component that is null or non-finite after
    scaling. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & forall(scaled, lambda x: F.abs(x) < math.inf)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("int")).alias(
            "vector"
        ),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 1 << 21
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs come from :func:`quantize`; a block holds about ``block_values`` components. Ties go
    to the smaller ``vec_id``. Candidates with the query's own id are excluded, and if fewer than
    ``k`` remain, all are returned. Shorter vectors are zero-padded. Duplicate candidate rows count
    separately; queries are deduplicated by id, keeping the maximum vector. A score that overflows
    int64 is null, but its rank is exact. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_count, query_dim = _matrix_shape(queries)
    candidate_count, candidate_dim = _matrix_shape(candidates)
    block_rows = max(
        1, block_values // max(query_dim, candidate_dim, _BLOCK_DIMENSIONS, k)
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks = query_count // block_rows + 1
    candidate_blocks = max(
        candidate_count // block_rows + 1, parallelism // query_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        return df.select(
            "vec_id",
            "vector",
            pmod(F.hash("vec_id", "vector"), lit(num_blocks)).alias(block_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        ).groupBy("query_block", "candidate_block")

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return search_tile(tile_queries, tile_candidates, k)

    unique_queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    # Duplicate rows hash to the same block, and no query can return more than k of them.
    copy_counts = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("n")
    )
    capped_candidates = copy_counts.select(
        "vec_id", "vector", explode(expr("sequence(1L, n)"))
    )
    matches = (
        group_by_tile(
            unique_queries,
            "query_block",
            query_blocks,
            "candidate_block",
            candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                capped_candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long, wide binary")
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("wide"), "vec_id"
    )
    return (
        matches.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .selectExpr(
            "query_id", "rank", "vec_id", "if(length(wide) > 1, NULL, score) AS score"
        )
    )


def search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, metrics: Counter | None = None
) -> pa.Table:
    """Return a superset of each query's top ``k`` for one query block and one candidate block.

    When a ``score`` is clamped to the int64 range, ``wide`` holds a binary key that sorts in true
    score order. ``metrics`` counts the ``multiplications`` performed by branch and bound.
    """
    (queries, bigint_queries), (int64_candidates, bigint_candidates) = map(
        _split_by_overflow_risk, (queries, candidates)
    )
    int64_matches = _search_int64(
        queries, int64_candidates, k, Counter() if metrics is None else metrics
    )
    bigint_matches = _search_bigint(bigint_queries, candidates, k), _search_bigint(
        queries, bigint_candidates, k
    )
    return pa.concat_tables([int64_matches, *bigint_matches], promote_options="default")


def _split_by_overflow_risk(vectors: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split into vectors whose pairwise scores are guaranteed to fit in int64, and the rest."""
    values, offsets = unpack_list_array(vectors["vector"])
    squares = (
        np.abs(values.to_numpy().astype(np.float64)).clip(max=_MAX_INT64_SAFE_NORM) ** 2
    )
    fits_int64 = row_sums(squares, offsets, np.float64) < _MAX_INT64_SAFE_NORM**2
    return vectors.filter(fits_int64), vectors.filter(~fits_int64)


def _search_bigint(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    def to_int_vectors(table: pa.Table) -> list[tuple[int, list[int]]]:
        return [
            (row["vec_id"], list(map(int, row["vector"]))) for row in table.to_pylist()
        ]

    rows = []
    if len(queries) and (candidate_vectors := to_int_vectors(candidates)):
        for query_id, query in to_int_vectors(queries):
            neg_scores = (
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in candidate_vectors
                if vec_id != query_id
            )
            for neg_score, vec_id in heapq.nsmallest(k, neg_scores):
                rows.append(
                    {
                        "query_id": query_id,
                        "vec_id": vec_id,
                        **_encode_bigint_score(-neg_score),
                    }
                )
    return pa.Table.from_pylist(rows, _RESULT_SCHEMA)


def _encode_bigint_score(score: int) -> dict:
    """Clamp a score to int64, adding a ``wide`` sort key if it is at or beyond a limit.

    A score exactly at a limit gets a one-byte key that sorts between the keys of negative and
    positive overflows.
    """
    if -(2**63) < score < 2**63 - 1:
        return {"score": score}
    clamped = 2**63 - 1 if score > 0 else -(2**63)
    biased = (score + 256**_BIGINT_SCORE_BYTES // 2).to_bytes(_BIGINT_SCORE_BYTES)
    return {"score": clamped, "wide": b"\x80" if score == clamped else biased}


def _search_int64(
    queries: pa.Table, candidates: pa.Table, k: int, metrics: Counter
) -> pa.Table:
    # In id order, later candidates lose ties, so they must strictly exceed a query's threshold.
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left, right = _to_columnar_blocks(queries["vector"], candidates["vector"])
    left_norms = _remaining_norms(left)
    right_norms = _remaining_norms(right)

    results = [np.zeros((3, 0), np.int64)]
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = np.s_[..., batch_start : batch_start + _QUERY_BATCH_SIZE]
        batch_ids = query_ids[batch]
        best = results[0]
        start = 0
        thresholds = np.full(len(batch_ids), -(2**62)).astype(left.dtype)
        while start < len(candidates):
            stop = start + min(max(start, _FIRST_STRIP), _WIDEST_STRIP)
            strip = np.s_[..., start:stop]
            query_idx, candidate_idx, scores = _find_pairs_above_thresholds(
                left[batch],
                left_norms[batch],
                right[strip],
                right_norms[strip],
                thresholds,
                metrics,
            )
            matches = np.stack(
                [
                    query_idx,
                    candidate_ids[start + candidate_idx],
                    scores.astype(np.int64),
                ]
            )
            best = np.hstack([best, matches[:, matches[1] != batch_ids[query_idx]]])
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            rank = concat_ranges(1, np.diff(run_offsets(best[0])))
            thresholds[best[0, rank == k]] = best[2, rank == k]
            best, start = best[:, rank <= k], stop
        results.append(np.vstack([batch_ids[best[0]], best[1:]]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _find_pairs_above_thresholds(
    left: np.ndarray,
    left_norms: np.ndarray,
    right: np.ndarray,
    right_norms: np.ndarray,
    thresholds: np.ndarray,
    metrics: Counter,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair above its query's threshold.

    Pairs are scored as a dense matrix until most are pruned, then compacted into a sparse list.
    """
    partial_scores = np.zeros((left.shape[-1], right.shape[-1]), left.dtype)
    for block in range(len(left)):
        partial_scores += left[block].T @ right[block]
        metrics["multiplications"] += _BLOCK_DIMENSIONS * partial_scores.size
        # Few pairs can be pruned while the smallest remaining bound is over twice every threshold.
        half_min_bound = left_norms[block].min() * right_norms[block].min() // 2
        if block + 1 < len(left) and half_min_bound > thresholds.max():
            continue
        active_mask = (
            partial_scores + np.outer(left_norms[block], right_norms[block])
            > thresholds[:, None]
        )
        if np.count_nonzero(active_mask) < _COMPACTION_THRESHOLD * active_mask.size:
            break
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(active_mask), active_mask.shape[1]
    )
    scores = partial_scores[query_idx, candidate_idx]
    for next_block in range(block + 1, len(left)):
        scores += np.einsum(
            "dp,dp->p",
            left[next_block].take(query_idx, 1),
            right[next_block].take(candidate_idx, 1),
        )
        metrics["multiplications"] += _BLOCK_DIMENSIONS * len(scores)
        keep = (
            scores
            + left_norms[next_block, query_idx] * right_norms[next_block, candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        scores = scores[keep]
    return query_idx, candidate_idx, scores


def _to_columnar_blocks(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each column to a (block, dimension, vector) array of the fastest dtype for exact sums.

    The dimensions that contribute most to the scores come first, so the bounds tighten early.
    """
    unpacked = [unpack_list_array(vectors) for vectors in columns]
    max_dim = max(np.diff(offsets).max(initial=1) for _, offsets in unpacked)
    num_blocks = -(-max_dim // _BLOCK_DIMENSIONS)
    matrices = []
    for values, offsets in unpacked:
        matrix = np.zeros((num_blocks * _BLOCK_DIMENSIONS, len(offsets) - 1))
        matrix[concat_ranges(0, np.diff(offsets)), offsets_to_row_indices(offsets)] = (
            values.to_numpy()
        )
        matrices.append(matrix)
    max_sq_norm = max(np.einsum("dv,dv->v", m, m).max(initial=0) for m in matrices)
    dtype = (
        np.float32
        if max_sq_norm < 2**22
        else np.float64 if max_sq_norm < 2**51 else np.int64
    )
    order = np.argsort(
        -np.prod([np.einsum("dv,dv->d", m, m) for m in matrices], axis=0)
    )
    return [
        m[order.reshape(num_blocks, _BLOCK_DIMENSIONS)].astype(dtype) for m in matrices
    ]


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Return an integer upper bound on each vector's norm over the dimensions after each block."""
    squares = np.einsum("bdv,bdv->bv", vectors, vectors)
    remaining = (squares.sum(axis=0) - squares.cumsum(axis=0)).astype(np.float64)
    return np.ceil(np.sqrt(remaining) * (1 + 1e-12)).astype(vectors.dtype)


def _matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    num_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return num_rows, max_dim or 0
