"""Tests for exact top-k search against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hoopmill.llm import top_k
from tests.builders import values


def brute_force_top_k(queries, candidates, k):
    """Return the top-k (query_id, rank, vec_id, score) rows from lists of (id, vector)."""
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("width", "size"), [(1, 2), (40, 1), (64, 60), (20, 10**5), (33, 10**8)]
)
def test_pruning_is_exact_across_ties_and_magnitudes(width, size):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-size, size + 1, (1500, width))
    vectors[::5] = vectors[0]
    table = pa.table({"vec_id": rng.permutation(1500), "vector": vectors.tolist()})
    rows = list(zip(*table.to_pydict().values()))
    actual = zip(
        *top_k.search_tile(table[:12], table, 5).drop("wide").to_pydict().values()
    )
    assert sorted(actual) == sorted(
        (q, c, score) for q, _, c, score in brute_force_top_k(rows[:12], rows, 5)
    )


@pytest.mark.parametrize("k", [3, 100])
def test_handles_edge_case_vectors_across_blocks(spark, k):
    valid = list(enumerate(np.random.default_rng(0).uniform(-1, 1, (40, 20)).tolist()))
    valid += [valid[0], (41, valid[1][1]), (42, []), (44, [-1e-9, 0.5])]
    invalid = [
        (None, [1.0]),
        *enumerate([None, [None], [math.nan], [-math.inf]], start=50),
    ]
    schema = "vec_id int, embedding array<double>, vector string, rank string"
    df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in valid + invalid], schema
    )
    vectors = top_k.quantize(df)
    actual = top_k.top_k(
        vectors.filter("vec_id % 2 = 0"), vectors, k, block_values=10 * max(20, k)
    )

    candidates = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid
    ]
    queries = [row for row in dict(candidates).items() if row[0] % 2 == 0]
    assert values(actual) == brute_force_top_k(queries, candidates, k)


def test_handles_duplicate_rows_and_multiple_vectors_per_id(spark):
    vectors = np.random.default_rng(1).integers(-9, 10, (90, 4)).tolist()
    candidates = [(n if n % 3 else 99, vector) for n, vector in enumerate(vectors)]
    candidates += [(100, [9, 9, 9, 9])] * 60 + [(101, [-9, -9, -9, -9])] * 3
    queries = [row for row in candidates if row[0] < 30]
    schema = "vec_id long, vector array<long>"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (queries, candidates))
    assert values(top_k.top_k(*input_dfs, block_values=160)) == brute_force_top_k(
        queries, candidates, 5
    )


def test_large_vectors_keep_their_rank_when_scores_overflow_int64(spark):
    vectors = [[5e6, 1.0], [5e6, -1.0], [0.5, 0.25], [-0.5, 0.0], [1e30], [2e30]]
    vectors += [[-1e300], [0.0, 9.0], [-(2.0**23)], [2.0**24]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    rows = [
        (n, [math.floor(256 * x) for x in vector]) for n, vector in enumerate(vectors)
    ]
    expected = [
        (*row, s if -(2**63) <= s < 2**63 else None)
        for *row, s in brute_force_top_k(rows, rows, 9)
    ]
    assert values(top_k.top_k(top_k.quantize(df), top_k.quantize(df), 9)) == expected


@pytest.mark.parametrize(("decay", "most_work"), [(1, 0.8), (0.9, 0.3)])
def test_pruning_bounds_reduce_multiplications(decay, most_work):
    vectors = (
        np.random.default_rng(2).normal(size=(8000, 64)) * 32 * decay ** np.arange(64)
    )
    table = pa.table({"vec_id": range(8000), "vector": np.floor(vectors).tolist()})
    stats = Counter()
    top_k.search_tile(table[:50], table, 5, stats)
    assert stats["multiplications"] < most_work * 50 * vectors.size
