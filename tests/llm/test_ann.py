"""Tests for approximate nearest neighbor search, checked against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from hoopmill.llm import ann, queries
from hoopmill.llm.ann import SearchParams
from hoopmill.llm.dimension_scan import Scan, Segment, compute_critical_ratios
from hoopmill.llm.vector_lists import fit_ivf_lists
from tests.builders import values

EXACT_SEARCH = SearchParams(probes=10**6, significance=0)


def cosine_similarity(left, right):
    left, right = (
        [x / max(map(abs, vector)) for x in vector] for vector in (left, right)
    )
    return (
        math.fsum(x * y for x, y in zip(left, right))
        / math.hypot(*left)
        / math.hypot(*right)
    )


def brute_force_neighbors(query_rows, rows, k):
    """Return the exact top-k as (query id, rank, neighbor id, score), from (id, vector) lists."""
    neighbors = []
    for query_id, query in query_rows:
        scored = sorted(
            (-cosine_similarity(query, vector), n)
            for n, vector in rows
            if n != query_id
        )
        neighbors += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def table(spark, rows):
    schema = (
        "vec_id long, embedding array<double>, list string, floor string, shard string"
    )
    return spark.createDataFrame(
        [(*row, "extra", "extra", "extra") for row in rows], schema
    )


def assert_neighbors_equal(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def recall(actual, expected):
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count, dim, clusters):
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(clusters, dim))
    return centroids[rng.integers(clusters, size=count)] + 0.3 * rng.normal(
        size=(count, dim)
    )


def test_rejection_rate_matches_significance_level():
    squares = np.random.default_rng(0).normal(size=(100_000, 4, 16)) ** 2
    ratios = squares.sum(axis=2).cumsum(axis=1) / squares.sum(axis=(1, 2))[:, None]
    rejection_rates = (ratios > compute_critical_ratios(4, 0.01))[:, :3].mean(axis=0)
    assert rejection_rates == pytest.approx([0.01] * 3, abs=0.002)
    assert compute_critical_ratios(4, 0).tolist() == [1] * 4


@pytest.mark.parametrize(("clusters", "most_read"), [(4000, 0.75), (40, 0.3)])
def test_scan_skips_dimensions_with_minimal_recall_loss(clusters, most_read):
    embeddings = pa.array(make_clustered_vectors(4000, 64, clusters).tolist())
    ivf_lists = fit_ivf_lists(embeddings, 64, 1, 1, seed=0)
    ids = np.arange(4000)
    vectors = ivf_lists.read(embeddings)
    scan = Scan(
        ids[:100], ivf_lists.read(embeddings[:100]), 5, SearchParams().significance
    )
    scan.visit(0, Segment.of(ids, vectors), ids[:100])
    assert scan.dimensions_read < most_read * 100 * 4000 * 64

    exact_ids = np.argsort(-vectors.values[:100] @ vectors.values.T / vectors.norms)[
        :, 1:6
    ]
    assert (
        np.reshape(scan.found()["vec_id"], (100, 5, 1)) == exact_ids[:, None]
    ).sum() >= 495


def test_similar_embeddings_meets_recall_target_with_exact_scores(spark, sample_dir):
    embeddings = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = dict(zip(*embeddings.to_pydict().values()))
    result_df = queries.similar_embeddings(spark, sample_dir)
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]

    actual = values(result_df)
    expected = brute_force_neighbors(
        [row for row in vectors.items() if row[0] % 50 == 0], vectors.items(), 5
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert_neighbors_equal(
        actual,
        [
            (q, rank, n, cosine_similarity(vectors[q], vectors[n]))
            for q, rank, n, _ in actual
        ],
    )


def test_clustered_vectors_need_few_probes_and_measured_recall_is_accurate(spark):
    rows = list(enumerate(make_clustered_vectors(1500, 24, 30).tolist()))
    index = ann.build_index(table(spark, rows))
    query_df = table(spark, rows[::25])
    assert (
        ann.estimate_num_probes(index, query_df, 5, SearchParams())
        < len(index.lists) / 10
    )

    expected = brute_force_neighbors(rows[::25], rows, 5)
    assert recall(values(ann.search(index, query_df)), expected) >= 0.95
    single_probe_df = ann.search(index, query_df, effort=SearchParams(probes=1))
    measured_recall = ann.measure_recall(index, query_df, single_probe_df)
    assert measured_recall == pytest.approx(recall(values(single_probe_df), expected))


def test_skewed_ivf_list_is_sharded_and_ties_break_by_smallest_id(spark):
    vectors = make_clustered_vectors(900, 20, 900).tolist()
    rows = [(n, vectors[0] if n % 3 == 0 else vectors[n]) for n in range(900)]
    index = ann.build_index(table(spark, rows + rows[:1] * 300), shard_values=20 * 30)
    vector_count = expr("sum(octet_length(segment[0]) / 8) AS members")
    shard_sizes = values(index.segments.groupBy("shard").agg(vector_count), "members")
    assert (sum(shard_sizes), max(shard_sizes) < 70) == (900, True)
    result_df = ann.search(
        index, table(spark, rows[:40]), effort=EXACT_SEARCH, tile_queries=16
    )
    assert_neighbors_equal(values(result_df), brute_force_neighbors(rows[:40], rows, 5))


@pytest.mark.parametrize(
    ("k", "effort"), [(3, EXACT_SEARCH), (100, SearchParams(probes=1))]
)
def test_search_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, k, effort):
    valid_rows = list(
        enumerate(np.random.default_rng(0).uniform(-1, 1, (40, 20)).tolist())
    )
    valid_rows += [
        (41, valid_rows[2][1]),
        (42, [-1e-310, 3e-310]),
        (44, [1e300, 2e300]),
        (6, [9.0, 1.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf]]
    df = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0]),
            *enumerate(invalid_vectors, start=50),
        ],
    )
    high_dim_row = (98, [0.5] * 70)
    query_df = df.filter("vec_id % 2 = 0").union(table(spark, [high_dim_row]))
    result_df = ann.search(ann.build_index(df), query_df, k, effort)

    query_rows = [
        row for row in dict([*valid_rows, high_dim_row]).items() if row[0] % 2 == 0
    ]
    assert_neighbors_equal(
        values(result_df), brute_force_neighbors(query_rows, valid_rows, k)
    )


def test_search_returns_no_rows_if_index_is_empty_or_holds_only_the_query(spark):
    query_df = table(spark, [(0, [1.0, 2.0])])
    for indexed_df in (query_df, query_df.limit(0)):
        assert ann.search(ann.build_index(indexed_df), query_df).collect() == []


def test_reloaded_and_extended_index_finds_old_and_new_vectors(spark, tmp_path):
    rows = list(enumerate(make_clustered_vectors(300, 20, 6).tolist()))
    original = ann.build_index(table(spark, rows[:200]))
    original.save(str(tmp_path / "index"))
    loaded = ann.VectorIndex.load(spark, str(tmp_path / "index"))
    assert loaded.lists.to_table() == original.lists.to_table()

    edge_case_rows = [
        rows[250],
        (0, rows[1][1]),
        (None, [1.0]),
        (400, None),
        (401, [0.0]),
    ]
    extended = ann.extend_index(loaded, table(spark, rows[150:] + edge_case_rows))
    assert values(extended.ids(), "vec_id") == list(range(300))
    result_df = ann.search(extended, table(spark, rows[::30]), effort=EXACT_SEARCH)
    assert_neighbors_equal(
        values(result_df), brute_force_neighbors(rows[::30], rows, 5)
    )

    assert ann.extend_index(extended, table(spark, rows)) is extended
    with pytest.raises(ValueError, match="room for 32"):
        ann.extend_index(extended, table(spark, [(500, [1.0] * 33)]))


def test_remove_from_index_keeps_other_vectors_searchable_and_allows_id_reuse(spark):
    rows = list(enumerate(make_clustered_vectors(200, 20, 6).tolist()))
    # A scan reads only the first few copies of a vector, so deleting them must promote later ones.
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 400)]
    deleted_ids = {*range(1, 200, 3), *range(200, 390)}
    deletes_df = table(
        spark, [(vec_id, None) for vec_id in (*deleted_ids, 1, 999, None)]
    )
    reduced_index = ann.remove_from_index(
        ann.build_index(table(spark, rows)), deletes_df
    )

    reinserted_row = (1, rows[30][1])
    remaining_rows = sorted(
        [reinserted_row, *(row for row in rows if row[0] not in deleted_ids)]
    )
    index = ann.extend_index(reduced_index, table(spark, [reinserted_row]))
    assert values(index.ids(), "vec_id") == [vec_id for vec_id, _ in remaining_rows]
    result_df = ann.search(index, table(spark, rows[:200:30]), effort=EXACT_SEARCH)
    assert_neighbors_equal(
        values(result_df), brute_force_neighbors(rows[:200:30], remaining_rows, 5)
    )

    assert ann.remove_from_index(index, deletes_df.limit(0)).ids().count() == len(
        remaining_rows
    )
    empty_index = ann.remove_from_index(index, index.ids())
    assert ann.search(empty_index, table(spark, rows[:1])).collect() == []
