"""Tests for nearest neighbours against brute force, and clustering against best known costs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans

from hoopmill.operators import neighbors, shooting, styles
from hoopmill.queries import shooting as queries
from hoopmill.sources import tables
from hoopmill.sources.warehouse import read_table
from tests.builders import values


def create_mixes_df(spark, **seasons):
    rows = [
        {"player_id": player_id, "season": season, "mix": list(map(float, mix))}
        for season, mixes in seasons.items()
        for player_id, mix in enumerate(mixes)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def read_shot_mixes(spark, data_dir):
    raw_zones = read_table(spark, data_dir, tables.RAW_SHOT_ZONES)
    return shooting.build_shot_mixes(shooting.shooting_zones(raw_zones))


def random_mixes(count, seed=1):
    return np.random.default_rng(seed).dirichlet([4, 2, 2, 1, 1, 4], count).round(3)


def assert_exact_neighbors(actual, mixes):
    expected = []
    for season, players in mixes.toArrow().to_pandas().groupby("season"):
        ids, points = players.player_id.to_numpy(), np.rint(
            np.stack(players.mix) * 1000
        )
        for player_id, point in zip(ids, points, strict=True):
            distances = np.sqrt(((points - point) ** 2).sum(axis=1)) / 1000
            nearest = [
                idx for idx in np.lexsort((ids, distances))[:6] if ids[idx] != player_id
            ]
            expected += [
                (player_id, season, rank, ids[idx], distances[idx])
                for rank, idx in enumerate(nearest[:5], start=1)
            ]
    assert values(actual) == sorted(expected)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_similar_shooters_match_brute_force_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_exact_neighbors(
        queries.similar_shooters(spark, data_dir), read_shot_mixes(spark, data_dir)
    )


def test_neighbor_search_is_exact_across_tiles_with_ties_and_duplicate_mixes(spark):
    mixes = create_mixes_df(
        spark,
        spread=random_mixes(900),
        crowded=[*random_mixes(200, seed=2), *[[0.5, 0, 0, 0, 0, 0.5]] * 100],
        tied=random_mixes(300, seed=3).round(1),
        few=random_mixes(3),
        alone=random_mixes(1),
    )
    assert_exact_neighbors(neighbors.find_similar_shooters(mixes, tile_size=4), mixes)


def verify_and_compute_cost(clustered, mixes):
    """Check nearest-centroid assignment and return (cluster count, sum of squared distances)."""
    pdf = clustered.join(mixes, ["player_id", "season"]).toArrow().to_pandas()
    assert len(pdf) == mixes.count()
    points = np.stack(pdf.mix)
    assigned_centroids = pdf.filter(like="centre_").to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert sorted(set(pdf.cluster_id)) == list(range(len(centroids)))
    assert pdf.distance.tolist() == pytest.approx(
        np.linalg.norm(points - assigned_centroids, axis=1)
    )
    assert pdf.distance.tolist() == pytest.approx(
        np.sqrt(squared(points, centroids).min(axis=1))
    )
    return len(centroids), (pdf.distance**2).sum()


def squared(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_known_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(25):
            labels = squared(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["sample_dir", "small_dir", "awkward_dir"])
def test_clustering_cost_is_close_to_best_of_many_restarts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mixes = read_shot_mixes(spark, data_dir)
    count, cost = verify_and_compute_cost(
        queries.shot_profile_clusters(spark, data_dir), mixes
    )
    assert count == 5
    assert cost <= 1.25 * best_known_cost(np.array(values(mixes, "mix")))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_mixes_get_separate_clusters(spark, distinct):
    common, *rare = random_mixes(distinct)
    mixes = create_mixes_df(spark, season=[*[common] * 500, *rare])
    assert verify_and_compute_cost(styles.cluster_shooting_styles(mixes), mixes) == (
        distinct,
        pytest.approx(0),
    )


def test_reseeds_missing_centroids_when_kmeans_returns_too_few(spark, monkeypatch):
    monkeypatch.setattr(styles, "KMeans", lambda k, seed: KMeans(k=k - 3, seed=seed))
    assert (
        len(
            styles.fit_centroids(
                create_mixes_df(spark, season=random_mixes(40)), restarts=1
            )
        )
        == 5
    )


def test_reseeds_empty_clusters_and_refits_all_centroids(spark):
    x_coords = (0.0, 0.1, 0.5, 0.6, 0.9, 1.0)
    mixes = spark.createDataFrame(
        [([x] + [0.0] * 5,) for x in x_coords], "mix array<double>"
    )
    initial_centroids = [[0.05] + [0.0] * 5, [0.6] + [0.0] * 5, [9.0] * 6]
    centroids = styles.reseed_empty_clusters(mixes, initial_centroids, 3)
    assert [centroid[0] for centroid in centroids] == pytest.approx([0.05, 0.55, 0.95])
