"""Cluster players into shooting styles by running k-means on their shot distributions."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmill.concurrency import run_concurrently
from hoopmill.operators.records import ZONES
from hoopmill.sources.scratch import materialize

NUM_STYLES = 5
NUM_RESTARTS = 5
_MAX_REFITS = 10

# Frequencies have three decimal places, so the squared distance of distinct mixes far exceeds this.
_SAME_MIX_TOLERANCE = 1e-20


def cluster_shooting_styles(
    shot_mixes: DataFrame, num_styles: int = NUM_STYLES, restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Fit centroids on all ``shot_mixes`` and assign each player-season to the nearest one."""
    shot_mixes = materialize(shot_mixes)
    return assign_styles(shot_mixes, fit_centroids(shot_mixes, num_styles, restarts))


def fit_centroids(
    shot_mixes: DataFrame, num_styles: int = NUM_STYLES, restarts: int = NUM_RESTARTS
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run; restarts help avoid poor local optima.

    No cluster is empty. Fewer than ``num_styles`` centroids are returned only if there are fewer
    distinct shot mixes.
    """
    if shot_mixes.isEmpty():
        return []
    features = shot_mixes.select(array_to_vector("mix").alias("features"))
    models = run_concurrently(
        shot_mixes.sparkSession,
        *[
            partial(KMeans(k=num_styles, seed=seed).fit, features)
            for seed in range(restarts)
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return reseed_empty_clusters(
        shot_mixes,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_styles,
    )


def reseed_empty_clusters(
    shot_mixes: DataFrame, centroids: list[list[float]], num_styles: int
) -> list[list[float]]:
    """Drop the centroids of empty clusters and reseed up to ``num_styles`` clusters.

    Random initialization can miss rare shot mixes. The mix farthest from its centroid then becomes
    a new centroid, and all centroids are refitted. The result is verified with the same assignment
    logic that :func:`assign_styles` uses.
    """
    mean_exprs = ", ".join(f"avg(mix[{i}])" for i in range(len(ZONES)))
    refits_remaining = 0
    while True:
        centroids = sorted(centroids)
        clusters = (
            _with_nearest_centroid(shot_mixes, centroids)
            .groupBy("nearest.cluster_id")
            .agg(
                expr(f"array({mean_exprs}) AS mean"),
                expr("max(struct(nearest.squared, mix)) AS worst"),
            )
            .collect()
        )
        farthest_point = max(cluster.worst for cluster in clusters)
        new_centroids = sorted(cluster.mean for cluster in clusters)
        if len(clusters) < num_styles and farthest_point.squared >= _SAME_MIX_TOLERANCE:
            centroids, refits_remaining = [
                *new_centroids,
                farthest_point.mix,
            ], _MAX_REFITS
        elif refits_remaining and new_centroids != centroids:
            centroids, refits_remaining = new_centroids, refits_remaining - 1
        else:
            return sorted(centroids[cluster.cluster_id] for cluster in clusters)


def assign_styles(shot_mixes: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Return the id, distance and six coordinates of each player-season's nearest centroid."""
    return _with_nearest_centroid(shot_mixes, centroids).selectExpr(
        "player_id",
        "season",
        "nearest.cluster_id",
        "sqrt(nearest.squared) AS distance",
        *[f"nearest.centre[{i}] AS centre_{i}" for i in range(len(ZONES))],
    )


def _with_nearest_centroid(
    shot_mixes: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    def build_candidate_expr(cluster_id: int, centroid: list[float]) -> str:
        literals = [f"{value!r}D" for value in centroid]
        squared_distance = " + ".join(
            f"pow(mix[{i}] - {value}, 2)" for i, value in enumerate(literals)
        )
        return f"struct({squared_distance}, {cluster_id}, array({', '.join(literals)}))"

    candidates = ", ".join(
        build_candidate_expr(*indexed_centroid)
        for indexed_centroid in enumerate(centroids)
    )
    schema = "array<struct<squared: double, cluster_id: int, centre: array<double>>>"
    return shot_mixes.selectExpr(
        "*", f"array_min(CAST(array({candidates}) AS {schema})) AS nearest"
    )
