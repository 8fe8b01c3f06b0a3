"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node id connected to it.

    ``edge_list`` has two columns of node ids and is undirected. Each step is an aggregation and a
    join, so the edges of a high-degree node are never collected in one task. A path graph converges
    in a logarithmic number of steps, and every second step is staged to shared storage.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    while not _is_forest_of_stars(edges := stage(edges.distinct(), "links")):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    arcs = _symmetrize_edges(edges)
    minima = aggregate_with_separate_shuffle(
        arcs, ["node"], F.min(least("node", "neighbour")).alias("low")
    )
    return (
        arcs.filter("neighbour > node")
        .join(minima, "node")
        .selectExpr("neighbour AS high", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    minima = aggregate_with_separate_shuffle(
        edges, ["high"], F.min("low").alias("least")
    )
    high_expr = "if(low = least, high, low) AS high"
    return edges.join(minima, "high").selectExpr(high_expr, "least AS low")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    return degrees.filter("least < node AND degree > 1").count() == 0
