"""Detect and handle skewed groups that are too large for a single task.

Almost every team, league or game is small, so a plain window is usually the cheapest plan. However,
a guest team plays in every league and one league can be far larger than the rest. Operators
therefore count rows first and use the more expensive distributed plan only for skewed groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct

from hoopmill.sources.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.hoopmill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Broadcast rows hold a key and at most 64 numbers, so this limit keeps a broadcast under 30 MB.
MAX_BROADCAST_ROWS = 50_000


def split_skewed_groups(
    df: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-skewed, skewed) groups; the latter is None if no group is skewed.

    A group is skewed if its row count exceeds ``spark.hoopmill.maxGroupRows``. Groups are counted
    eagerly in one pass over the key columns, which must be non-null. Materialize ``df`` first if
    those columns are expensive to compute.
    """
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )
    skewed_groups = (
        df.groupBy(*group_keys)
        .count()
        .filter(f"count > {max_group_rows}")
        .drop("count")
    )
    collected_keys = skewed_groups.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected_keys) == 0:
        return df, None
    if len(collected_keys) <= MAX_BROADCAST_ROWS:
        hot_keys = broadcast(
            df.sparkSession.createDataFrame(collected_keys, skewed_groups.schema)
        )
    else:
        hot_keys = materialize(skewed_groups)
    return df.join(hot_keys, list(group_keys), "left_anti"), df.join(
        hot_keys, list(group_keys), "left_semi"
    )


def aggregate_with_separate_shuffle(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``df.groupBy(*group_keys).agg(*aggregates)`` without sharing a shuffle with a join.

    Spark would otherwise use one shuffle for the aggregation and a join on the same keys, which
    prevents both partial aggregation and splitting the join's skewed partitions. Grouping by a
    struct of the keys forces separate shuffles.
    """
    grouped = df.groupBy(struct(*group_keys).alias("_group")).agg(*aggregates)
    return grouped.selectExpr("_group.*", "* EXCEPT (_group)")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
