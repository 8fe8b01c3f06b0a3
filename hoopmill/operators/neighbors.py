"""Exact k-nearest-neighbour search over player shot mixes, without an all-pairs comparison.

1. Identical mixes are queried once, and contribute only as many candidates as can be returned.
2. Each season is partitioned into tiles of bounded size by splitting on quantiles, one zone at a
   time (sort-tile-recursive packing; Leutenegger, Lopez and Edgington, 1997).
3. A search within each mix's own tile gives a radius that must contain its true neighbours.
4. The mix then probes the other tiles within that radius, and the results are merged.

Frequencies are scaled to integer thousandths, so distances and ties are exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hoopmill.operators.skew import aggregate_with_separate_shuffle, broadcast_if_small
from hoopmill.sources.scratch import materialize

NUM_NEIGHBORS = 5
TILE_SIZE = 1024

# Zone indices in the mix vector, starting with the zones that vary most between players.
_SPLIT_AXES = (0, 5, 2, 1, 3, 4)
_MIN_SLABS, _MAX_SLABS = 4, 64
_PROBES_PER_BLOCK = 256

_MIX_KEY = ["season", "mix"]
_TILE_KEY = ["season", "tile"]


def find_similar_shooters(
    mixes: DataFrame, num_neighbors: int = NUM_NEIGHBORS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each player's nearest neighbours in the same season, ranked by distance, then id."""
    players = materialize(
        mixes.withColumn(
            "mix", expr("transform(mix, share -> bigint(rint(share * 1000)))")
        )
    )
    # Fetch one extra neighbour, since the results for a mix may include the player themselves.
    mix_neighbors = _find_neighbors_per_mix(players, num_neighbors + 1, tile_size)
    neighbors_expr = f"slice(filter(closest, other -> other.neighbor_id <> player_id), 1, {num_neighbors:d})"
    return (
        players.join(mix_neighbors, _MIX_KEY)
        .selectExpr(
            "player_id", "season", f"posexplode({neighbors_expr}) AS (place, other)"
        )
        .selectExpr(
            "player_id",
            "season",
            "place + 1 AS neighbor_rank",
            "other.neighbor_id",
            "sqrt(other.squared) / 1000 AS distance",
        )
    )


def _find_neighbors_per_mix(players: DataFrame, k: int, tile_size: int) -> DataFrame:
    """Return each distinct season and mix with its ``k`` ``closest`` players, nearest first."""
    # Spark also applies this limit before the shuffle, so many identical mixes cannot skew a task.
    row_number = F.row_number().over(Window.partitionBy(*_MIX_KEY).orderBy("player_id"))
    points = players.withColumn("copy_no", row_number).filter(col("copy_no") <= k)
    points, levels = _partition_into_tiles(materialize(points), tile_size)

    candidates = points.selectExpr(
        *_TILE_KEY, "mix", "player_id", "copy_no = 1 AS is_probe"
    )
    local_matches = materialize(_search_tiles(candidates, k))
    matches = local_matches
    if levels:
        probes = _build_cross_tile_probes(local_matches, levels, k).selectExpr(
            *_TILE_KEY, "mix", "bigint(NULL) AS player_id", "true AS is_probe"
        )
        targets = candidates.withColumn("is_probe", lit(False))
        matches = local_matches.unionByName(
            _search_tiles(targets.unionByName(probes), k)
        )

    top_k_expr = f"slice(sort_array(flatten(collect_list(found))), 1, {k:d}) AS closest"
    return aggregate_with_separate_shuffle(matches, _MIX_KEY, expr(top_k_expr))


def _partition_into_tiles(
    points: DataFrame, tile_size: int
) -> tuple[DataFrame, list[tuple[int, DataFrame]]]:
    """Assign each point a ``tile``. Also return each level's axis and per-tile split points."""
    points = points.selectExpr("*", "0L AS tile")
    max_season_size = (
        points.groupBy("season").count().agg(F.max("count")).first()[0] or 0
    )
    # The six shares sum to one, so five axes span the space; the sixth only breaks ties.
    fan_out = math.ceil((max_season_size / tile_size) ** (1 / (len(_SPLIT_AXES) - 1)))
    fan_out = min(max(fan_out, _MIN_SLABS), _MAX_SLABS)
    probabilities = ", ".join(str(step / _MAX_SLABS) for step in range(_MAX_SLABS))

    levels = []
    for axis in _SPLIT_AXES:
        split_points = materialize(
            points.groupBy(*_TILE_KEY)
            .agg(
                expr("count(*) AS size"),
                expr(
                    f"percentile_approx(mix[{axis}], array({probabilities}), 1000) AS quantiles"
                ),
            )
            .filter(f"size > {2 * tile_size}")
            .selectExpr(
                "*", f"int(least({fan_out}, ceil(size / {tile_size}))) AS slabs"
            )
            .selectExpr(
                *_TILE_KEY,
                f"""array_distinct(transform(
                        sequence(1, slabs - 1), slab -> quantiles[slab * {_MAX_SLABS} div slabs]
                    )) AS cuts""",
            )
        )
        oversized_count = split_points.count()
        if oversized_count == 0:
            break
        split_points = broadcast_if_small(split_points, oversized_count)
        levels.append((axis, split_points))
        slab_index = f"coalesce(array_size(filter(cuts, cut -> cut < mix[{axis}])), 0)"
        points = (
            points.join(split_points, _TILE_KEY, "left")
            .withColumn("tile", expr(f"tile * {_MAX_SLABS} + {slab_index}"))
            .drop("cuts")
        )
    return points, levels


def _build_cross_tile_probes(
    local_matches: DataFrame, levels: list[tuple[int, DataFrame]], k: int
) -> DataFrame:
    """Return one probe per mix and other tile within the distance of its k-th local neighbour."""
    probes = local_matches.selectExpr(
        *_MIX_KEY,
        "tile AS home",
        f"coalesce(get(found, {k - 1}).squared, double('Infinity')) AS reach",
        "0L AS tile",
    )
    for axis, split_points in levels:
        slab_distance = f"greatest(0, get(cuts, slab - 1) + 1 - mix[{axis}], mix[{axis}] - get(cuts, slab))"
        probes = (
            probes.join(split_points, _TILE_KEY, "left")
            .selectExpr(
                "*", "explode(sequence(0, coalesce(array_size(cuts), 0))) AS slab"
            )
            .selectExpr(
                *_MIX_KEY,
                "home",
                f"reach - pow({slab_distance}, 2) AS reach",
                f"tile * {_MAX_SLABS} + slab AS tile",
            )
            .filter("reach >= 0")
        )
    return probes.filter("tile <> home")


def _search_tiles(df: DataFrame, k: int) -> DataFrame:
    """For each probe, find the ``k`` nearest rows in its tile that have a ``player_id``.

    The helpers are nested so that Spark serializes them by value and executors do not need this
    package installed.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        shares = table["mix"].combine_chunks().flatten().to_numpy()
        return shares.reshape(-1, len(_SPLIT_AXES)).astype(float)

    def find_nearest_indices(
        queries: np.ndarray, targets: np.ndarray, limit: int
    ) -> np.ndarray:
        # Ranking by |q - t|^2 is equivalent to ranking by |t|^2 - 2 q.t. That is an integer, so
        # adding a fraction that increases with the target's index only affects ties.
        offsets = (targets**2).sum(axis=1) + np.linspace(0, 0.5, len(targets))
        indices = np.empty((len(queries), limit), dtype=np.int64)
        for start in range(0, len(queries) if limit else 0, _PROBES_PER_BLOCK):
            block = slice(start, start + _PROBES_PER_BLOCK)
            scores = offsets - 2 * queries[block] @ targets.T
            indices[block] = np.argpartition(scores, limit - 1, axis=1)[:, :limit]
        return indices

    def search_tile(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["is_probe"]).select(["season", "tile", "mix"])
        candidates = tile.filter(tile["player_id"].is_valid()).sort_by("player_id")
        queries = to_matrix(probes)
        targets = to_matrix(candidates)
        limit = min(k, len(targets))
        indices = find_nearest_indices(queries, targets, limit)
        squared_distances = ((queries[:, None, :] - targets[indices]) ** 2).sum(axis=2)
        neighbor_ids = candidates["player_id"].to_numpy()[indices]
        matches = pa.StructArray.from_arrays(
            [squared_distances.ravel(), neighbor_ids.ravel()],
            ["squared", "neighbor_id"],
        )
        list_offsets = np.arange(len(queries) + 1, dtype=np.int32) * limit
        return probes.append_column(
            "found", pa.ListArray.from_arrays(list_offsets, matches)
        )

    return df.groupBy(*_TILE_KEY).applyInArrow(
        search_tile,
        "season string, tile bigint, mix array<bigint>,"
        " found array<struct<squared: double, neighbor_id: bigint>>",
    )
