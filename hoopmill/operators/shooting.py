"""Shot mix and accuracy by court zone, for players, teams and leagues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_agg, percentile_approx, xxhash64

from hoopmill.functions.json_text import with_pushdown_barrier
from hoopmill.functions.rounding import share
from hoopmill.operators.keys import (
    LEAGUE_SEASON,
    LEAGUE_ZONE,
    PLAYER_SEASON,
    TEAM_SEASON,
)
from hoopmill.operators.records import ZONES
from hoopmill.operators.source_fields import with_team_id
from hoopmill.sources.key_filter import KeyFilter
from hoopmill.sources.scratch import stage

MIN_ATTEMPTS = 200

# 2**14 buckets give a standard error of 0.8% in at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def compute_zone_baseline(splits: DataFrame) -> DataFrame:
    """Compute accuracy and share of attempts per league, season and zone, over all players."""
    totals = splits.groupBy(*LEAGUE_ZONE).agg(
        expr("count(*) AS players"),
        expr("coalesce(sum(fga), 0) AS attempts"),
        expr("coalesce(sum(fgm), 0) AS made"),
    )
    attempts = col("attempts")
    season_window = Window.partitionBy(*LEAGUE_SEASON)
    return totals.withColumn(
        "season_attempts", F.sum(attempts).over(season_window)
    ).select(
        *totals.columns,
        share(col("made"), attempts).alias("league_fg_pct"),
        share(attempts, col("season_attempts")).alias("league_attempt_share"),
    )


def shooting_zones(
    splits: DataFrame, min_attempts: int = MIN_ATTEMPTS, prefilter: bool = False
) -> DataFrame:
    """Return zone stats and league baselines for player-seasons with at least ``min_attempts``.

    The baselines include players who do not qualify. ``fg_pct`` is kept as reported.
    ``prefilter`` eagerly sums the attempts to filter out most of those players before the shuffle.
    """
    # A player-season has one row per zone, so window partitions are small for any league size.
    season_attempts = F.sum("fga").over(Window.partitionBy(*PLAYER_SEASON))
    zones = (
        with_team_id(
            _prefilter_by_attempts(splits, min_attempts) if prefilter else splits
        )
        .withColumn("season_attempts", season_attempts)
        .filter(expr("coalesce(season_attempts, 0)") >= min_attempts)
    )
    return zones.join(_league_zone_stats(splits), LEAGUE_ZONE, "left").select(
        "player_id",
        "season",
        "zone",
        "league_id",
        "player_name",
        "team_id",
        "fga",
        "fgm",
        "fg_pct",
        share(col("fga"), col("season_attempts")).alias("zone_frequency"),
        "league_fg_pct",
        "league_attempt_share",
    )


def qualified_players(splits: DataFrame, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Return each distinct league, name and team of the player-seasons in :func:`shooting_zones`.

    A player's zone rows share one source row. If there is no typed ``team_id`` column, they are
    aggregated first so that ``raw_data`` is parsed once instead of six times.
    """
    total_attempts = expr("sum(fga) AS fga")
    if "team_id" not in splits.columns:
        by_source_row = splits.groupBy(
            *PLAYER_SEASON, "league_id", "player_name", "raw_data"
        )
        splits = by_source_row.agg(total_attempts)
    return (
        with_team_id(splits)
        .groupBy(*PLAYER_SEASON)
        .agg(
            total_attempts,
            expr("collect_set(struct(league_id, player_name, team_id)) AS listings"),
        )
        .filter(expr("coalesce(fga, 0)") >= min_attempts)
        .selectExpr(*PLAYER_SEASON, "inline(listings)")
    )


def team_shot_profiles(
    splits: DataFrame, teams: DataFrame, standings: DataFrame
) -> DataFrame:
    """Aggregate all players' shots by team and zone, with league baselines and win percentage.

    Teams missing from ``teams`` are excluded.
    """
    totals = (
        with_team_id(splits)
        .withColumn("team_id", with_pushdown_barrier(col("team_id")))
        .groupBy(*LEAGUE_ZONE, "team_id")
        .agg(
            expr("coalesce(sum(fga), 0) AS attempts"),
            expr("coalesce(sum(fgm), 0) AS made"),
        )
        .join(teams, "team_id", "left_semi")
    )
    team_season_window = Window.partitionBy(*LEAGUE_SEASON, "team_id")
    win_pcts = standings.selectExpr("team_id", "season", "win_pct AS team_win_pct")
    return (
        totals.withColumn("season_attempts", F.sum("attempts").over(team_season_window))
        .join(_league_zone_stats(splits), LEAGUE_ZONE, "left")
        .join(win_pcts, TEAM_SEASON, "left")
        .selectExpr(
            "league_id",
            "season",
            "team_id",
            "zone",
            "attempts",
            "made",
            "try_divide(made, attempts) AS fg_pct",
            "try_divide(attempts, season_attempts) AS attempt_share",
            "league_fg_pct",
            "league_attempt_share",
            "team_win_pct",
        )
    )


def build_shot_mixes(zones: DataFrame) -> DataFrame:
    """Build each player-season's ``mix`` array: six frequencies in zone order, 0 where missing."""
    frequency_exprs = ", ".join(
        f"coalesce(max(if(zone = '{zone}', zone_frequency, NULL)), 0)" for zone in ZONES
    )
    return zones.groupBy(*PLAYER_SEASON).agg(expr(f"array({frequency_exprs}) AS mix"))


def estimate_accuracy_spread(zones: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th accuracy percentiles per season and zone, across leagues."""
    quantiles = percentile_approx(
        expr("double(fg_pct * 100)"), [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    return (
        zones.filter("fg_pct IS NOT NULL")
        .groupBy("season", "zone")
        .agg(expr("count(*) AS value_count"), quantiles.alias("q"))
        .selectExpr(
            "season", "zone", "value_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def estimate_shooter_counts(splits: DataFrame) -> DataFrame:
    """Sum attempts and estimate distinct shooters per season and zone, with ``all`` for subtotals.

    HyperLogLog sketches are built once; subtotals merge them instead of rescanning the input.
    """
    sketches = (
        splits.filter("fga > 0")
        .groupBy("season", "zone")
        .agg(
            expr("sum(fga) AS fga"),
            hll_sketch_agg("player_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        sketches.cube("season", "zone")
        .agg(
            expr("sum(fga) AS attempts"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS players"),
        )
        .fillna("all", ["season", "zone"])
    )


def _prefilter_by_attempts(splits: DataFrame, min_attempts: int) -> DataFrame:
    """All zones of the qualified player-seasons and of a few others, found from their totals."""
    key_hash = xxhash64(*PLAYER_SEASON)
    totals = splits.groupBy(*PLAYER_SEASON).agg(
        expr("coalesce(sum(fga), 0) AS attempts")
    )
    qualified_hashes = totals.filter(col("attempts") >= min_attempts).select(
        key_hash.alias("digest")
    )
    return KeyFilter.of(stage(qualified_hashes, "qualified"), "digest").candidates(
        splits, key_hash
    )


def _league_zone_stats(splits: DataFrame) -> DataFrame:
    return compute_zone_baseline(splits).select(
        *LEAGUE_ZONE, "league_fg_pct", "league_attempt_share"
    )
