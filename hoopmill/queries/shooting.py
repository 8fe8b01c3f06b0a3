"""Queries for player and team shot distribution and accuracy by zone."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.operators import neighbors, shooting, shooting_views, styles
from hoopmill.plans import typed_fields
from hoopmill.plans.analytics import build_analytics
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse, read_table


def build_shooting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each qualified player's shot mix and accuracy, with league baselines."""
    build_result = build_analytics(
        Warehouse.scratch(spark, data_dir), [tables.SHOOTING_ZONES]
    )
    return build_result.tables[tables.SHOOTING_ZONES.name]


def league_zone_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and attempt share per league, season and zone."""
    return shooting.compute_zone_baseline(_read_zone_splits(spark, data_dir))


def team_shot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's shot mix with the league baseline and the team's record."""
    return shooting.team_shot_profiles(
        _read_zone_splits(spark, data_dir),
        read_table(spark, data_dir, tables.TEAMS),
        read_table(spark, data_dir, tables.RAW_STANDINGS),
    )


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The qualified player-seasons with team, label and image links, in picker order."""
    players = shooting.qualified_players(_read_zone_splits(spark, data_dir))
    return shooting_views.list_players(
        players, read_table(spark, data_dir, tables.TEAMS)
    )


def player_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's zone percentages with league comparisons and percentile ranks."""
    return shooting_views.zone_profiles(_materialize_zone_metrics(spark, data_dir))


def zone_selection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each player's zones by volume and accuracy to show strengths and weaknesses."""
    percentages = shooting_views.format_zone_percentages(
        _compute_zones(spark, data_dir)
    )
    return shooting_views.classify_shot_selection(percentages)


def player_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used and most accurate zones for each qualified player-season."""
    return shooting_views.player_cards(player_zone_profiles(spark, data_dir))


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each qualified player with that season's MVP by zone."""
    zones = _materialize_zone_metrics(spark, data_dir)
    pairs = shooting_views.pair_with_winners(
        zones, read_table(spark, data_dir, tables.MVP_WINNERS)
    )
    return shooting_views.compare_players(
        shooting_views.format_zone_percentages(zones), pairs
    ).selectExpr(
        "league_id",
        "season_a AS season",
        "player_id_a",
        "zone",
        "player_id_b",
        "fg_pct_a",
        "fg_pct_b",
        "attempt_pct_a",
        "attempt_pct_b",
    )


def three_point_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's three-point attempt rate per season."""
    return shooting_views.three_point_trend(_compute_zones(spark, data_dir))


def fg_pct_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th and 95th percentiles of zone accuracy per league."""
    return shooting_views.accuracy_range(_compute_zones(spark, data_dir))


def approx_fg_pct_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spread of accuracy per season and zone, across all leagues."""
    return shooting.estimate_accuracy_spread(_compute_zones(spark, data_dir))


def approx_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shooters in each zone, per season and across all seasons."""
    return shooting.estimate_shooter_counts(_read_zone_splits(spark, data_dir))


def similar_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbors by shot mix in the same season, across leagues."""
    return neighbors.find_similar_shooters(
        shooting.build_shot_mixes(_compute_zones(spark, data_dir))
    )


def shot_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The qualified player-seasons of all leagues, grouped into five shooting styles."""
    return styles.cluster_shooting_styles(
        shooting.build_shot_mixes(_compute_zones(spark, data_dir))
    )


def _read_zone_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_fields.read_folder(spark, data_dir, tables.RAW_SHOT_ZONES)


def _compute_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return shooting.shooting_zones(_read_zone_splits(spark, data_dir))


def _materialize_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the zone metrics to avoid recomputation in views that read them repeatedly."""
    return materialize(_compute_zones(spark, data_dir).drop("player_name", "team_id"))
