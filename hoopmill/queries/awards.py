"""League averages, player efficiency and the most valuable players."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.operators import award_views, awards, progressions
from hoopmill.plans import typed_fields
from hoopmill.plans.analytics import build_analytics
from hoopmill.plans.award_forecast import forecast_awards
from hoopmill.plans.award_repair import repair_profiles
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse, read_table


def build_mvp_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of MVP winners with true shooting, team record and league context."""
    build = build_analytics(Warehouse.scratch(spark, data_dir), [tables.MVP_PROFILES])
    return build.tables[tables.MVP_PROFILES.name]


def repair_mvp_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the landed players and correcting winners by name changes each profile."""
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    return repair_profiles(Warehouse.scratch(spark, data_dir), payloads)


def league_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average per-game stats of rotation players for each league and season."""
    return awards.compute_league_averages(
        awards.add_shooting_stats(_read_player_seasons(spark, data_dir))
    )


def player_true_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, attempts and true shooting percentage for each player-season."""
    return awards.add_shooting_stats(_read_player_seasons(spark, data_dir)).select(
        "player_id", "season", "league_id", "points_per_game", "fga", "fta", "ts_pct"
    )


def player_progressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season-over-season change in scoring, efficiency and minutes."""
    return progressions.compute_season_changes(_read_player_seasons(spark, data_dir))


def mvp_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each MVP's stats, with percentiles among the league's winners."""
    winners = read_table(spark, data_dir, tables.MVP_WINNERS)
    standings = read_table(spark, data_dir, tables.RAW_STANDINGS)
    profiles = awards.mvp_profiles(
        winners, _read_player_seasons(spark, data_dir), standings
    )
    return award_views.mvp_board(
        profiles, winners, read_table(spark, data_dir, tables.TEAMS)
    )


def compare_mvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each MVP with the league's other winners and its average on five scaled metrics."""
    return award_views.compare_winners(mvp_board(spark, data_dir))


def mvp_era_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each MVP's scoring and efficiency, indexed to the league's earliest winner."""
    return award_views.era_index(mvp_board(spark, data_dir))


def mvp_league_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each MVP's percentiles among all rotation players in the same league and season."""
    winners = read_table(spark, data_dir, tables.MVP_WINNERS)
    return awards.compute_league_percentiles(
        winners, _read_player_seasons(spark, data_dir)
    )


def mvp_likelihood_model(
    spark: SparkSession, data_dir: str, first_scored_season: str = "2023-24"
) -> DataFrame:
    """Rank players in later seasons by MVP likelihood, using a model trained on earlier seasons."""
    return forecast_awards(
        Warehouse.scratch(spark, data_dir), first_scored_season
    ).ranking


def _read_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_fields.read_folder(spark, data_dir, tables.RAW_PLAYER_SEASONS)
