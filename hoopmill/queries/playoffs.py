"""Queries for playoff series and top-seed upsets."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.operators import playoff_views, playoffs
from hoopmill.plans.analytics import build_analytics
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse, read_table


def build_playoff_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each top seed's opponent and whether the seed made the conference finals."""
    build_result = build_analytics(
        Warehouse.scratch(spark, data_dir), [tables.PLAYOFF_UPSETS]
    )
    return build_result.tables[tables.PLAYOFF_UPSETS.name]


def top_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conference's top seed with its regular-season record."""
    standings = read_table(spark, data_dir, tables.RAW_STANDINGS)
    return playoffs.get_top_seeds(standings).drop("raw_data", "ingested_at")


def playoff_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each team's playoff games into rounds, with the record for each series."""
    return playoffs.playoff_rounds(
        read_table(spark, data_dir, tables.RAW_PLAYOFF_GAMES)
    )


def series_comebacks(
    spark: SparkSession, data_dir: str, min_deficit: int = 2
) -> DataFrame:
    """Find playoff series that a team won after trailing by at least ``min_deficit`` games."""
    games = read_table(spark, data_dir, tables.RAW_PLAYOFF_GAMES)
    return playoffs.series_comebacks(games, min_deficit)


def playoff_elimination_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the elimination chain from each playoff team to the last remaining team."""
    return playoffs.build_elimination_chains(playoff_rounds(spark, data_dir))


def unresolved_top_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top seeds whose outcome cannot be determined from the game logs, with the reason."""
    playoff_runs = playoffs.build_top_seed_runs(
        *_read_standings_and_games(spark, data_dir)
    )
    return playoffs.find_unresolved_playoff_runs(playoff_runs)


def audit_bracket_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first-round pairings that do not match the standings, e.g. due to play-in games."""
    return playoffs.find_irregular_pairings(*_read_standings_and_games(spark, data_dir))


def upset_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top seed's result with both teams, an upset flag and a text summary."""
    outcomes = playoffs.compute_top_seed_outcomes(
        *_read_standings_and_games(spark, data_dir)
    )
    return playoff_views.upset_board(
        outcomes, read_table(spark, data_dir, tables.TEAMS)
    )


def misreported_top_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eliminated top seeds the upset board omits or shows as finalists, with the reason."""
    outcomes = playoffs.compute_top_seed_outcomes(
        *_read_standings_and_games(spark, data_dir)
    )
    return playoff_views.find_misreported_seeds(
        outcomes, read_table(spark, data_dir, tables.TEAMS)
    )


def upset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each league's top seeds missed the conference finals."""
    teams = read_table(spark, data_dir, tables.TEAMS)
    return playoff_views.upset_summary(upset_board(spark, data_dir), teams)


def upsetting_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams that eliminated a top seed, by number of upsets."""
    return playoff_views.upsetting_teams(upset_board(spark, data_dir))


def upset_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-seed upset rate per league and season."""
    return playoff_views.upset_rates(upset_board(spark, data_dir), "season")


def upset_rate_by_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-seed upset rate per league and conference."""
    return playoff_views.upset_rates(upset_board(spark, data_dir), "conference")


def _read_standings_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, tables.RAW_STANDINGS),
        read_table(spark, data_dir, tables.RAW_PLAYOFF_GAMES),
    )
