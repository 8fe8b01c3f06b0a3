"""Queries for game results, schedules and team form."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import (
    form,
    games,
    matchups,
    outlook,
    ratings,
    schedule,
    streaks,
    teams,
)
from hoopmill.plans import form_update, game_history, game_loads, loads
from hoopmill.queries import ingestion
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse, read_table


def process_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finished games table with each game's winner, margin and total score."""
    warehouse = Warehouse.scratch(spark, data_dir)
    game_history.update_games(warehouse)
    return warehouse.read(tables.GAMES)


def reprocess_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed responses and report row-level changes to an existing finished games table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    game_history.update_games(warehouse)
    game_loads.load_games(warehouse, read_table(spark, data_dir, tables.API_PAYLOADS))
    return game_history.update_games(warehouse)


def incremental_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all finished games after a load, recomputing and flagging only the changed games."""
    warehouse = Warehouse.scratch(spark, data_dir)
    game_loads.materialize_raw_games(warehouse)
    game_history.update_games(warehouse)
    game_loads.load_games(warehouse, read_table(spark, data_dir, tables.API_PAYLOADS))
    changed = form_update.catch_up(warehouse, tables.GAMES).selectExpr(
        "game_id", "true AS changed"
    )
    return (
        warehouse.read(tables.GAMES)
        .join(changed, "game_id", "left")
        .fillna({"changed": False})
    )


def build_complete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine finished regular-season and playoff games, including those only in playoff logs."""
    return game_history.rebuild_complete_games(
        _create_warehouse_with_games_and_logs(spark, data_dir)
    )


def playoff_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record and form per playoff day, alongside its regular-season stats."""
    return game_history.rebuild_playoff_form(
        _create_warehouse_with_games_and_logs(spark, data_dir)
    )


def calculate_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record, rolling scoring, splits and recent form after each game day."""
    return game_history.rebuild_team_stats(Warehouse.scratch(spark, data_dir))


def build_team_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily team form with box-score stats so consumers need not parse game JSON."""
    return game_history.rebuild_team_form(Warehouse.scratch(spark, data_dir))


def incremental_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed games, recompute form for affected teams only and report row-level changes."""
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    return form_update.update_team_stats(
        Warehouse.scratch(spark, data_dir), payloads
    ).changes()


def game_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full game pipeline on the landed games and return the daily team form."""
    warehouse = Warehouse.scratch(spark, data_dir)
    game_history.refresh_game_history(
        warehouse, read_table(spark, data_dir, tables.API_PAYLOADS)
    )
    return warehouse.read(tables.TEAM_STATS)


def games_in_range(
    spark: SparkSession,
    data_dir: str,
    season: str = "2023-24",
    start_date: date | str = "2023-12-01",
    end_date: date | str = "2024-01-31",
) -> DataFrame:
    """Return a season's games between two dates, across all leagues."""
    raw_games = read_table(spark, data_dir, tables.RAW_GAMES)
    return schedule.games_in_range(raw_games, season, start_date, end_date)


def games_near_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = "2025-01-27",
    days_back: int = schedule.DAYS_BACK,
    days_ahead: int = schedule.DAYS_AHEAD,
) -> DataFrame:
    """Return games near ``as_of`` with team names, by default a week back and a month ahead."""
    return schedule.games_near_date(
        read_table(spark, data_dir, tables.RAW_GAMES),
        read_table(spark, data_dir, tables.TEAMS),
        as_of,
        days_back,
        days_ahead,
    )


def active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active teams (those tracked in snapshots), ordered by team ID."""
    return teams.get_active_teams(read_table(spark, data_dir, tables.TEAMS)).orderBy(
        "team_id"
    )


def team_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each finished game into one row for the home team and one for the away team."""
    return games.explode_team_games(_read_finished_games(spark, data_dir))


def season_game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate finished games by league and season, with mean total score and mean margin."""
    return games.summarize_games_by_season(_read_finished_games(spark, data_dir))


def games_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all finished games into a single summary row."""
    return games.summarize_all_games(_read_finished_games(spark, data_dir))


def season_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily team form by league and season."""
    return form.summarize_form_by_season(
        form.compute_daily_form(_read_finished_games(spark, data_dir))
    )


def latest_team_stats(
    spark: SparkSession, data_dir: str, limit: int = 10, team_id: int | None = None
) -> DataFrame:
    """Return each team's latest form rows with its name, flagging the most recent overall."""
    daily_form = form.compute_daily_form(_read_finished_games(spark, data_dir))
    return form.get_latest_form(
        daily_form, read_table(spark, data_dir, tables.TEAMS), limit, team_id
    )


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning and losing streaks and current streak per season."""
    return streaks.compute_win_streaks(_read_finished_games(spark, data_dir))


def team_rolling_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-game rolling shooting, rebound, assist and turnover stats per team and day."""
    return form.compute_rolling_box_stats(read_table(spark, data_dir, tables.RAW_GAMES))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted scoring margin as a cross-check on seeding."""
    return ratings.compute_strength_ratings(_read_finished_games(spark, data_dir))


def head_to_head_records(
    spark: SparkSession, data_dir: str, lookback: int = matchups.RECENT_MEETINGS
) -> DataFrame:
    """Compute head-to-head records per team pair, overall and for the last ``lookback`` games."""
    return matchups.compute_head_to_head(
        _read_finished_games(spark, data_dir), lookback
    )


def home_court_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate and home-to-away points ratio per league and season."""
    return matchups.compute_home_advantage(_read_finished_games(spark, data_dir))


def back_to_back_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and scoring by league, season and rest days to show back-to-back impact."""
    return matchups.compute_rest_splits(_read_finished_games(spark, data_dir))


def expected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and points-based expected wins per team-season, with close-game stats."""
    return outlook.expected_wins(_read_finished_games(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opponents' win rate against other teams for each team-season."""
    return outlook.compute_schedule_strength(_read_finished_games(spark, data_dir))


def pregame_form(
    spark: SparkSession, data_dir: str, min_games: int = outlook.MIN_GAMES
) -> DataFrame:
    """Compute both teams' form and rest as of the day before each played or scheduled game."""
    return outlook.pregame_form(
        read_table(spark, data_dir, tables.RAW_GAMES), min_games
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all score and status changes introduced by refetching games."""
    landed_games = ingestion.pair_team_games(spark, data_dir)
    return games.score_corrections(
        read_table(spark, data_dir, tables.RAW_GAMES), landed_games
    )


def _create_warehouse_with_games_and_logs(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    loaders = (game_loads.load_games, loads.store_playoff_games)
    run_concurrently(
        spark, *[partial(loader, warehouse, payloads) for loader in loaders]
    )
    return warehouse


def _read_finished_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.get_finished_games(read_table(spark, data_dir, tables.RAW_GAMES))
