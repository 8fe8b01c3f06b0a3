"""Data quality audits, cleanup jobs and monitoring queries."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import (
    audits,
    completeness,
    monitoring,
    playoffs,
    shooting,
    validation,
)
from hoopmill.operators.completeness import MAX_MISSING_RATIO, MIN_SEASON_GAMES
from hoopmill.operators.form import compute_daily_form
from hoopmill.operators.games import get_finished_games
from hoopmill.operators.refetch import MAX_GAP_DAYS
from hoopmill.plans import (
    dimensions,
    game_history,
    game_loads,
    maintenance,
    reconciliation,
    refresh,
    run_log,
    screening,
    typed_fields,
    upkeep,
)
from hoopmill.plans.analytics import TABLE_INPUTS, build_analytics
from hoopmill.plans.common import union_with_label
from hoopmill.plans.gate import enforce_gate
from hoopmill.plans.loads import load_standings
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse, read_table

# ID range of guest teams from exhibition games. Regular league teams have lower IDs.
FIRST_GUEST_ID = 9_000_000_001
LAST_GUEST_ID = 9_000_000_018

_KEYED_INPUTS = (
    tables.TEAMS,
    tables.MVP_WINNERS,
    tables.RAW_GAMES,
    tables.RAW_STANDINGS,
    tables.RAW_PLAYOFF_GAMES,
    tables.RAW_PLAYER_SEASONS,
    tables.RAW_SHOT_ZONES,
)


def analytics_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the analytics tables and return the eight logged quality checks per league."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_result = build_analytics(warehouse, leagues=warehouse.read(tables.TEAMS))
    return build_result.checks.drop("check_date", "check_details", "error_message")


def season_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts that the checks aggregate, to trace league failures to a season."""
    return build_analytics(Warehouse.scratch(spark, data_dir)).counts.drop("stamp")


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    since: str = "2025-01-06 00:00:00",
    enforce: bool = False,
) -> DataFrame:
    """Report whether each league failed a check since a given time; raise if so and ``enforce``."""
    checks = read_table(spark, data_dir, tables.CHECK_HISTORY)
    gate_results = monitoring.evaluate_quality_gate(
        checks, datetime.fromisoformat(since)
    )
    if enforce:
        enforce_gate(Warehouse.scratch(spark), gate_results)
    return gate_results


def record_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the run history and return the run log with each run's duration."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_log.record_runs(warehouse, read_table(spark, data_dir, tables.RUN_HISTORY))
    return warehouse.read(tables.RUN_LOG)


def run_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the checks logged during it, flagging successful runs with failed checks."""
    read = partial(read_table, spark, data_dir)
    return monitoring.match_checks_to_runs(
        read(tables.RUN_HISTORY), read(tables.CHECK_HISTORY)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed rows that violate the warehouse's not-null, key or length constraints."""
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    return screening.record_violations(Warehouse.scratch(spark, data_dir), payloads)


def check_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that dimension and raw tables have the non-null, unique keys that all jobs expect."""
    return union_with_label(
        {
            table.name: validation.summarize_key_violations(
                read_table(spark, data_dir, table), table.key
            )
            for table in _KEYED_INPUTS
        }
    )


def missing_data_report(
    spark: SparkSession, data_dir: str, max_missing: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Report empty raw tables and columns over the null ratio threshold per league and season."""
    return maintenance.report_missing_data(
        Warehouse.scratch(spark, data_dir), max_missing
    )


def season_coverage(
    spark: SparkSession, data_dir: str, min_games: int = MIN_SEASON_GAMES
) -> DataFrame:
    """Compare stored games with standings to find league seasons that need a backfill."""
    raw_games = read_table(spark, data_dir, tables.RAW_GAMES)
    standings = read_table(spark, data_dir, tables.RAW_STANDINGS)
    return completeness.season_coverage(raw_games, standings, min_games)


def backfill_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = "2025-01-27",
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """List the game requests needed to backfill known gaps, by league, season and date range."""
    return maintenance.plan_backfill(
        Warehouse.scratch(spark, data_dir), as_of, max_gap_days
    )


def implausible_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw games with an invalid status, score, team or season label, with the reason."""
    return validation.implausible_games(read_table(spark, data_dir, tables.RAW_GAMES))


def playoff_log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playoff games whose two team rows have conflicting opponents or results."""
    return validation.playoff_log_conflicts(
        read_table(spark, data_dir, tables.RAW_PLAYOFF_GAMES)
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by finding orphaned team IDs in processed and analytics data."""
    read = partial(read_table, spark, data_dir)
    games = get_finished_games(read(tables.RAW_GAMES))
    splits = typed_fields.read_folder(spark, data_dir, tables.RAW_SHOT_ZONES)
    zones = shooting.shooting_zones(splits)
    upsets = playoffs.compute_top_seed_outcomes(
        read(tables.RAW_STANDINGS), read(tables.RAW_PLAYOFF_GAMES)
    )
    foreign_keys = {
        tables.GAMES.name: (games, ["home_team_id", "away_team_id", "winner_id"]),
        tables.SHOOTING_ZONES.name: (zones, ["team_id"]),
        tables.PLAYOFF_UPSETS.name: (
            upsets,
            ["higher_seed_team_id", "lower_seed_team_id"],
        ),
        tables.MVP_WINNERS.name: (read(tables.MVP_WINNERS), ["team_id"]),
    }
    return validation.find_orphaned_team_ids(foreign_keys, read(tables.TEAMS))


def unknown_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team IDs in raw games that match no active team and report how much data is affected."""
    read = partial(read_table, spark, data_dir)
    return audits.find_unknown_teams(read(tables.RAW_GAMES), read(tables.TEAMS))


def same_day_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with multiple finished games on the same date."""
    read = partial(read_table, spark, data_dir)
    return audits.find_same_day_games(
        get_finished_games(read(tables.RAW_GAMES)), read(tables.TEAMS)
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game counts, dates, missing scores, invalid IDs and completeness per league."""
    read = partial(read_table, spark, data_dir)
    return audits.summarize_game_quality(read(tables.RAW_GAMES), read(tables.TEAMS))


def top_seed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conferences whose standings do not have exactly one top seed."""
    return audits.top_seed_conflicts(read_table(spark, data_dir, tables.RAW_STANDINGS))


def winners_without_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MVP winners with no matching standings row to supply their profile's team record."""
    read = partial(read_table, spark, data_dir)
    return audits.winners_without_standings(
        read(tables.MVP_WINNERS), read(tables.RAW_STANDINGS)
    )


def standings_vs_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the official standings with win-loss records computed from stored games."""
    read = partial(read_table, spark, data_dir)
    games = get_finished_games(read(tables.RAW_GAMES))
    return audits.standings_vs_games(read(tables.RAW_STANDINGS), games)


def snapshots_vs_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team snapshot with the record computed from games before the snapshot date."""
    read = partial(read_table, spark, data_dir)
    daily_form = compute_daily_form(get_finished_games(read(tables.RAW_GAMES)))
    return audits.compare_snapshots_to_form(read(tables.RAW_TEAM_STATS), daily_form)


def filter_valid_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each landed game as accepted if both teams are active and as rejected otherwise."""
    return _validate_games(spark, data_dir, id_range=None)


def filter_valid_teams(
    spark: SparkSession,
    data_dir: str,
    first_id: int = 1,
    last_id: int = FIRST_GUEST_ID - 1,
) -> DataFrame:
    """Flag each landed game as accepted if both team IDs are in range, without a teams lookup."""
    return _validate_games(spark, data_dir, (first_id, last_id))


def purge_impact(
    spark: SparkSession,
    data_dir: str,
    first_id: int = FIRST_GUEST_ID,
    last_id: int = LAST_GUEST_ID,
) -> DataFrame:
    """Preview a purge, returning each affected team-season's record before and after."""
    return maintenance.preview_purge(
        Warehouse.scratch(spark, data_dir), first_id, last_id
    )


def purge_invalid_teams(
    spark: SparkSession,
    data_dir: str,
    first_id: int = FIRST_GUEST_ID,
    last_id: int = LAST_GUEST_ID,
) -> DataFrame:
    """Purge a team ID range (guest teams by default) and report changes to the four tables."""
    warehouse = _create_warehouse_with_game_tables(spark, data_dir)
    return maintenance.purge_teams(warehouse, first_id, last_id, rebuild=True)


def purged_team_stats(
    spark: SparkSession,
    data_dir: str,
    first_id: int = FIRST_GUEST_ID,
    last_id: int = LAST_GUEST_ID,
) -> DataFrame:
    """Return daily form after a load followed by a purge, which must also process the new games."""
    warehouse = _create_warehouse_with_game_tables(spark, data_dir)
    game_loads.load_games(warehouse, read_table(spark, data_dir, tables.API_PAYLOADS))
    maintenance.purge_teams(warehouse, first_id, last_id)
    return warehouse.read(tables.TEAM_STATS)


def outdated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which derived tables and seasons are stale after loading games and standings."""
    warehouse = Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    maintenance.import_tables(
        warehouse, {tables.RAW_GAMES}.union(*TABLE_INPUTS.values())
    )
    builders = (game_history.rebuild_game_tables, build_analytics)
    run_concurrently(spark, *[partial(builder, warehouse) for builder in builders])
    loaders = (game_loads.load_games, load_standings)
    run_concurrently(
        spark, *[partial(loader, warehouse, payloads) for loader in loaders]
    )
    return upkeep.report(spark, upkeep.get_pending_changes(warehouse))


def reconcile_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and report stale data in the five derived tables after loads that skipped them."""
    warehouse = Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    builders = (game_history.rebuild_game_tables, build_analytics)
    run_concurrently(spark, *[partial(builder, warehouse) for builder in builders])
    loaders = (game_loads.load_games, refresh.load_all)
    run_concurrently(
        spark, *[partial(loader, warehouse, payloads) for loader in loaders]
    )
    return reconciliation.reconcile(warehouse)


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty warehouse's dimension tables and return each team with its MVP season count."""
    read = partial(read_table, spark, data_dir)
    return dimensions.replace_dimensions(
        Warehouse.scratch(spark), read(tables.TEAMS), read(tables.MVP_WINNERS)
    )


def reseed_mvp_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the IDs of manually entered MVP winners by matching on player name."""
    return dimensions.correct_winners(Warehouse.scratch(spark, data_dir))


def _create_warehouse_with_game_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse containing teams, raw and finished games and daily team form."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.replace_all(
        {table: warehouse.read(table) for table in (tables.TEAMS, tables.RAW_GAMES)}
    )
    game_history.rebuild_game_tables(warehouse)
    return warehouse


def _validate_games(
    spark: SparkSession, data_dir: str, id_range: tuple[int, int] | None
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    return screening.validate_landed_games(warehouse, payloads, id_range).select(
        "payload_id",
        "game_id",
        "league_id",
        "home_team_id",
        "away_team_id",
        "admitted",
        "reason",
    )
