"""Queries that parse landed API responses and load them into the raw tables."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import landing, records, schedule
from hoopmill.plans import backfill, game_loads, loads, screening, typed_fields
from hoopmill.plans.ingestion import run_ingestion
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse, read_table

_LINEAGE_COLUMNS = ("payload_id", "league_id", "season", "fetched_at")


def decode_result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode flat responses into cells paired with their headers, without assuming a schema."""
    payloads = _read_payloads(spark, data_dir)
    return landing.decode_cells(
        landing.parse_responses(payloads, numbers_as_written=True)
    )


def pack_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each landed row as valid JSON, replacing non-finite numbers with null."""
    payloads = _read_payloads(spark, data_dir)
    return landing.build_archive_rows(
        landing.parse_responses(payloads, numbers_as_written=True)
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit responses before loading to identify failed, malformed, empty and duplicate ones."""
    return landing.audit_responses(_read_responses(spark, data_dir))


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed row counts and requests to retry per league, season and endpoint."""
    return landing.summarize_requests(_read_responses(spark, data_dir))


def pair_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the home and away team rows of each landed game into a single record."""
    games = records.parse_paired_games(_read_responses(spark, data_dir))
    return games.drop("row_position", "raw_data")


def project_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed standings into typed records to preview the input to a load."""
    return _format_preview(records.standings(_read_responses(spark, data_dir)))


def project_playoff_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed playoff logs into typed team-game records with opponents resolved."""
    teams = read_table(spark, data_dir, tables.TEAMS)
    return _format_preview(
        records.playoff_games(_read_responses(spark, data_dir), teams)
    )


def project_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed player season stats into typed records without deduplicating."""
    return _format_preview(records.player_seasons(_read_responses(spark, data_dir)))


def project_team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed season-to-date team stats into typed records, including inactive teams."""
    return _format_preview(records.parse_team_seasons(_read_responses(spark, data_dir)))


def unpivot_shot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each landed shot-location row into six typed zone records."""
    return _format_preview(
        records.unpivot_zones(
            records.parse_shot_locations(_read_responses(spark, data_dir))
        )
    )


def season_window(
    spark: SparkSession, data_dir: str, days: int | None = None
) -> DataFrame:
    """Return each game response's backfill window: the full season or its last ``days`` days."""
    game_payloads = _read_payloads(spark, data_dir).filter(
        col("endpoint") == landing.GAME_SIDES
    )
    fetches = game_payloads.select(*_LINEAGE_COLUMNS).distinct()
    calendar = read_table(spark, data_dir, tables.SEASON_CALENDAR)
    windows = schedule.with_season_window(fetches, calendar, days=days)
    return windows.select(*_LINEAGE_COLUMNS, "window_start", "window_end")


def ingest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed game responses and return the raw games table."""
    return game_loads.load_games(*_prepare_dry_run(spark, data_dir)).stored.drop(
        "raw_data"
    )


def ingest_valid_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the landed games between active teams and return the raw games table."""
    warehouse, payloads = _prepare_dry_run(spark, data_dir)
    validated_games = screening.validate_landed_games(warehouse, payloads)
    return screening.load_admitted_games(warehouse, validated_games).drop("raw_data")


def ingest_recent_games(
    spark: SparkSession, data_dir: str, days_back: int = schedule.DAYS_BACK
) -> DataFrame:
    """Upsert recent games and return the inserted or updated rows."""
    load_result = game_loads.load_recent_games(
        *_prepare_dry_run(spark, data_dir), days_back
    )
    return load_result.written().drop("raw_data")


def ingest_historical_games(
    spark: SparkSession,
    data_dir: str,
    seasons: Collection[str] | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    days: int | None = schedule.CLOSING_DAYS,
) -> DataFrame:
    """Backfill each season's final days or the given date range and return the raw games table."""
    warehouse, payloads = _prepare_dry_run(spark, data_dir)
    load_result = backfill.backfill_games(
        warehouse, payloads, seasons, start_date, end_date, days
    )
    return load_result.stored.drop("raw_data")


def ingest_multiple_seasons(
    spark: SparkSession, data_dir: str, seasons: Collection[str] | None = None
) -> DataFrame:
    """Backfill full regular seasons and return a load report per league and season."""
    return backfill.backfill_games(*_prepare_dry_run(spark, data_dir), seasons).report()


def ingest_team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed snapshots of active teams and return the team snapshots table."""
    warehouse, payloads = _prepare_dry_run(spark, data_dir)
    loads.load_team_snapshots(warehouse, payloads)
    return warehouse.read(tables.RAW_TEAM_STATS).drop("game_id", "raw_data")


def run_full_ingestion(
    spark: SparkSession, data_dir: str, mode: str = "recent"
) -> DataFrame:
    """Load games and team snapshots in one job and return a load report per league."""
    return run_ingestion(*_prepare_dry_run(spark, data_dir), mode).report()


def ingest_standings(
    spark: SparkSession, data_dir: str, seasons: Collection[str] | None = None
) -> DataFrame:
    """Load the landed standings and return the updated table."""
    return loads.load_standings(*_prepare_dry_run(spark, data_dir), seasons).drop(
        "raw_data"
    )


def ingest_playoff_games(
    spark: SparkSession, data_dir: str, seasons: Collection[str] | None = None
) -> DataFrame:
    """Load the landed playoff logs and return the updated playoff games table."""
    return loads.load_playoff_games(*_prepare_dry_run(spark, data_dir), seasons).drop(
        "raw_data"
    )


def ingest_player_seasons(
    spark: SparkSession, data_dir: str, seasons: Collection[str] | None = None
) -> DataFrame:
    """Load the landed player season stats and return the updated table."""
    return loads.load_player_seasons(*_prepare_dry_run(spark, data_dir), seasons).drop(
        "raw_data"
    )


def ingest_shot_zones(
    spark: SparkSession, data_dir: str, seasons: Collection[str] | None = None
) -> DataFrame:
    """Load the landed shot locations and return the updated shot-zone splits."""
    return loads.load_shot_zones(*_prepare_dry_run(spark, data_dir), seasons).drop(
        "raw_data"
    )


def backfill_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed team ID and attempt columns after a backfill and subsequent loads."""
    warehouse, payloads = _prepare_dry_run(spark, data_dir)
    warehouse.replace_all(
        {table: warehouse.read(table) for table in typed_fields.TYPED_TABLES}
    )
    typed_fields.backfill(warehouse)
    loaders = (loads.load_shot_zones, loads.load_player_seasons)
    run_concurrently(
        spark, *[partial(loader, warehouse, payloads) for loader in loaders]
    )
    return typed_fields.read_stored_fields(warehouse)


def ingest_mvp_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each MVP's landed season stats with team wins, giving a reason if they are missing."""
    return loads.load_winner_lines(*_prepare_dry_run(spark, data_dir))


def ingest_league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh league averages from the landed player stats for seasons that have an MVP."""
    return loads.load_league_averages(*_prepare_dry_run(spark, data_dir)).drop(
        "min_minutes"
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.API_PAYLOADS)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_responses(_read_payloads(spark, data_dir))


def _format_preview(df: DataFrame) -> DataFrame:
    """Move the lineage columns to the front and drop ``endpoint`` and ``raw_data``."""
    leading_cols = [*_LINEAGE_COLUMNS, "row_position"]
    return df.select(
        *leading_cols, *df.drop(*leading_cols, "endpoint", "raw_data").columns
    )


def _prepare_dry_run(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    return Warehouse.scratch(spark, data_dir), _read_payloads(spark, data_dir)
