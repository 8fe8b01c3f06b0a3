"""Queries that run the streaming jobs to completion by replaying the stored input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopmill.sources import tables
from hoopmill.sources.scratch import new_scratch_path
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse, read_table
from hoopmill.streaming import analytics, games, monitoring
from hoopmill.streaming.runner import replay


def stream_game_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert games from a stream of all landed responses and return the raw games table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _run_stream_replay(warehouse, games.stream_games, data_dir, tables.API_PAYLOADS)
    return warehouse.read(tables.RAW_GAMES).drop("raw_data")


def stream_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses and return daily team form, updated after each micro-batch."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _run_stream_replay(
        warehouse, games.stream_team_stats, data_dir, tables.API_PAYLOADS
    )
    return warehouse.read(tables.TEAM_STATS)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw games and return the current record and form for each team-season."""
    warehouse = Warehouse.scratch(spark)
    _run_stream_replay(warehouse, games.stream_team_form, data_dir, tables.RAW_GAMES)
    return warehouse.read(games.CURRENT_FORM).drop("last_games")


def stream_zone_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed shot responses and return the league zone baselines."""
    warehouse = Warehouse.scratch(spark)
    _run_stream_replay(
        warehouse, analytics.stream_zone_baseline, data_dir, tables.API_PAYLOADS
    )
    return warehouse.read(tables.ZONE_BASELINE)


def stream_playoff_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all playoff games and return the top-seed outcomes."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.RAW_STANDINGS, read_table(spark, data_dir, tables.RAW_STANDINGS)
    )
    _run_stream_replay(
        warehouse, analytics.stream_playoff_upsets, data_dir, tables.RAW_PLAYOFF_GAMES
    )
    return warehouse.read(tables.PLAYOFF_UPSETS)


def stream_quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quality check history and return the daily failures for each check."""
    warehouse = Warehouse.scratch(spark)
    _run_stream_replay(
        warehouse, monitoring.stream_check_failures, data_dir, tables.CHECK_HISTORY
    )
    return warehouse.read(monitoring.DAILY_FAILURES)


def _run_stream_replay(
    warehouse: Warehouse,
    start_query: Callable[[Warehouse, DataFrame, str], StreamingQuery],
    data_dir: str,
    source: Table,
) -> None:
    stream = replay(warehouse.spark, data_dir, source)
    start_query(
        warehouse, stream, new_scratch_path(warehouse.spark, "stream")
    ).awaitTermination()
