"""Warehouse maintenance jobs: import, schema migration, missing data reports and team purges."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from hoopmill.concurrency import run_concurrently
from hoopmill.operators.completeness import MAX_MISSING_RATIO, profile_missing_values
from hoopmill.operators.purging import has_team_in_range, compute_purge_impact
from hoopmill.operators.refetch import MAX_GAP_DAYS, build_refetch_requests
from hoopmill.plans import game_changes, purge_archive, typed_fields
from hoopmill.plans.common import count_rows_by_table, union_with_label
from hoopmill.plans.form_update import catch_up
from hoopmill.plans.game_history import rebuild_team_stats
from hoopmill.sources import tables
from hoopmill.sources.seals import Seal
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

_KEYED_RAW_TABLES = (
    tables.RAW_GAMES,
    tables.RAW_STANDINGS,
    tables.RAW_PLAYOFF_GAMES,
    tables.RAW_PLAYER_SEASONS,
    tables.RAW_SHOT_ZONES,
)


def import_tables(
    warehouse: Warehouse, only: Collection[Table] | None = None
) -> dict[str, DataFrame]:
    """Import every table that is still read from the source directory, except the API payloads.

    Typed fields are populated during the import, so an imported table needs no backfill. ``only``
    limits the import to the given tables.
    """
    default_tables = [
        table for table in tables.all_tables() if table is not tables.API_PAYLOADS
    ]
    external_tables = list(
        filter(warehouse.borrows, default_tables if only is None else only)
    )
    table_dfs, markers = {}, {}
    for table in external_tables:
        if typed_table := typed_fields.TYPED_TABLES.get(table):
            table_dfs[typed_table] = typed_fields.filled(
                table, warehouse.read(typed_table)
            )
            markers[typed_table] = Seal.of(warehouse, table).renewed([])
        else:
            table_dfs[table] = warehouse.read(table)
    warehouse.replace_all(table_dfs, marks=markers)
    return {table.name: warehouse.read(table) for table in external_tables}


def migrate_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Add missing schema columns to stored tables and return them for each altered table."""
    added = {
        table.name: warehouse.add_missing_columns(table)
        for table in tables.all_tables()
    }
    return {name: columns for name, columns in added.items() if columns}


def report_missing_data(
    warehouse: Warehouse, max_missing: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Overwrite and return ``missing_data_report``, profiling the five keyed raw tables."""
    raw_dfs = {table: warehouse.read(table) for table in _KEYED_RAW_TABLES}
    return warehouse.replace(
        tables.MISSING_DATA, profile_missing_values(raw_dfs, max_missing)
    )


def plan_backfill(
    warehouse: Warehouse, as_of: date | str, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Overwrite ``backfill_requests`` with the game requests to resend, and return it."""
    input_dfs = map(
        warehouse.read, (tables.RAW_GAMES, tables.RAW_STANDINGS, tables.SEASON_CALENDAR)
    )
    requests = build_refetch_requests(*input_dfs, as_of, max_gap_days)
    return warehouse.replace(tables.BACKFILL_REQUESTS, requests)


def preview_purge(warehouse: Warehouse, first_id: int, last_id: int) -> DataFrame:
    """Return the records that :func:`purge_teams` would change, without writing anything."""
    raw_games = warehouse.read(tables.RAW_GAMES)
    teams = warehouse.read(tables.TEAMS)
    return compute_purge_impact(raw_games, teams, first_id, last_id)


def purge_teams(
    warehouse: Warehouse, first_id: int, last_id: int, rebuild: bool = False
) -> DataFrame:
    """Delete a range of team ids and their games, and recompute form for the remaining teams.

    Returns the before, deleted and after row counts for each of the four tables. Any other pending
    raw game changes are also applied to the derived tables. Only the purged teams and their
    opponents are recomputed, starting from the first deleted game, unless ``rebuild`` requests a
    full rebuild of ``team_stats``. The purge is idempotent, so an interrupted run can be retried.
    The teams and raw games are copied to the :mod:`.purge_archive` before deletion.
    """
    team_filter = col("team_id").between(first_id, last_id)
    game_filter = has_team_in_range(first_id, last_id)
    delete_conditions = {
        tables.TEAMS: team_filter,
        tables.RAW_GAMES: game_filter,
        tables.GAMES: game_filter,
        tables.TEAM_STATS: team_filter,
    }
    counts_before = {
        table.name: warehouse.read(table).select(
            count("*").alias("rows_before"), count_if(condition).alias("rows_deleted")
        )
        for table, condition in delete_conditions.items()
    }

    purge_archive.archive_team_range(warehouse, first_id, last_id)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.delete, tables.TEAMS, team_filter),
        partial(_delete_raw_games, warehouse, game_filter),
    )
    if warehouse.has(tables.GAMES):
        catch_up(warehouse, tables.GAMES)
    if rebuild:
        rebuild_team_stats(warehouse)
    else:
        catch_up(warehouse, tables.TEAM_STATS)
    if warehouse.has(tables.TEAM_FORM):
        catch_up(warehouse, tables.TEAM_FORM)
    game_changes.prune_consumed_changes(warehouse)

    row_counts = count_rows_by_table(
        {table.name: warehouse.read(table) for table in delete_conditions}
    )
    counts_after = row_counts.withColumnRenamed("row_count", "rows_after")
    return union_with_label(counts_before).join(counts_after, "table_name")


def _delete_raw_games(warehouse: Warehouse, condition: Column) -> None:
    marker = None
    if game_changes.has_incremental_consumers(warehouse):
        games_to_delete = warehouse.read(tables.RAW_GAMES).filter(condition)
        marker = game_changes.log_changes(
            warehouse, games_to_delete.withColumn("result_changed", lit(True))
        )
    warehouse.delete(tables.RAW_GAMES, condition, marker)
