"""Build the finished games and daily team form tables from the raw games."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from hoopmill.operators.complete_games import (
    complete_games,
    pair_playoff_logs,
    find_unpaired_rows,
)
from hoopmill.operators.form import (
    compute_form_with_box_stats,
    compute_daily_form,
    playoff_form,
)
from hoopmill.operators.games import get_finished_games
from hoopmill.operators.merge import upsert
from hoopmill.plans import freshness, game_changes
from hoopmill.plans.common import count_rows_by_table
from hoopmill.plans.game_loads import load_games
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.seals import Seal
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SCORE_CHANGED_CONDITION = (
    "new.home_score <> old.home_score OR new.away_score <> old.away_score"
)
RAW_GAME_TABLES = (tables.RAW_GAMES, tables.RAW_PLAYOFF_GAMES)


def derive_from_raw_games(table: Table, raw_games: DataFrame) -> DataFrame:
    """Compute the rows of ``games``, ``team_stats`` or ``team_form`` from the raw games."""
    if table is tables.TEAM_FORM:
        return compute_form_with_box_stats(raw_games)
    games = get_finished_games(raw_games)
    return games if table is tables.GAMES else compute_daily_form(games)


def update_games(
    warehouse: Warehouse, seasons: Collection[str] | None = None
) -> DataFrame:
    """Upsert the finished raw games into ``games``, and return its rows with their ``action``.

    Games are never deleted: one whose score was withdrawn keeps its old values and is ``retained``.
    The result is therefore only guaranteed to match the raw games if the table started empty.
    A game's season never changes, so the update can be limited to the given ``seasons``.
    """
    is_rebuild = seasons is None and not warehouse.has(tables.GAMES)
    watermark = (
        game_changes.get_current_watermark(warehouse, tables.GAMES)
        if is_rebuild
        else None
    )
    incoming = get_finished_games(warehouse.read(tables.RAW_GAMES, seasons))
    merged = upsert(
        warehouse.read(tables.GAMES, seasons),
        incoming,
        tables.GAMES,
        _SCORE_CHANGED_CONDITION,
    )
    warehouse.replace(tables.GAMES, merged, seasons, watermark)
    return merged


def rebuild_team_stats(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``team_stats`` from ``games``, or from the raw games if ``games`` does not exist.

    The table inherits any backlog from ``games``, so the next update brings both up to date.
    """
    if not warehouse.has(tables.GAMES):
        rebuild_game_tables(warehouse, [tables.TEAM_STATS])
        return warehouse.read(tables.TEAM_STATS)
    applied_version = game_changes.position(warehouse, tables.GAMES)
    watermark = Seal.of(warehouse, tables.TEAM_STATS).renewed(applied_version)
    return warehouse.replace(
        tables.TEAM_STATS,
        compute_daily_form(warehouse.read(tables.GAMES)),
        mark=watermark,
    )


def rebuild_team_form(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return ``team_form``, the daily form with box-score statistics."""
    rebuild_game_tables(warehouse, [tables.TEAM_FORM])
    return warehouse.read(tables.TEAM_FORM)


def rebuild_game_tables(
    warehouse: Warehouse, only: Collection[Table] = (tables.GAMES, tables.TEAM_STATS)
) -> None:
    """Fully rebuild the given tables from the raw games, which removes withdrawn scores."""
    watermarks = {
        table: game_changes.get_current_watermark(warehouse, table) for table in only
    }
    raw_games = warehouse.read(tables.RAW_GAMES)
    rows_by_table = {table: derive_from_raw_games(table, raw_games) for table in only}
    warehouse.replace_all(rows_by_table, marks=watermarks)
    game_changes.prune_consumed_changes(warehouse)


def rebuild_complete_games(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return ``complete_games``: the finished games plus those from the playoff logs.

    Log rows that cannot be paired into games overwrite ``unpaired_playoff_rows``.
    """
    watermark = freshness.lag(
        warehouse, tables.COMPLETE_GAMES, RAW_GAME_TABLES
    ).mark_after()
    raw_games, playoff_games = map(warehouse.read, RAW_GAME_TABLES)
    paired_logs = materialize(pair_playoff_logs(playoff_games))
    warehouse.replace_all(
        {
            tables.UNPAIRED_PLAYOFF_ROWS: find_unpaired_rows(
                raw_games, paired_logs, playoff_games
            ),
            tables.COMPLETE_GAMES: complete_games(raw_games, paired_logs),
        },
        marks={tables.COMPLETE_GAMES: watermark},
    )
    return warehouse.read(tables.COMPLETE_GAMES)


def rebuild_playoff_form(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return ``playoff_form``, first rebuilding ``complete_games`` if it may be stale.

    A game and its log can have different seasons, so a change in any season triggers that rebuild.
    """
    watermark = freshness.lag(
        warehouse, tables.PLAYOFF_FORM, RAW_GAME_TABLES
    ).mark_after()
    if freshness.lag(warehouse, tables.COMPLETE_GAMES, RAW_GAME_TABLES).seasons != []:
        rebuild_complete_games(warehouse)
    games = warehouse.read(tables.COMPLETE_GAMES)
    return warehouse.replace(tables.PLAYOFF_FORM, playoff_form(games), mark=watermark)


def refresh_game_history(warehouse: Warehouse, payloads: DataFrame) -> dict[str, int]:
    """Load the landed games, rebuild the derived tables and return each table's row count.

    Every stage is idempotent, so an interrupted refresh can safely be rerun.
    """
    load_games(warehouse, payloads)
    rebuild_game_tables(warehouse)
    refreshed = (tables.RAW_GAMES, tables.GAMES, tables.TEAM_STATS)
    row_counts = dict(
        count_rows_by_table(
            {table.name: warehouse.read(table) for table in refreshed}
        ).collect()
    )
    log.info("game history refreshed: %s", row_counts)
    return row_counts
