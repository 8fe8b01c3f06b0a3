"""Detect which derived tables are stale relative to their inputs, and refresh only those.

The freshness check reads only commit markers and the game change log, without scanning any raw or
derived table. It is cheap enough to run before every use of the tables, regardless of their size.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from hoopmill.concurrency import run_concurrently
from hoopmill.plans import analytics, form_update, freshness, game_changes, game_history
from hoopmill.sources import tables
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

# Maps each season whose inputs have changed to the number of changed games, if the change log
# provides it. None instead of a mapping means that any season may have changed.
PendingChanges = dict[str, int | None] | None

_INPUTS = {
    tables.COMPLETE_GAMES: game_history.RAW_GAME_TABLES,
    tables.PLAYOFF_FORM: game_history.RAW_GAME_TABLES,
    **analytics.TABLE_INPUTS,
}
_REPORT_SCHEMA = "table_name string, state string, season string, changed_games bigint"


def get_pending_changes(warehouse: Warehouse) -> dict[Table, PendingChanges]:
    """Return the pending changes for each existing game, form and analytics table."""
    derived_tables = filter(warehouse.has, (*game_changes.DOWNSTREAM_TABLES, *_INPUTS))
    return {
        table: _get_table_pending_changes(warehouse, table) for table in derived_tables
    }


def get_stale_tables(pending_changes: Mapping[Table, PendingChanges]) -> list[Table]:
    """Return the tables that are not known to be up to date."""
    return [table for table, seasons in pending_changes.items() if seasons != {}]


def report(
    spark: SparkSession, pending_changes: Mapping[Table, PendingChanges]
) -> DataFrame:
    """Report each table's ``state``: ``current``, ``unknown`` or ``outdated`` (a row per season)."""
    rows = []
    for table, seasons in pending_changes.items():
        if seasons:
            rows += [
                (table.name, "outdated", *entry) for entry in sorted(seasons.items())
            ]
        else:
            rows.append(
                (table.name, "unknown" if seasons is None else "current", None, None)
            )
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def refresh_stale_tables(warehouse: Warehouse) -> dict[Table, PendingChanges]:
    """Refresh stale tables to match a full rebuild, and return the changes that were pending.

    No table is created, and up-to-date tables are not rewritten. Quality checks are logged for
    rebuilt analytics. Each table commits independently, so an interrupted run can be retried.
    """
    pending_changes = get_pending_changes(warehouse)
    stale_tables = get_stale_tables(pending_changes)
    # Even unaffected tables must advance their watermark, or the change log cannot be pruned.
    consumers = [
        table for table in game_changes.DOWNSTREAM_TABLES if table in pending_changes
    ]
    tasks = [partial(form_update.catch_up, warehouse, table) for table in consumers]
    if stale_analytics := [
        table for table in analytics.ANALYTICS_TABLES if table in stale_tables
    ]:
        tasks.append(
            partial(
                analytics.build_analytics, warehouse, stale_analytics, changed_only=True
            )
        )
    if tables.PLAYOFF_FORM in stale_tables:
        tasks.append(partial(game_history.rebuild_playoff_form, warehouse))
    elif tables.COMPLETE_GAMES in stale_tables:
        tasks.append(partial(game_history.rebuild_complete_games, warehouse))
    run_concurrently(warehouse.spark, *tasks)
    game_changes.prune_consumed_changes(warehouse)
    return pending_changes


def _get_table_pending_changes(warehouse: Warehouse, table: Table) -> PendingChanges:
    if table in _INPUTS:
        seasons = freshness.lag(warehouse, table, _INPUTS[table]).seasons
        return None if seasons is None else dict.fromkeys(seasons)
    backlog = game_changes.get_backlog(warehouse, table)
    if backlog.is_current:
        return {}
    if backlog.changes is None:
        return None
    changes = game_changes.filter_relevant_changes(table, backlog.changes)
    return dict(changes.groupBy("season").agg(count_distinct("game_id")).collect())
