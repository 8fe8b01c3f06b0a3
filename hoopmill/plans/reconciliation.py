"""Detect and repair rows in the derived tables that no longer match the raw tables.

Reconciliation does not rely on the changes that jobs report. It recomputes a table, compares every
row and writes only the differences, so partitions with no stale rows are not rewritten.

Each verified season is recorded in ``reconciled_seasons`` with the fingerprints of its own files
and its input files. Later runs skip the season until any writer replaces one of those files.
"""

import json
import logging
from collections.abc import Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hoopmill.concurrency import run_concurrently
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.merge import diff_table_versions
from hoopmill.plans import analytics, game_changes, typed_fields
from hoopmill.plans.common import union_with_label
from hoopmill.plans.freshness import State, lag
from hoopmill.plans.game_history import derive_from_raw_games
from hoopmill.plans.season_counts import get_table_sizes
from hoopmill.sources import tables
from hoopmill.sources.increments import filter_seasons
from hoopmill.sources.scratch import materialize
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Upstream tables of each derived table.
INPUTS = {
    tables.GAMES: (tables.RAW_GAMES,),
    tables.TEAM_STATS: (tables.RAW_GAMES,),
    **analytics.TABLE_INPUTS,
}
_DISCREPANCY_TYPES = ("missing", "orphaned", "outdated")


def reconcile(warehouse: Warehouse, recheck: bool = False) -> DataFrame:
    """Repair the five derived tables so that each exactly matches a full rebuild.

    Returns the ``missing``, ``orphaned``, ``outdated`` and ``unchanged`` row counts, a ``stale``
    flag and ``rows_after`` for each table, league and season. Quality checks on the analytics
    tables are logged for all leagues. An interrupted run can be retried.

    Args:
        recheck: Compare every season, including those unchanged since they were last verified.
            This is needed after an upgrade that changes how a table is computed.
    """
    state_table = tables.RECONCILED_SEASONS
    verified = set()
    if warehouse.holds(state_table) and not recheck:
        verified = set(map(tuple, warehouse.read(state_table).collect()))

    tasks = [partial(_reconcile_table, warehouse, table, verified) for table in INPUTS]
    diffs, entries = zip(*run_concurrently(warehouse.spark, *tasks), strict=True)
    game_changes.prune_consumed_changes(warehouse)
    teams = warehouse.read(tables.TEAMS)
    counts, _ = analytics.run_and_log_checks(warehouse, leagues=teams, counted=INPUTS)

    rows = [
        dict(zip(state_table.columns, entry, strict=True))
        for table_entries in entries
        for entry in table_entries
    ]
    arrow_table = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(state_table.columns, pa.string()))
    )
    warehouse.replace(
        state_table, warehouse.spark.createDataFrame(arrow_table).coalesce(1)
    )
    discrepancies = union_with_label(
        {
            table.name: diff.select(*LEAGUE_SEASON, *_DISCREPANCY_TYPES)
            for table, diff in zip(INPUTS, diffs)
        }
    )
    return _build_report(discrepancies, get_table_sizes(counts, "rows_after"))


def _reconcile_table(
    warehouse: Warehouse, table: Table, verified: Collection[tuple]
) -> tuple[DataFrame, list[tuple]]:
    """Repair one table and return its diff and its new ``reconciled_seasons`` entries."""
    if table in game_changes.DOWNSTREAM_TABLES:
        markers = {table: game_changes.get_current_watermark(warehouse, table)}
    else:
        markers = {table: lag(warehouse, table, INPUTS[table]).mark_after()}
    input_states = [State.of(warehouse, source) for source in INPUTS[table]]
    entries = _entries(table, [*input_states, State.of(warehouse, table)])
    unverified = [entry[1] for entry in entries if entry not in verified]
    seasons = unverified if len(unverified) < len(entries) else None
    log.info(
        "comparing %s in the seasons: %s",
        table.name,
        "all" if seasons is None else seasons,
    )

    recomputed = _recompute_seasons(warehouse, table, seasons)
    join_keys = list(dict.fromkeys([*table.key, *LEAGUE_SEASON]))
    diff = materialize(
        diff_table_versions(
            warehouse.read(table, seasons), recomputed.pop(table), table, join_keys
        )
    )
    if seasons != []:
        warehouse.replace_all(recomputed, seasons)
    warehouse.replace_groups(
        {table: diff.filter("is_wanted")}, diff.select(*join_keys), markers
    )
    return diff, _entries(table, [*input_states, State.of(warehouse, table)])


def _recompute_seasons(
    warehouse: Warehouse, table: Table, seasons: list[str] | None
) -> dict[Table, DataFrame]:
    """Recompute the given seasons of a table and of its unresolved records table, if any."""
    if table in analytics.ANALYTICS_TABLES:
        return analytics.derive_analytics_table(
            table, partial(typed_fields.read, warehouse, seasons=seasons)
        )
    input_seasons = None if seasons and table is tables.TEAM_STATS else seasons
    df = derive_from_raw_games(table, warehouse.read(tables.RAW_GAMES, input_seasons))
    return {table: filter_seasons(df, seasons)}


def _entries(table: Table, states: list[State]) -> list[tuple]:
    """Return each season's dependency state, or [] if any table is not stored in this warehouse."""
    if not all(state.version for state in states) or states[-1].stamps is None:
        return []
    seasons = sorted({season for state in states for season in state.stamps or ()})
    if table is tables.TEAM_STATS:
        # Seasons can conflict on overlapping dates, so a change in one can affect any other.
        states = [State(states[0].version, None), states[1]]
    return [
        (table.name, season, json.dumps([state.at(season) for state in states]))
        for season in seasons
    ]


def _build_report(discrepancies: DataFrame, row_counts: DataFrame) -> DataFrame:
    derived_counts = row_counts.filter(
        col("table_name").isin([table.name for table in INPUTS])
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*_DISCREPANCY_TYPES, "rows_after")
    ]
    return (
        discrepancies.unionByName(derived_counts, allowMissingColumns=True)
        .groupBy("table_name", *LEAGUE_SEASON)
        .agg(*totals)
        .selectExpr(
            "table_name",
            *LEAGUE_SEASON,
            *_DISCREPANCY_TYPES,
            "rows_after - missing - outdated AS unchanged",
            "missing + orphaned + outdated > 0 AS stale",
            "rows_after",
        )
    )
