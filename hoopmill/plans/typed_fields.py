"""Typed columns for the few values that the builds need from the stored source rows.

``raw_data`` is the widest column of the two largest tables and the only source of a shooter's team
and a player's attempts. Every load extracts these into typed columns, and a one-off backfill does
so for older rows. A table's commit marker (``Seal``) lists the seasons still to be backfilled. For
those seasons, and after a write by any writer unaware of the typed columns, readers fall back to
parsing ``raw_data``, with identical results.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hoopmill.concurrency import run_concurrently
from hoopmill.operators.source_fields import parse_attempts, parse_team_id
from hoopmill.sources import tables
from hoopmill.sources.increments import LastWriteWins, list_seasons
from hoopmill.sources.inputs import find_input
from hoopmill.sources.seals import Seal
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

SEASONS_PER_COMMIT = 5

_FIELD_TYPES = {
    tables.RAW_SHOT_ZONES: {"team_id": "bigint"},
    tables.RAW_PLAYER_SEASONS: {
        "fga_per_game": tables.TENTHS,
        "fta_per_game": tables.TENTHS,
    },
}
_PARSERS = {
    tables.RAW_SHOT_ZONES: parse_team_id,
    tables.RAW_PLAYER_SEASONS: parse_attempts,
}

# The stored schema of each raw table. ``filled_by`` is ``load`` or ``backfill``.
TYPED_TABLES = {
    table: replace(
        table,
        columns={**table.columns, **fields, "filled_by": "string"},
        optional=(*fields, "filled_by"),
    )
    for table, fields in _FIELD_TYPES.items()
}


def read(
    warehouse: Warehouse, table: Table, seasons: Collection[str] | None = None
) -> DataFrame:
    """Read like ``warehouse.read``, with typed fields instead of ``raw_data`` if populated."""
    if table not in TYPED_TABLES or not _is_backfilled(warehouse, table, seasons):
        return warehouse.read(table, seasons)
    return warehouse.read(TYPED_TABLES[table], seasons).drop("raw_data", "filled_by")


def read_folder(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read like ``read_table``, with typed fields (see :func:`read`) if given a warehouse root."""
    warehouse = Warehouse(spark, data_dir)
    if find_input(spark, data_dir, table) or not warehouse.holds(table):
        return read_table(spark, data_dir, table)
    return read(warehouse, table)


def load(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    merge: Callable[..., DataFrame],
    rule: LastWriteWins | None = None,
) -> None:
    """Write ``merge(stored, incoming, typed_table)``, where ``incoming`` has the typed fields.

    The first load imports the whole table, so it also backfills the existing rows. ``rule`` is
    passed to ``Warehouse.update``.
    """
    typed_table = TYPED_TABLES[table]
    current_marker = Seal.of(warehouse, table)

    def apply_merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return merge(stored, updates, typed_table)

    new_marker = current_marker.renewed(
        [] if current_marker.version == 0 else get_seasons_to_backfill(warehouse, table)
    )
    tagged_df = incoming.withColumn("filled_by", lit("load"))
    warehouse.update(
        typed_table,
        tagged_df,
        apply_merge,
        new_marker,
        complete=partial(filled, table),
        rule=rule,
    )


def backfill(
    warehouse: Warehouse, seasons_per_commit: int = SEASONS_PER_COMMIT
) -> dict[str, list[str]]:
    """Backfill the typed fields of both tables and return the rewritten seasons by table.

    Seasons are processed newest first, and each commit records those remaining. An interrupted
    backfill keeps its progress, loads can run before it resumes, and rerunning a completed backfill
    is a no-op.
    """
    if seasons_per_commit < 1:
        raise ValueError("seasons_per_commit must be at least 1")

    def backfill_table(table: Table) -> list[str]:
        completed = []
        while pending := get_seasons_to_backfill(warehouse, table):
            remaining = pending[:-seasons_per_commit]
            batch = pending[-seasons_per_commit:]
            marker = Seal.of(warehouse, table).renewed(remaining)
            warehouse.rewrite(
                TYPED_TABLES[table], partial(filled, table), batch, marker
            )
            log.info(
                "filled the typed fields of %s in %s", table.name, ", ".join(batch)
            )
            completed = batch + completed
        return completed

    seasons = run_concurrently(
        warehouse.spark, *[partial(backfill_table, table) for table in TYPED_TABLES]
    )
    return {
        table.name: completed
        for table, completed in zip(TYPED_TABLES, seasons, strict=True)
    }


def filled(table: Table, rows: DataFrame) -> DataFrame:
    """Populate the typed fields of ``TYPED_TABLES[table]`` rows by parsing ``raw_data``.

    A row keeps ``filled_by = 'load'`` only if its stored values match the parsed values.
    """
    fields_struct = f"struct({', '.join(_FIELD_TYPES[table])})"
    parsed = _PARSERS[table](rows.selectExpr("*", f"{fields_struct} AS former"))
    filled_by = expr(
        f"if(filled_by = 'load' AND former = {fields_struct}, 'load', 'backfill')"
    )
    return parsed.withColumn("filled_by", filled_by).drop("former")


def get_seasons_to_backfill(warehouse: Warehouse, table: Table) -> list[str]:
    """Return the sorted seasons whose typed fields may be missing or stale."""
    if (pending := Seal.of(warehouse, table).claim) is not None:
        return pending
    fingerprints = warehouse.season_stamps(table)
    return (
        list_seasons(warehouse.read(table))
        if fingerprints is None
        else sorted(fingerprints)
    )


def read_stored_fields(warehouse: Warehouse) -> DataFrame:
    """Return every row's typed fields as stored. Player-season rows use the zone ``all``."""
    splits, players = (
        warehouse.read(typed_table).withColumn("table_name", lit(typed_table.name))
        for typed_table in TYPED_TABLES.values()
    )
    combined = splits.unionByName(
        players.withColumn("zone", lit("all")), allowMissingColumns=True
    )
    fields = [name for field_types in _FIELD_TYPES.values() for name in field_types]
    return combined.select(
        "table_name", *tables.RAW_SHOT_ZONES.key, "league_id", *fields, "filled_by"
    )


def _is_backfilled(
    warehouse: Warehouse, table: Table, seasons: Collection[str] | None
) -> bool:
    spark = warehouse.spark
    source_dir = warehouse.source_dir
    if warehouse.borrows(table) and find_input(spark, source_dir, table) is None:
        warehouse = Warehouse(spark, source_dir)
    pending = Seal.of(warehouse, table).claim
    return pending is not None and not any(
        seasons is None or season in seasons for season in pending
    )
