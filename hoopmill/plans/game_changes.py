"""Track which raw games have changed since each downstream table was last updated.

Every job that writes ``raw_games`` (a batch load, the stream or a purge) first logs the games it is
about to change in ``game_changes``, a regular table. Each of the :data:`DOWNSTREAM_TABLES` records
in its seal the ``raw_games`` version it reflects, so its backlog is the log entries after that
version. Reading an entry never removes it, so jobs can run in any order and be interrupted at any
point.

The seal of ``raw_games`` records the version from which the change log is complete. After an
unlogged change, such as an import, the backlog is unknown and downstream tables must be rebuilt.
"""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hoopmill.sources import tables
from hoopmill.sources.seals import Seal
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

DOWNSTREAM_TABLES = (tables.GAMES, tables.TEAM_STATS, tables.TEAM_FORM)


@dataclass(frozen=True)
class ChangeBacklog:
    """The changes to ``raw_games`` that a downstream table has not yet applied.

    Attributes:
        changes: The pending change log entries, or None if the log does not cover all changes.
        is_current: Whether the table is up to date.
        mark: The watermark to commit once the table has been updated or rebuilt.
    """

    changes: DataFrame | None
    is_current: bool
    mark: str


def position(warehouse: Warehouse, table: Table) -> int | None:
    """Return the ``raw_games`` version a table reflects, or None unless later changes are all logged."""
    applied_version = Seal.of(warehouse, table).claim
    if applied_version is None:
        return None
    pruned_version = Seal.of(warehouse, tables.GAME_CHANGES).last_claim or 0
    log_start_version = _change_log_start_version(Seal.of(warehouse, tables.RAW_GAMES))
    return (
        applied_version
        if applied_version >= max(pruned_version, log_start_version)
        else None
    )


def has_incremental_consumers(warehouse: Warehouse) -> bool:
    """Return whether any table can update from the change log. If not, writers can skip logging."""
    return any(position(warehouse, table) is not None for table in DOWNSTREAM_TABLES)


def log_changes(warehouse: Warehouse, changes: DataFrame) -> str:
    """Log the changes in the next ``raw_games`` commit, and return the watermark for that commit.

    If the commit never happens, the entries only cause redundant recomputation downstream.
    """
    raw_seal = Seal.of(warehouse, tables.RAW_GAMES)
    warehouse.append(
        tables.GAME_CHANGES,
        changes.withColumn("raw_version", lit(raw_seal.version + 1)),
    )
    return raw_seal.renewed(_change_log_start_version(raw_seal))


def get_current_watermark(warehouse: Warehouse, table: Table) -> str:
    """Return the watermark for a downstream table about to be computed from all of ``raw_games``.

    Raw games that are still read from a source folder have no version to refer to.
    """
    return Seal.of(warehouse, table).renewed(
        warehouse.version_number(tables.RAW_GAMES) or None
    )


def get_backlog(warehouse: Warehouse, table: Table) -> ChangeBacklog:
    """Return a downstream table's backlog. Call this before reading the raw games."""
    watermark = get_current_watermark(warehouse, table)
    applied_version = position(warehouse, table)
    if applied_version is None:
        return ChangeBacklog(None, False, watermark)
    changes = warehouse.read(tables.GAME_CHANGES).filter(
        col("raw_version") > applied_version
    )
    return ChangeBacklog(
        changes,
        applied_version == warehouse.version_number(tables.RAW_GAMES),
        watermark,
    )


def filter_relevant_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Return the changes that can affect a table. Only box scores depend on a game's source rows."""
    return changes if table is tables.TEAM_FORM else changes.filter("result_changed")


def prune_consumed_changes(warehouse: Warehouse) -> None:
    """Delete log entries that no table needs. A concurrent append defers this to the next run."""
    raw_version = warehouse.version_number(tables.RAW_GAMES)
    applied_versions = (position(warehouse, table) for table in DOWNSTREAM_TABLES)
    cutoff = min(filter(None, applied_versions), default=raw_version)
    log_seal = Seal.of(warehouse, tables.GAME_CHANGES)
    if log_seal.version > 0 and log_seal.claim != cutoff:
        with suppress(FileExistsError):
            warehouse.delete(
                tables.GAME_CHANGES,
                col("raw_version") <= cutoff,
                log_seal.renewed(cutoff),
            )


def _change_log_start_version(raw_seal: Seal) -> int:
    return raw_seal.version if raw_seal.claim is None else raw_seal.claim
