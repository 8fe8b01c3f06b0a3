"""Rebuild the three analytics tables from the raw tables, then run and log data quality checks."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import audits, awards, checks, playoffs, shooting
from hoopmill.operators.monitoring import to_utc_timestamp_ntz
from hoopmill.plans import freshness, typed_fields
from hoopmill.plans.season_counts import get_current_counts, get_table_sizes
from hoopmill.sources import tables
from hoopmill.sources.increments import is_in_seasons
from hoopmill.sources.scratch import materialize
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Upstream tables of each analytics table. An output season depends only on the same input season.
TABLE_INPUTS = {
    tables.SHOOTING_ZONES: (tables.RAW_SHOT_ZONES,),
    tables.PLAYOFF_UPSETS: (tables.RAW_STANDINGS, tables.RAW_PLAYOFF_GAMES),
    tables.MVP_PROFILES: (
        tables.MVP_WINNERS,
        tables.RAW_PLAYER_SEASONS,
        tables.RAW_STANDINGS,
    ),
}
ANALYTICS_TABLES = tuple(TABLE_INPUTS)

TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class AnalyticsBuild:
    """The result of an analytics build, as read back from the warehouse.

    Attributes:
        tables: The rebuilt tables by name.
        counts: The ``season_counts`` rows for these tables and any others that were counted.
        checks: The check log rows written by this build.
        seasons: The recomputed seasons by table name, or None for a full rebuild.
    """

    tables: dict[str, DataFrame]
    counts: DataFrame
    checks: DataFrame
    seasons: dict[str, Collection[str] | None]

    def sizes(self) -> DataFrame:
        """Return row counts per built table, league and season."""
        sizes = get_table_sizes(self.counts, "rows_built")
        return sizes.filter(sizes["table_name"].isin(*self.tables))

    def report(self) -> DataFrame:
        """Return :meth:`sizes` with a ``rebuilt`` flag marking the seasons that were recomputed."""
        is_rebuilt = lit(False)
        for name, seasons in self.seasons.items():
            season_filter = lit(True) if seasons is None else is_in_seasons(seasons)
            is_rebuilt |= (col("table_name") == name) & season_filter
        return self.sizes().withColumn("rebuilt", is_rebuilt)


def build_analytics(
    warehouse: Warehouse,
    only: Sequence[Table] = ANALYTICS_TABLES,
    seasons: Collection[str] | None = None,
    leagues: DataFrame | None = None,
    counted: Collection[Table] = (),
    changed_only: bool = False,
) -> AnalyticsBuild:
    """Overwrite the analytics tables and append their check results to the check log.

    A failed check does not remove rows; enforcement is left to the quality gate. Top seeds without
    an outcome are written to ``unresolved_top_seeds``, and winners whose team has no standings row
    to ``winners_without_standings``.

    Args:
        only: The tables to rebuild.
        seasons: The seasons to rebuild. An existing table keeps its other seasons, whose files are
            not read. The checks still cover the whole table.
        leagues: Passed to :func:`run_and_log_checks`, as is ``counted``.
        changed_only: Rebuild only the seasons whose inputs were written by any job since the
            table's last build. Falls back to ``seasons`` when that is unknown.
    """

    def rebuild_table(table: Table) -> Collection[str] | None:
        lag = freshness.lag(warehouse, table, TABLE_INPUTS[table])
        target_seasons = seasons if warehouse.has(table) else None
        if changed_only and lag.is_known:
            target_seasons = lag.seasons
        log.info(
            "building %s in the seasons: %s",
            table.name,
            "all" if target_seasons is None else target_seasons,
        )
        if target_seasons != []:
            outputs = derive_analytics_table(
                table, partial(typed_fields.read, warehouse, seasons=target_seasons)
            )
            # Commit the main table last: its commit marker also covers its unresolved-rows table.
            outputs[table] = outputs.pop(table)
            warehouse.replace_all(
                outputs, target_seasons, {table: lag.mark_after(target_seasons)}
            )
        return target_seasons

    rebuilt_seasons = run_concurrently(
        warehouse.spark, *[partial(rebuild_table, table) for table in only]
    )
    built_tables = {table.name: warehouse.read(table) for table in only}
    counts, check_results = run_and_log_checks(warehouse, only, leagues, counted)
    return AnalyticsBuild(
        built_tables,
        counts,
        check_results,
        dict(zip(built_tables, rebuilt_seasons, strict=True)),
    )


def run_and_log_checks(
    warehouse: Warehouse,
    only: Sequence[Table] = ANALYTICS_TABLES,
    leagues: DataFrame | None = None,
    counted: Collection[Table] = (),
) -> tuple[DataFrame, DataFrame]:
    """Run checks on entire analytics tables and return the season counts and the logged results.

    Only seasons that have changed since they were last counted are read.

    Args:
        leagues: A DataFrame with the ``league_id`` values to check. By default, a table is checked
            for the leagues that have or should have rows in it.
        counted: Additional tables to include in the counts.
    """
    input_tables = [source for table in only for source in checks.CHECK_INPUTS[table]]
    counts = get_current_counts(warehouse, [*input_tables, *counted])
    results = checks.evaluate_checks(counts, checks.get_suites(*only), leagues)
    timestamped_results = results.withColumn(
        "check_date", to_utc_timestamp_ntz(datetime.now(UTC))
    )
    return counts, warehouse.append(tables.CHECK_LOG, timestamped_results)


def derive_analytics_table(table: Table, read: TableReader) -> dict[Table, DataFrame]:
    """Compute an analytics table and, if it has one, its companion table of unresolved rows."""
    derivations = {
        tables.SHOOTING_ZONES: _derive_shooting_zones,
        tables.PLAYOFF_UPSETS: _derive_playoff_upsets,
        tables.MVP_PROFILES: _derive_mvp_profiles,
    }
    return derivations[table](read)


def _derive_shooting_zones(read: TableReader) -> dict[Table, DataFrame]:
    splits = read(tables.RAW_SHOT_ZONES)
    return {tables.SHOOTING_ZONES: shooting.shooting_zones(splits, prefilter=True)}


def _derive_playoff_upsets(read: TableReader) -> dict[Table, DataFrame]:
    standings = read(tables.RAW_STANDINGS)
    playoff_runs = materialize(
        playoffs.build_top_seed_runs(standings, read(tables.RAW_PLAYOFF_GAMES))
    )
    return {
        tables.PLAYOFF_UPSETS: playoffs.compute_playoff_run_outcomes(
            playoff_runs, standings
        ),
        tables.UNRESOLVED_TOP_SEEDS: playoffs.find_unresolved_playoff_runs(
            playoff_runs
        ),
    }


def _derive_mvp_profiles(read: TableReader) -> dict[Table, DataFrame]:
    winners = read(tables.MVP_WINNERS)
    standings = read(tables.RAW_STANDINGS)
    players = read(tables.RAW_PLAYER_SEASONS)
    return {
        tables.MVP_PROFILES: awards.mvp_profiles(winners, players, standings),
        tables.WINNERS_WITHOUT_STANDINGS: audits.winners_without_standings(
            winners, standings
        ),
    }
