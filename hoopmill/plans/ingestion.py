"""Daily ingestion job: load games (in one of three modes) and team snapshots concurrently."""

import inspect
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import schedule
from hoopmill.plans.backfill import backfill_games
from hoopmill.plans.common import union_with_label
from hoopmill.plans.game_loads import GameLoad, load_recent_games
from hoopmill.plans.loads import load_team_snapshots
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GAME_MODES: dict[str, Callable[..., GameLoad]] = {
    "recent": load_recent_games,
    "historical": partial(backfill_games, days=schedule.CLOSING_DAYS),
    "multi-season": backfill_games,
}


@dataclass(frozen=True)
class IngestionResult:
    """The outcome of each load in :func:`run_ingestion`: its result, or the exception it raised."""

    warehouse: Warehouse
    payloads: DataFrame
    games: GameLoad | Exception
    snapshots: DataFrame | Exception

    @property
    def errors(self) -> list[Exception]:
        """The exceptions raised by the loads."""
        return [
            result
            for result in (self.games, self.snapshots)
            if isinstance(result, Exception)
        ]

    @property
    def failures(self) -> list[str]:
        """An error message for each failed load and each failed backfill season."""
        season_results = () if isinstance(self.games, Exception) else self.games.seasons
        return [
            *(f"{type(error).__name__}: {error}" for error in self.errors),
            *(
                f"season {result.season}: {result.error}"
                for result in season_results
                if result.error
            ),
        ]

    @property
    def success(self) -> bool:
        """Whether both loads completed without failures."""
        return not self.failures

    def report(self) -> DataFrame:
        """Return both loads' row counts per league with a payload. Raises any load errors."""
        if self.errors:
            raise ExceptionGroup("ingestion failed", self.errors)
        rows_by_kind = {
            "payload": self.payloads,
            "fetched": self.games.fetched.filter("in_window"),
            "appended": self.snapshots,
            "stored": self.warehouse.read(tables.RAW_TEAM_STATS),
        }
        league_ids_by_kind = {
            kind: df.select("league_id") for kind, df in rows_by_kind.items()
        }
        return (
            union_with_label(league_ids_by_kind, "kind")
            .unionByName(self.games.written().selectExpr("action AS kind", "league_id"))
            .groupBy("league_id")
            .agg(
                expr("bool_or(kind = 'payload') AS requested"),
                expr("count_if(kind = 'fetched') AS games_fetched"),
                expr("count_if(kind = 'inserted') AS games_inserted"),
                expr("count_if(kind = 'updated') AS games_updated"),
                expr("count_if(kind = 'appended') AS stats_inserted"),
                expr("count_if(kind = 'stored') AS stats_stored"),
            )
            .filter("requested")
            .drop("requested")
        )


def run_ingestion(
    warehouse: Warehouse, payloads: DataFrame, mode: str = "recent", **options: object
) -> IngestionResult:
    """Load games and team snapshots, passing ``options`` to the :data:`GAME_MODES` loader.

    The loads write to different tables, so each runs even if the other fails.
    """
    # Fail fast on unsupported options: they are a caller error, not a load failure.
    inspect.signature(GAME_MODES[mode]).bind(warehouse, payloads, **options)
    games, snapshots = run_concurrently(
        warehouse.spark,
        partial(_try_load, GAME_MODES[mode], warehouse, payloads, **options),
        partial(_try_load, load_team_snapshots, warehouse, payloads),
    )
    return IngestionResult(warehouse, payloads, games, snapshots)


def _try_load(load: Callable, *arguments: object, **options: object) -> object:
    try:
        return load(*arguments, **options)
    except Exception as error:
        log.exception("a load failed")
        return error
