"""Backfill games from past seasons and report a result for each season."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hoopmill.operators import schedule
from hoopmill.plans.common import parse_season_responses
from hoopmill.plans.game_loads import (
    AddWindow,
    GameLoad,
    SeasonResult,
    filter_game_payloads,
    store_games,
    parse_windowed_games,
)
from hoopmill.sources import tables
from hoopmill.sources.increments import filter_seasons, list_seasons
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


def backfill_games(
    warehouse: Warehouse,
    payloads: DataFrame,
    seasons: Collection[str] | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    days: int | None = None,
) -> GameLoad:
    """Backfill past seasons for a date range if given, else their last ``days`` days, else in full.

    All seasons are read in one pass and written in one commit. If that pass fails, they are retried
    individually so that a season with corrupt files is skipped without blocking the others.
    """
    add_window = partial(
        schedule.with_season_window,
        calendar=warehouse.read(tables.SEASON_CALENDAR),
        start_date=start_date,
        end_date=end_date,
        days=days,
    )
    game_payloads = filter_game_payloads(filter_seasons(payloads, seasons))
    seasons = list_seasons(game_payloads) if seasons is None else sorted(seasons)
    try:
        games, results = _read_seasons(game_payloads, seasons, add_window)
    except _SPARK_ERRORS:
        log.exception("reading all seasons at once failed; reading them one by one")
        game_payloads, games, results = _read_each_season(
            game_payloads, seasons, add_window
        )

    load = store_games(warehouse, game_payloads, games, tuple(results))
    for result in results:
        log.log(logging.ERROR if result.error else logging.INFO, "%s", result)
    log.info("backfill loaded %d games; success: %s", load.total_games, load.success)
    return load


def _read_seasons(
    game_payloads: DataFrame, seasons: list[str], add_window: AddWindow
) -> tuple[DataFrame, list[SeasonResult]]:
    """Return the parsed games and a result per season with its date window and game count."""
    game_payloads = filter_seasons(game_payloads, seasons)
    window_bounds = (
        add_window(game_payloads)
        .groupBy("season")
        .agg(F.min("window_start"), F.max("window_end"))
    )
    windows = {season: (start, end) for season, start, end in window_bounds.collect()}

    games = materialize(parse_windowed_games(game_payloads, add_window))
    distinct_game_count = expr("count(DISTINCT if(in_window, game_id, NULL))")
    game_counts = dict(games.groupBy("season").agg(distinct_game_count).collect())
    unreadable_seasons = _find_unreadable_seasons(
        game_payloads, set(seasons) - game_counts.keys()
    )
    results = [
        SeasonResult(
            season,
            *windows.get(season, (None, None)),
            games_loaded=game_counts.get(season, 0),
            error=(
                "no readable response has landed"
                if season in unreadable_seasons
                else None
            ),
        )
        for season in seasons
    ]
    return games, results


def _read_each_season(
    game_payloads: DataFrame, seasons: list[str], add_window: AddWindow
) -> tuple[DataFrame, DataFrame, list[SeasonResult]]:
    """Return the payloads and games of the readable seasons, plus a result for every season."""
    readable_seasons = []
    games, results = _read_seasons(game_payloads, [], add_window)
    for season in seasons:
        try:
            season_games, (result,) = _read_seasons(game_payloads, [season], add_window)
        except _SPARK_ERRORS as error:
            result = SeasonResult(season, error=str(error))
        else:
            readable_seasons.append(season)
            games = games.unionByName(season_games)
        results.append(result)
    return filter_seasons(game_payloads, readable_seasons), games, results


def _find_unreadable_seasons(
    game_payloads: DataFrame, empty_seasons: set[str]
) -> set[str]:
    """Return the seasons that have no games because none of their responses is readable."""
    if not empty_seasons:
        return set()
    readable_responses = parse_season_responses(game_payloads, empty_seasons).filter(
        "status IN ('ok', 'empty')"
    )
    return empty_seasons - set(list_seasons(readable_responses))
