"""Load landed standings, playoff, team and player responses into the raw tables.

Malformed responses and rows without a key are skipped; ``landing.audit_responses`` and
``validation.constraint_violations`` report them. All loads are idempotent except for the team
snapshots, which are appended.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from hoopmill.concurrency import run_concurrently
from hoopmill.functions.cells import as_whole
from hoopmill.operators import awards, landing, records
from hoopmill.operators.keys import LEAGUE_SEASON, PLAYER_SEASON
from hoopmill.operators.merge import (
    NOT_OLDER_CONDITION,
    keep_newest,
    get_latest_records,
    upsert,
)
from hoopmill.operators.source_fields import ATTEMPT_COLUMNS
from hoopmill.operators.teams import get_active_teams
from hoopmill.plans import typed_fields
from hoopmill.plans.common import parse_season_responses, upsert_into
from hoopmill.sources import tables
from hoopmill.sources.increments import LastWriteWins, filter_seasons
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse


class NoActiveTeamsError(Exception):
    """Raised when the team dimension is empty or has only inactive teams."""


def load_standings(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> DataFrame:
    """Upsert the landed conference standings and return the stored table."""
    landed = records.standings(parse_season_responses(payloads, seasons))
    return _upsert_latest_records(warehouse, tables.RAW_STANDINGS, landed)


def load_playoff_games(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> DataFrame:
    """Upsert the landed playoff logs, with opponents resolved, and return the stored table."""
    store_playoff_games(warehouse, payloads, seasons)
    return warehouse.read(tables.RAW_PLAYOFF_GAMES)


def store_playoff_games(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> list[str] | None:
    """Like :func:`load_playoff_games`, but return the seasons written, or None for all seasons.

    An existing game keeps its stored season, so the result can include unrequested seasons.
    """
    table = tables.RAW_PLAYOFF_GAMES
    landed = records.playoff_games(
        parse_season_responses(payloads, seasons), warehouse.read(tables.TEAMS)
    )
    return warehouse.update(table, landed, partial(_merge_records, table=table))


def load_player_seasons(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> DataFrame:
    """Upsert each player's landed season stats and return the stored table.

    Attempts are also stored as typed columns, so downstream builds need not parse the source row.
    """
    table = tables.RAW_PLAYER_SEASONS
    player_stats = records.player_seasons(parse_season_responses(payloads, seasons))
    player_stats = player_stats.withColumnsRenamed(ATTEMPT_COLUMNS)
    typed_fields.load(
        warehouse,
        table,
        player_stats,
        _merge_records,
        LastWriteWins(landing.LANDING_ORDER),
    )
    return warehouse.read(table)


def load_shot_zones(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> DataFrame:
    """Upsert the landed shot zones and return the stored table.

    Each shot-location record is unpivoted into six zone rows with a typed ``team_id``.
    """
    table = tables.RAW_SHOT_ZONES
    shot_locations = records.parse_shot_locations(
        parse_season_responses(payloads, seasons)
    )
    shot_locations = shot_locations.withColumn(
        "team_id", as_whole(get("cells", records.TEAM_ID_PLACE))
    )
    zones = records.unpivot_zones(shot_locations)
    rule = LastWriteWins(landing.LANDING_ORDER, together=PLAYER_SEASON)
    typed_fields.load(
        warehouse, table, zones, partial(keep_newest, together=PLAYER_SEASON), rule
    )
    return warehouse.read(table)


def load_team_snapshots(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Append the landed season-to-date stats of active teams and return the appended rows."""
    teams = warehouse.read(tables.TEAMS)
    if get_active_teams(teams).isEmpty():
        raise NoActiveTeamsError(
            "no team is active; install the teams before loading snapshots"
        )
    landed = records.parse_team_snapshots(parse_season_responses(payloads), teams)
    return warehouse.append(tables.RAW_TEAM_STATS, landed)


def load_winner_lines(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> DataFrame:
    """Upsert each award winner's landed season stats, and return every winner with a ``status``.

    Fetched seasons that have no winner are skipped and recorded in ``seasons_without_winner``, where
    they remain until a later run fetches them again and finds a winner.
    """
    payloads = filter_seasons(payloads, seasons)
    winners = filter_seasons(warehouse.read(tables.MVP_WINNERS), seasons)
    winner_stats = materialize(
        awards.get_landed_winner_stats(parse_season_responses(payloads), winners)
    )
    player_payloads = payloads.filter(col("endpoint") == landing.PLAYER_SEASONS)
    fetched_seasons = player_payloads.select(*LEAGUE_SEASON).distinct()
    skipped_seasons = fetched_seasons.join(winners, LEAGUE_SEASON, "left_anti")
    run_concurrently(
        warehouse.spark,
        partial(
            _upsert_latest_records,
            warehouse,
            tables.RAW_MVP_SEASONS,
            winner_stats.filter("status = 'ok'"),
        ),
        partial(
            warehouse.replace_groups,
            {tables.SEASONS_WITHOUT_WINNER: skipped_seasons},
            fetched_seasons,
        ),
    )
    return winner_stats.selectExpr(
        "league_id",
        "season",
        "player_id",
        "status",
        "player_name",
        "team_id",
        "games_played",
        "points_per_game",
        "rebounds_per_game",
        "assists_per_game",
        "team_wins",
    )


def load_league_averages(
    warehouse: Warehouse,
    payloads: DataFrame,
    seasons: Collection[str] | None = None,
    min_minutes: float = awards.MIN_MINUTES,
) -> DataFrame:
    """Upsert the league averages of the seasons that have a winner and return the stored table."""
    averages = awards.refresh_league_averages(
        parse_season_responses(payloads, seasons),
        typed_fields.read(warehouse, tables.RAW_PLAYER_SEASONS, seasons),
        warehouse.read(tables.MVP_WINNERS),
        min_minutes,
    )
    return upsert_into(warehouse, tables.LEAGUE_AVERAGES, averages)


def _merge_records(
    stored: DataFrame, landed: DataFrame, table: tables.Table
) -> DataFrame:
    """Upsert the latest record for each key. The deduplication and the join share one shuffle."""
    return upsert(stored, get_latest_records(landed, table), table, NOT_OLDER_CONDITION)


def _upsert_latest_records(
    warehouse: Warehouse, table: tables.Table, landed: DataFrame
) -> DataFrame:
    return upsert_into(
        warehouse, table, get_latest_records(landed, table), NOT_OLDER_CONDITION
    )
