"""Parse each endpoint's responses into typed records, ready to be merged into the raw tables.

Every record keeps its response's envelope, its ``row_position`` and its source row in ``raw_data``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from hoopmill.functions.cells import as_decimal, as_type, as_whole
from hoopmill.functions.text import is_away, opponent_abbreviation
from hoopmill.operators import landing
from hoopmill.operators.teams import get_active_teams
from hoopmill.sources import tables

# Court zones, in the order they appear in a shot-location row. The row starts with six player
# fields, followed by three fields per zone: made, attempted and field goal percentage.
ZONES = (
    "Restricted Area",
    "In The Paint (Non-RA)",
    "Mid-Range",
    "Left Corner 3",
    "Right Corner 3",
    "Above the Break 3",
)
PLAYER_ID_PLACE = 0
PLAYER_NAME_PLACE = 1
TEAM_ID_PLACE = 2
FIRST_ZONE_PLACE = 6

# Mappings from column name to API response header.
GAME_SIDE_HEADERS = {
    "game_id": "GAME_ID",
    "game_date": "GAME_DATE",
    "team_id": "TEAM_ID",
    "matchup": "MATCHUP",
    "pts": "PTS",
}
PLAYOFF_HEADERS = {**GAME_SIDE_HEADERS, "win_loss": "WL"}
STANDING_HEADERS = {
    "team_id": "TeamID",
    "conference": "Conference",
    "conference_rank": "PlayoffRank",
    "wins": "WINS",
    "losses": "LOSSES",
    "win_pct": "WinPCT",
    "games_back": "ConferenceGamesBack",
}
TEAM_SEASON_HEADERS = {
    "team_id": "TEAM_ID",
    "wins": "W",
    "losses": "L",
    "win_pct": "W_PCT",
    "points_per_game": "PTS",
    "opp_points_per_game": "OPP_PTS",
    "field_goal_pct": "FG_PCT",
    "three_point_pct": "FG3_PCT",
    "free_throw_pct": "FT_PCT",
    "rebounds_per_game": "REB",
    "assists_per_game": "AST",
}
PLAYER_SEASON_HEADERS = {
    "player_id": "PLAYER_ID",
    "player_name": "PLAYER_NAME",
    "team_id": "TEAM_ID",
    "games_played": "GP",
    "minutes_per_game": "MIN",
    "points_per_game": "PTS",
    "rebounds_per_game": "REB",
    "assists_per_game": "AST",
    "steals_per_game": "STL",
    "blocks_per_game": "BLK",
    "fga": "FGA",
    "fta": "FTA",
    "fg_pct": "FG_PCT",
    "three_pt_pct": "FG3_PCT",
    "ft_pct": "FT_PCT",
}


def parse_typed_rows(
    responses: DataFrame,
    endpoint: str,
    headers: Mapping[str, str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Explode a flat endpoint's responses into rows, with a typed column per entry of ``headers``.

    Header indexes are looked up once per response, not once per row.
    """
    indexed_responses = responses.filter(col("endpoint") == endpoint).withColumn(
        "places", array(*[landing.header_index(header) for header in headers.values()])
    )
    typed_columns = [
        as_type(expr(f"get(cells, places[{index}])"), column_types[column]).alias(
            column
        )
        for index, column in enumerate(headers)
    ]
    return landing.explode_response_rows(indexed_responses).select(
        *landing.ENVELOPE_COLUMNS, "row_position", "raw_data", *typed_columns
    )


def parse_paired_games(responses: DataFrame) -> DataFrame:
    """Combine the two team rows of each game in a response into one record.

    The last row for each side (home or away) is used, and games missing a side are dropped. A
    game's first row supplies its date, and the status is ``final`` if that row has nonzero points.
    ``raw_data`` holds each side's source row under ``team_<id>``.
    """
    sides = (
        _parse_game_sides(responses, landing.GAME_SIDES, GAME_SIDE_HEADERS)
        .dropna(subset=["matchup"])
        .withColumn("away", is_away(col("matchup")))
        .selectExpr(
            "*",
            "if(away, NULL, row_position) AS home_position",
            "if(away, row_position, NULL) AS away_position",
        )
    )
    games = sides.groupBy("payload_id", "game_id", *landing.REQUEST_COLUMNS).agg(
        expr("min(row_position) AS row_position"),
        expr("min_by(game_date, row_position) AS game_date"),
        expr("min_by(pts, row_position) AS first_pts"),
        expr("max_by(team_id, home_position) AS home_team_id"),
        expr("max_by(team_id, away_position) AS away_team_id"),
        expr("max_by(pts, home_position) AS home_team_score"),
        expr("max_by(pts, away_position) AS away_team_score"),
        expr("max_by(raw_data, home_position) AS home_row"),
        expr("max_by(raw_data, away_position) AS away_row"),
    )
    return games.dropna(subset=["home_team_id", "away_team_id"]).selectExpr(
        "payload_id",
        "game_id",
        "league_id",
        "game_date",
        "season",
        "home_team_id",
        "away_team_id",
        "home_team_score",
        "away_team_score",
        "if(first_pts <> 0, 'final', 'scheduled') AS game_status",
        "fetched_at",
        "row_position",
        """concat('{"team_', home_team_id, '":', home_row,
                  ',"team_', away_team_id, '":', away_row, '}') AS raw_data""",
    )


def standings(responses: DataFrame) -> DataFrame:
    """Parse one record per standings row. Ranks come from the league and are never recomputed."""
    return parse_typed_rows(
        responses, landing.STANDINGS, STANDING_HEADERS, tables.RAW_STANDINGS.columns
    ).dropna(subset=["team_id"])


def playoff_games(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Parse one record per team and playoff game, resolving the opponent from ``matchup``.

    If a defunct team shares its abbreviation with a later team, the higher id is used.
    """
    opponents = teams.groupBy("league_id", "team_abbr").agg(
        expr("max(team_id) AS opponent_team_id")
    )
    return (
        _parse_game_sides(responses, landing.PLAYOFF_LOGS, PLAYOFF_HEADERS)
        .withColumn("team_abbr", opponent_abbreviation(col("matchup")))
        .join(opponents, ["league_id", "team_abbr"], "left")
        .drop("team_abbr")
    )


def parse_team_seasons(responses: DataFrame) -> DataFrame:
    """Parse one record per row of season-to-date team stats."""
    return parse_typed_rows(
        responses,
        landing.TEAM_SEASONS,
        TEAM_SEASON_HEADERS,
        tables.RAW_TEAM_STATS.columns,
    )


def parse_team_snapshots(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Parse season-to-date stats for active teams, using the fetch date as ``stat_date``."""
    return (
        parse_team_seasons(responses)
        .join(get_active_teams(teams), "team_id", "left_semi")
        .selectExpr(
            "*",
            "string(NULL) AS game_id",
            "date(fetched_at) AS stat_date",
            "fetched_at AS ingested_at",
        )
    )


def player_seasons(responses: DataFrame) -> DataFrame:
    """Parse one record per row of per-game player stats. Team id 0 (no team) becomes null."""
    column_types = {
        **tables.RAW_PLAYER_SEASONS.columns,
        "fga": tables.TENTHS,
        "fta": tables.TENTHS,
    }
    unavailable_columns = {
        column: lit(None).cast(column_types[column])
        for column in ("player_efficiency_rating", "win_shares")
    }
    return (
        parse_typed_rows(
            responses, landing.PLAYER_SEASONS, PLAYER_SEASON_HEADERS, column_types
        )
        .dropna(subset=["player_id"])
        .withColumns({"team_id": expr("nullif(team_id, 0)"), **unavailable_columns})
    )


def parse_shot_locations(responses: DataFrame) -> DataFrame:
    """Parse one wide-format record per shot-location row, as input to :func:`unpivot_zones`."""
    rows = landing.explode_response_rows(
        responses.filter(col("endpoint") == landing.SHOT_LOCATIONS)
    )
    return rows.select(
        *landing.ENVELOPE_COLUMNS,
        "row_position",
        "raw_data",
        "cells",
        as_whole(get("cells", PLAYER_ID_PLACE)).alias("player_id"),
        get("cells", PLAYER_NAME_PLACE).alias("player_name"),
    ).dropna(subset=["player_id"])


def unpivot_zones(shot_locations: DataFrame) -> DataFrame:
    """Unpivot each row into six records, one per zone in :data:`ZONES`, keeping null values."""
    zones = shot_locations.select(
        "*", posexplode(lit(list(ZONES))).alias("zone_index", "zone")
    )
    zone_offset = col("zone_index") * 3 + FIRST_ZONE_PLACE
    return zones.withColumns(
        {
            "fgm": as_whole(get("cells", zone_offset), "int"),
            "fga": as_whole(get("cells", zone_offset + 1), "int"),
            "fg_pct": as_decimal(get("cells", zone_offset + 2), tables.FRACTION),
        }
    ).drop("cells", "zone_index")


def _parse_game_sides(
    responses: DataFrame, endpoint: str, headers: Mapping[str, str]
) -> DataFrame:
    sides = parse_typed_rows(
        responses, endpoint, headers, tables.RAW_PLAYOFF_GAMES.columns
    )
    return sides.dropna(subset=["game_id", "game_date", "team_id"])
