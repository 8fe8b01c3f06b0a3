"""Tests for parsing endpoint responses into typed records."""

import json
from decimal import Decimal

import pytest

from hoopmill.operators import landing, records
from hoopmill.sources import tables
from tests.builders import (
    GAME_HEADERS,
    day,
    flat_body,
    payload,
    shots_payload,
    team,
    values,
)

HOME = "AAA vs. BBB"
AWAY = "BBB @ AAA"
DATE = "2023-11-01"
HOME_AWAY_COLUMNS = (
    "home_team_id",
    "home_team_score",
    "away_team_id",
    "away_team_score",
)


@pytest.fixture
def respond(frame):
    def build_responses(endpoint, headers, *row_sets):
        bodies = [flat_body(headers, rows) for rows in row_sets]
        payloads = [
            payload(payload_id, endpoint, body)
            for payload_id, body in enumerate(bodies)
        ]
        return landing.parse_responses(frame(tables.API_PAYLOADS, payloads))

    return build_responses


def test_pairing_requires_home_and_away_rows_and_derives_status_from_first_row(respond):
    sides_by_game = {
        "001": [(1, HOME, 110), (2, AWAY, 100)],
        "002": [(1, AWAY, 90)],
        "003": [(1, AWAY, 90), (2, AWAY, 95)],
        "004": [(1, HOME, 0), (2, AWAY, 2)],
        "005": [(1, HOME, 99), (2, AWAY, None)],
        "006": [(2, AWAY, "NaN"), (1, HOME, 99)],
    }
    rows = [
        [game_id, DATE, *side]
        for game_id, sides in sides_by_game.items()
        for side in sides
    ]
    games = records.parse_paired_games(respond(landing.GAME_SIDES, GAME_HEADERS, rows))
    assert values(games, "game_id", *HOME_AWAY_COLUMNS, "game_status") == [
        ("001", 1, 110, 2, 100, "final"),
        ("004", 1, 0, 2, 2, "scheduled"),
        ("005", 1, 99, 2, None, "final"),
        ("006", 1, 99, 2, None, "scheduled"),
    ]


def test_keeps_last_row_per_side_and_stores_it_in_raw_data(respond):
    rows = [
        ["001", "never", 9, HOME, 1],
        ["001", DATE, 1, HOME, 110],
        ["001", "2023-11-02", 2, AWAY, 100],
        ["001", "2023-11-03", 3, HOME, None],
        ["001", DATE, None, AWAY, 5],
    ]
    (game,) = records.parse_paired_games(
        respond(landing.GAME_SIDES, GAME_HEADERS, rows)
    ).collect()
    assert [game[name] for name in HOME_AWAY_COLUMNS] == [3, None, 2, 100]
    assert (game.game_date, game.game_status) == (day(1), "final")
    raw_data = json.loads(game.raw_data)
    assert {side: row["PTS"] for side, row in raw_data.items()} == {
        "team_3": None,
        "team_2": "100",
    }


def test_does_not_pair_rows_across_responses(respond):
    row_sets = [["001", DATE, 1, HOME, 110]], [["001", DATE, 2, AWAY, 100]]
    assert records.parse_paired_games(
        respond(landing.GAME_SIDES, GAME_HEADERS, *row_sets)
    ).isEmpty()


def test_handles_reordered_duplicate_and_missing_headers(respond):
    headers = ["WINS", "wins", "TeamID", "WINS"]
    responses = respond(
        landing.STANDINGS, headers, [[50, 1, 7.0, 2], [50, 1], [9, 9, "8"]]
    )
    assert values(records.standings(responses), "team_id", "wins", "losses") == [
        (7, 50, None),
        (8, 9, None),
    ]


def test_opponent_abbreviation_resolves_to_newest_team_in_same_league(respond, frame):
    teams = [
        team(2, "BBB"),
        team(5, "BBB", is_active=False),
        team(9, "BBB", league_id=2),
    ]
    matchups = [HOME, "AAA vs. bbb", "AAA - BBB"]
    rows = [
        [str(game_id), DATE, 1, matchup, 1] for game_id, matchup in enumerate(matchups)
    ]
    responses = respond(landing.PLAYOFF_LOGS, GAME_HEADERS, rows)
    games = records.playoff_games(responses, frame(tables.TEAMS, teams))
    assert values(games, "game_id", "opponent_team_id") == [
        ("0", 5),
        ("1", None),
        ("2", None),
    ]


def test_snapshots_are_kept_for_active_teams_only(respond, frame):
    teams = frame(
        tables.TEAMS, [team(1), team(2, is_active=False), team(3, is_active=None)]
    )
    responses = respond(landing.TEAM_SEASONS, ["TEAM_ID"], [[1], [1], [2], [3], [4]])
    assert values(records.parse_team_snapshots(responses, teams), "team_id") == [1, 1]


def test_team_id_zero_is_parsed_as_null(respond):
    responses = respond(
        landing.PLAYER_SEASONS, ["PLAYER_ID", "TEAM_ID"], [[1, 0], [2, 7], [None, 7]]
    )
    assert values(records.player_seasons(responses), "player_id", "team_id") == [
        (1, None),
        (2, 7),
    ]


def test_shot_row_unpivots_to_six_zones_with_makes_before_attempts(frame):
    payloads = frame(
        tables.API_PAYLOADS, [shots_payload(1, [7, 3, 8, 0.375, 1, 2], [None, 1])]
    )
    zones = records.unpivot_zones(
        records.parse_shot_locations(landing.parse_responses(payloads))
    )
    stats_by_zone = {
        zone: stats for zone, *stats in values(zones, "zone", "fgm", "fga", "fg_pct")
    }
    assert [stats_by_zone[zone] for zone in records.ZONES] == [
        [3, 8, Decimal("0.375")],
        [1, 2, None],
        *[[None, None, None]] * 4,
    ]
