"""Tests for season coverage and season-over-season player progression."""

import json

from hoopmill.sources import tables
from tests.builders import game, standing


def test_surplus_games_do_not_offset_missing_games_of_other_teams(answer):
    inputs = {
        tables.RAW_GAMES: [
            game(1, (1, 9), (2, 8), season="a"),
            game(2, (1, 9), (90, 8), season="a"),
            game(3, (2, 9), (3, 8), season="a", game_status="Final"),
            game(4, (3, 9), (2, 8), season="a", league_id=2),
        ],
        tables.RAW_STANDINGS: [
            standing(1, 1, season="a", wins=1, losses=0),
            standing(2, 2, season="a", wins=1, losses=1),
            standing(3, 3, season="a", wins=-1, losses=9),
            standing(1, 1, season="b", wins=0, losses=0),
            standing(1, 1, season="c", wins=5),
        ],
    }
    assert answer("season_coverage", inputs, min_games=2) == [
        (1, "a", 3, 2, 2, 2, 1, "needs_backfill", False),
        (1, "b", 0, 0, 1, 0, 0, "complete", True),
        (1, "c", 0, 0, 0, None, None, "no_standings", True),
        (2, "a", 1, 1, 0, None, None, "no_standings", True),
    ]


def test_progression_compares_with_previous_season_despite_gaps_and_nulls(answer):
    career = [
        (1, "2019-20", 10),
        (1, "2020-21", 7),
        (1, "2022-23", None),
        (1, "next", 9),
    ]
    attempts = json.dumps({"FGA": 6, "FTA": 0})
    rows = [
        {
            "player_id": player_id,
            "season": season,
            "points_per_game": points,
            "raw_data": attempts,
        }
        for player_id, season, points in [*career, (2, "2020-21", 1)]
    ]
    columns = (
        "season",
        "previous_season",
        "consecutive",
        "points_change",
        "ts_pct_change",
    )
    assert answer(
        "player_progressions", {tables.RAW_PLAYER_SEASONS: rows}, *columns
    ) == [
        ("2020-21", "2019-20", True, -3, -0.25),
        ("2022-23", "2020-21", False, None, None),
        ("next", "2022-23", False, None, None),
    ]
