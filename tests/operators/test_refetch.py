"""Tests for building backfill requests for missing games and overdue results."""

import pytest

from hoopmill.operators.refetch import build_refetch_requests
from hoopmill.sources import tables
from tests.builders import SEASON, day, game, standing


def unfinished_game(game_number, **columns):
    return game(game_number, (1, None), (2, None), **columns)


def test_batches_overdue_dates_and_refetches_incomplete_seasons_in_full(answer):
    inputs = {
        tables.RAW_GAMES: [
            game(1, (1, 9), (2, 8)),
            unfinished_game(2, game_status="scheduled"),
            unfinished_game(9, game_status=None),
            unfinished_game(17),
            unfinished_game(40, game_status="scheduled"),
            unfinished_game(20, league_id=2),
            unfinished_game(35, league_id=2),
        ],
        tables.RAW_STANDINGS: [
            *(standing(team_id, 1, wins=2, losses=2) for team_id in (1, 2)),
            standing(3, 1, wins=6, losses=0, league_id=2),
            standing(3, 1, wins=1, losses=0, league_id=2, season="2024-25"),
        ],
        tables.SEASON_CALENDAR: [{"start_date": day(1), "end_date": day(30)}],
    }
    assert answer("backfill_requests", inputs, as_of=day(40)) == [
        (1, SEASON, day(2), day(9), "overdue_results", 2),
        (1, SEASON, day(17), day(17), "overdue_results", 1),
        (2, SEASON, day(1), day(35), "missing_games", 3),
        (2, "2024-25", None, None, "missing_games", 1),
    ]


def test_rejects_negative_max_gap_days():
    with pytest.raises(ValueError, match="max_gap_days"):
        build_refetch_requests(None, None, None, day(1), max_gap_days=-1)
