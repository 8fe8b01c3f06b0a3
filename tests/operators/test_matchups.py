"""Tests for head-to-head records, home advantage and rest splits, using hand-computed results."""

from hoopmill.sources import tables
from tests.builders import SEASON, day, game


def test_head_to_head_ignores_venue_and_orders_recent_games_by_date_then_id(answer):
    games = [
        game(9, (2, 9), (1, 8), game_date=day(1)),
        game(2, (1, 9), (2, 8), league_id=2, season="2024-25"),
        game(3, (2, 8), (1, 9), game_date=day(2)),
        game(4, (1, 7), (2, 7), game_date=day(2)),
        game(5, (1, 9), (1, 8)),
        game(6, (1, 9), (2, None)),
    ]
    assert answer("head_to_head_records", {tables.RAW_GAMES: games}, lookback=2) == [
        (1, 2, 4, 2, 1, 1, day(1), day(2), 2, 1, 0, 1)
    ]


def test_home_advantage_uses_ratio_of_sums_and_excludes_ties_from_wins(answer):
    games = [
        game(1, (1, 32), (2, 10)),
        game(2, (2, 10), (1, 10)),
        game(3, (3, 5), (4, 0)),
    ]
    games[2]["league_id"] = 2
    assert answer("home_court_advantage", {tables.RAW_GAMES: games}) == [
        (1, SEASON, 2, 1, 0.5, 42, 20, 2.1, 2.0),
        (2, SEASON, 1, 1, 1.0, 5, 0, None, None),
    ]


def test_rest_days_are_counted_within_season_across_leagues(answer):
    games = [
        game(1, (1, 1), (11, 0)),
        game(2, (12, 90), (1, 90), game_date=day(1)),
        game(3, (1, 100), (13, 80), game_date=day(2)),
        game(4, (1, 5), (14, 6), game_status="scheduled"),
        game(5, (1, 100), (15, 101)),
        game(6, (1, 50), (16, 40), league_id=2),
        game(7, (1, 1), (17, 0), season="2024-25"),
    ]
    assert answer("back_to_back_splits", {tables.RAW_GAMES: games}) == [
        (1, SEASON, 0, 2, 1, 0.5, 95.0, 85.0, 0.95, 1.0),
        (1, SEASON, 2, 1, 0, 0.0, 100.0, 101.0, 1.0, None),
        (2, SEASON, 0, 1, 1, 1.0, 50.0, 40.0, None, None),
    ]
