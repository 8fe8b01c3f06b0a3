"""Hand-computed cases for expected wins, strength of schedule, pregame form and comebacks."""

from hoopmill.sources import tables
from tests.builders import SEASON, playoff_run, day, game


def test_luck_is_actual_minus_expected_wins(answer):
    games = [
        game(1, (1, 95), (2, 90)),
        game(2, (2, 90), (1, 91)),
        game(3, (1, 90), (2, 96)),
    ]
    assert answer(
        "expected_wins", {tables.RAW_GAMES: [*games, game(4, (3, 9), (4, 0))]}
    ) == [
        (1, SEASON, 3, 2, 276, 276, 2, 2, 1.5, 0.5),
        (2, SEASON, 3, 1, 276, 276, 2, 0, 1.5, -0.5),
        (3, SEASON, 1, 1, 9, 0, 0, 0, 1.0, 0.0),
        (4, SEASON, 1, 0, 0, 9, 0, 0, None, None),
    ]


def test_opponent_win_pct_excludes_head_to_head_games(answer):
    results = [(1, 2), (1, 2), (2, 3), (3, 1), (1, 4), (1, 1)]
    games = [
        game(n, (winner, 9), (loser, 8)) for n, (winner, loser) in enumerate(results)
    ]
    assert answer("strength_of_schedule", {tables.RAW_GAMES: games}) == [
        (1, SEASON, 4, 3, 3, (1 + 1 + 0) / 3),
        (2, SEASON, 3, 2, 3, (0.5 + 0.5 + 1) / 3),
        (3, SEASON, 2, 2, 2, (1 + 0) / 2),
        (4, SEASON, 1, 1, 1, 2 / 3),
    ]


def test_pregame_form_uses_only_completed_games_from_earlier_dates(answer):
    games = [
        game(1, (1, 100), (2, 90)),
        game(2, (3, 80), (1, 80)),
        game(3, (1, 60), (4, 70), game_date=day(2)),
        game(4, (1, 5), (5, 1), game_status="scheduled"),
        game(6, (1, None), (6, None)),
        game(7, (1, 9), (7, 8), season="2024-25"),
    ]
    columns = ("team_id", "game_id", "games_played", "wins", "rest_days", "avg_points")
    assert answer("pregame_form", {tables.RAW_GAMES: games}, *columns, min_games=2)[
        :6
    ] == [
        (1, "001", 0, 0, None, None),
        (1, "002", 1, 1, 0, None),
        (1, "003", 1, 1, 0, None),
        (1, "004", 3, 1, 1, 80.0),
        (1, "006", 3, 1, 3, 80.0),
        (1, "007", 0, 0, None, None),
    ]


def test_comeback_requires_series_win_and_measures_deficit_per_series(answer):
    games = playoff_run(1, (8, "WWWW"), (4, "LWLLWWW"), (2, "LWWWW"), (3, "LLLWWWL"))
    assert answer("series_comebacks", {tables.RAW_PLAYOFF_GAMES: games}) == [
        (SEASON, 1, 2, 4, 4, 3, 2)
    ]
