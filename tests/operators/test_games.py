"""Tests for outcomes, daily form, streaks, ratings and date windows using hand-computed cases."""

import json
from datetime import date, datetime

import pytest

from hoopmill.operators import form, games, ratings, schedule, streaks
from hoopmill.sources import tables
from tests.builders import SEASON, day, game, team, values

FORM_COLUMNS = ("games_played", "wins", "losses", "win_pct", "avg_points", "point_diff")
RECORD_COLUMNS = ("home_record", "away_record", "last_5_record")
EXPECTED_AFTER_TWELVE_GAMES = (12, 7, 5, 0.583, 107.5, 2.5, "3-3", "4-2", "5-0")


def twelve_games() -> list[dict]:
    """Build games where team 1 scores 101 to 112 and hosts on odd days; team 2 scores 105."""
    matchups = [((1, 100 + number), (2, 105)) for number in range(1, 13)]
    return [
        game(n, *(pair if n % 2 else pair[::-1]))
        for n, pair in enumerate(matchups, start=1)
    ]


@pytest.fixture
def finished(frame):
    return lambda rows: games.get_finished_games(frame(tables.RAW_GAMES, rows))


def form_by_date(games_df, team_id=1):
    form_df = form.compute_daily_form(games_df).filter(f"team_id = {team_id}")
    return {
        row[0]: row[1:]
        for row in values(form_df, "stat_date", *FORM_COLUMNS, *RECORD_COLUMNS)
    }


def test_only_final_games_with_both_scores_are_finished(finished):
    rows = [
        game(1, (1, 110), (2, 100)),
        game(2, (1, 99), (2, 99)),
        game(3, (1, 99), (2, None)),
        game(4, (1, 99), (2, 98), game_status="Final"),
        game(5, (1, 99), (2, 98), game_status=None),
    ]
    outcomes = values(
        finished(rows), "game_id", "winner_id", "point_differential", "total_score"
    )
    assert outcomes == [("001", 1, 10, 210), ("002", None, 0, 198)]


def test_summary_of_empty_input_is_one_row_of_zeros(finished):
    assert values(games.summarize_all_games(finished([]))) == [
        (0, 0, 0, None, None, 0.0, 0.0)
    ]


def test_form_uses_ten_game_rolling_window_and_counts_ties_as_losses(finished):
    daily_form = form_by_date(finished(twelve_games()))
    assert [daily_form[day(number)] for number in (1, 5, 6, 11, 12)] == [
        (1, 0, 1, 0.0, 101.0, -4.0, "0-1", "0-0", "0-1"),
        (5, 0, 5, 0.0, 103.0, -2.0, "0-3", "0-2", "0-5"),
        (6, 1, 5, 0.167, 103.5, -1.5, "0-3", "1-2", "1-4"),
        (11, 6, 5, 0.545, 106.5, 1.5, "3-3", "3-2", "5-0"),
        EXPECTED_AFTER_TWELVE_GAMES,
    ]


def test_same_day_games_produce_one_row_as_of_last_game(finished):
    rows = twelve_games()
    rows[-1]["game_date"] = day(11)
    daily_form = form_by_date(finished(rows))
    assert (len(daily_form), daily_form[day(11)]) == (11, EXPECTED_AFTER_TWELVE_GAMES)


def test_date_in_two_seasons_resolves_to_season_with_more_games(finished):
    mislabelled = [
        game(number, (1, 1), (2, 0), game_id=f"x{number}", season="2024-25")
        for number in (1, 3)
    ]
    form_df = form.compute_daily_form(
        finished(twelve_games()[:3] + mislabelled)
    ).filter("team_id = 1")
    assert values(form_df, "stat_date", "season", "games_played") == [
        (day(1), "2024-25", 1),
        (day(2), SEASON, 2),
        (day(3), SEASON, 3),
    ]


def test_compacting_skewed_team_days_preserves_daily_form(finished, request):
    skewed_df = finished(
        game(
            number,
            (1, number * 7 % 13),
            (2, number * 5 % 11),
            game_date=day(1 + number % 2),
        )
        for number in range(12_000)
    )
    team_days = form.compact_team_days(games.explode_team_games(skewed_df)).groupBy(
        "team_id", "season", "game_date"
    )
    assert values(team_days.count(), "count") == [10] * 4
    baseline = form_by_date(skewed_df)
    request.getfixturevalue("tiny_groups")
    assert form_by_date(skewed_df) == baseline
    assert baseline[day(2)][0] == 12_000


def test_box_score_ratio_uses_only_games_with_numerator_and_denominator(frame):
    boxes = [
        {"FGM": 4, "FGA": 10, "REB": 30},
        {"FGM": 9, "REB": "41.9"},
        {"FGM": 1, "FGA": "10"},
    ]
    rows = [
        game(number, (1, 9), (2, 8), raw_data=json.dumps({"team_1": box_score}))
        for number, box_score in enumerate(boxes, start=1)
    ]
    latest_df = form.compute_rolling_box_stats(frame(tables.RAW_GAMES, rows)).filter(
        "day(stat_date) = 3"
    )
    assert values(latest_df, "team_id", "fg_pct", "ft_pct", "rebounds_per_game") == [
        (1, 0.25, None, 35.5),
        (2, None, None, None),
    ]


def test_latest_form_with_and_without_team_filter(finished, frame):
    form_df = form.compute_daily_form(finished(twelve_games()))
    teams_df = frame(tables.TEAMS, [team(1), team(2)])
    columns = ("team_id", "day(stat_date)", "recency", "newest_overall")
    assert values(form.get_latest_form(form_df, teams_df, limit=1), *columns) == [
        (1, 12, 1, True),
        (2, 12, 1, False),
    ]
    assert values(
        form.get_latest_form(form_df, teams_df, limit=2, team_id=2), *columns
    ) == [
        (2, 11, 2, True),
        (2, 12, 1, True),
    ]


def test_longest_streak_ties_resolve_to_earliest_date(finished):
    points = [2, 2, 1, 2, 2, 0, 0, 0]
    games_df = finished(
        game(n, (1, score), (2, 1)) for n, score in enumerate(points, start=1)
    )
    assert values(streaks.compute_win_streaks(games_df)) == [
        (1, SEASON, 8, 2, 3, day(1), -3),
        (2, SEASON, 8, 3, 5, day(6), 3),
    ]


@pytest.mark.parametrize("oversized", [False, True])
def test_ratings_recover_strengths_from_an_unbalanced_schedule(
    finished, request, oversized
):
    if oversized:
        request.getfixturevalue("tiny_groups")
    strength = {1: 110, 2: 104, 3: 100}
    matchups = [(1, 2), (1, 2), (2, 1), (2, 3), (1, 3)]
    games_df = finished(
        game(number, (home, strength[home]), (away, strength[away]))
        for number, (home, away) in enumerate(matchups)
    )
    actual = values(
        ratings.compute_strength_ratings(games_df), "team_id", "games", "rating"
    )
    assert sum(count * rating for _, count, rating in actual) == pytest.approx(
        0, abs=1e-9
    )
    assert [rating - actual[2][2] for *_, rating in actual] == pytest.approx(
        [10, 4, 0], abs=1e-6
    )


@pytest.mark.parametrize(
    ("options", "listed", "unlisted"),
    [
        ({}, ("2023-10-24", "2024-04-14"), ("2025-01-29", "2025-02-28")),
        ({"days": 4}, ("2024-04-10", "2024-04-14"), ("2025-02-24", "2025-02-28")),
        (
            {"days": 4, "start_date": "2020-01-01", "end_date": date(2020, 1, 2)},
            ("2020-01-01", "2020-01-02"),
            ("2020-01-01", "2020-01-02"),
        ),
    ],
)
def test_window_precedence_is_dates_then_days_then_season(
    frame, options, listed, unlisted
):
    late_evening = datetime(2025, 2, 28, 23)
    fetches = [
        {"season": season, "fetched_at": late_evening} for season in (SEASON, "2024-25")
    ]
    calendar = [{"start_date": date(2023, 10, 24), "end_date": date(2024, 4, 14)}]
    windows_df = schedule.with_season_window(
        frame(tables.API_PAYLOADS, fetches),
        frame(tables.SEASON_CALENDAR, calendar),
        **options,
    )
    assert values(
        windows_df, "season", "string(window_start)", "string(window_end)"
    ) == [
        (SEASON, *listed),
        ("2024-25", *unlisted),
    ]


def test_rejects_start_date_without_end_date(frame):
    fetches_df = frame(tables.API_PAYLOADS, [])
    calendar_df = frame(tables.SEASON_CALENDAR, [])
    with pytest.raises(ValueError, match="both"):
        schedule.with_season_window(fetches_df, calendar_df, start_date="2024-01-01")


def test_date_ranges_are_inclusive(frame):
    games_df = frame(tables.RAW_GAMES, twelve_games())
    in_range_df = schedule.games_in_range(games_df, SEASON, "2023-11-02", day(3))
    assert values(in_range_df, "date_label") == ["11/02/2023", "11/03/2023"]
    nearby_df = schedule.games_near_date(
        games_df, frame(tables.TEAMS, [team(1)]), day(5), 1, 1
    )
    assert values(
        nearby_df, "days_from_as_of", "is_recent", "is_upcoming", "home_team"
    ) == [
        (-1, True, False, None),
        (0, True, True, "Team 1"),
        (1, False, True, None),
    ]
