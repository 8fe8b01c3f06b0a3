"""Tests for audit and summary queries against hand-computed results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from hoopmill.sources import tables
from tests.builders import (
    FETCHED_AT,
    INGESTED_AT,
    SEASON,
    playoff_run,
    day,
    game,
    games_payload,
    standing,
    team,
)

TEAMS = [team(1), team(2), team(3, is_active=False), team(4, is_active=None)]
GAMES = [
    game(1, (1, 100), (2, 90)),
    game(2, (2, 80), (1, 80), game_date=day(1)),
    game(3, (1, 70), (3, 75)),
    game(4, (9, 60), (9, 50)),
    game(5, (4, None), (1, 10), game_date=day(3)),
    game(6, (2, 99), (1, 98), game_status="Final"),
    game(10, (9, 30), (3, 20), game_date=day(4), league_id=2, season="2024-25"),
]
STORED_TABLES = {tables.TEAMS: TEAMS, tables.RAW_GAMES: GAMES}


def test_unknown_team_ids_count_games_of_any_status_once(answer):
    assert answer("unknown_team_ids", STORED_TABLES) == [
        (3, True, 2, 2, day(3), day(4)),
        (4, True, 1, 1, day(3), day(3)),
        (9, False, 2, 2, day(4), day(4)),
    ]


def test_same_day_games_count_distinct_finished_games_across_leagues(answer):
    assert answer("same_day_team_games", STORED_TABLES) == [
        (1, day(1), 2, 1, "001", "002", True),
        (2, day(1), 2, 1, "001", "002", True),
        (9, day(4), 2, 2, "004", "010", False),
    ]


def test_quality_scorecard_includes_games_of_any_status(answer):
    assert answer("quality_scorecard", STORED_TABLES) == [
        (1, 6, 5, day(1), day(6), 1, 3, 3, 3, 50.0),
        (2, 1, 2, day(4), day(4), 0, 2, 0, 0, 0.0),
    ]


def test_season_summary_includes_ties_and_exhibitions(answer):
    assert answer("season_game_summary", STORED_TABLES) == [
        (1, SEASON, 4, (190 + 160 + 145 + 110) / 4, (10 + 0 + 5 + 10) / 4),
        (2, "2024-25", 1, 50.0, 10.0),
    ]


def test_team_summary_averages_rounded_daily_values(answer):
    first, second = answer("season_team_summary", STORED_TABLES)
    expected_points = pytest.approx((90 + 83.3 + 85 + 75 + 55) / 5)
    assert first == (1, SEASON, 4, 5, (2 + 3 + 2 + 1 + 2) / 5, expected_points)
    # Team 9 has two games in the earlier season on that date, so only team 3 has a row here.
    assert second == (2, "2024-25", 1, 1, 1.0, 20.0)


def test_standings_are_reconciled_with_ties_as_losses(answer):
    standings = [
        standing(1, 1, wins=1, losses=2),
        standing(2, 2, wins=0, losses=1),
        standing(3, 3, wins=1, losses=None),
        standing(4, 4, wins=0, losses=0),
    ]
    assert answer(
        "standings_vs_games", {**STORED_TABLES, tables.RAW_STANDINGS: standings}
    ) == [
        (1, SEASON, 1, 2, 1, 2, "match"),
        (2, SEASON, 0, 1, 0, 2, "mismatch"),
        (3, SEASON, 1, None, 1, 0, "mismatch"),
        (3, "2024-25", None, None, 0, 1, "no_standing"),
        (4, SEASON, 0, 0, 0, 0, "no_games"),
        (9, SEASON, None, None, 1, 1, "no_standing"),
        (9, "2024-25", None, None, 1, 0, "no_standing"),
    ]


def test_snapshot_joins_latest_form_strictly_before_its_date(answer):
    def make_snapshot(day_num, wins, losses, **columns):
        return {
            "team_id": 1,
            "stat_date": day(day_num),
            "wins": wins,
            "losses": losses,
            **columns,
        }

    snapshots = [
        make_snapshot(1, 0, 0),
        make_snapshot(3, 9, 9),
        *[
            make_snapshot(3, wins, 1, ingested_at=FETCHED_AT)
            for wins in (None, 0, 1, 1)
        ],
        make_snapshot(400, 1, None),
    ]
    assert answer(
        "snapshots_vs_games", {**STORED_TABLES, tables.RAW_TEAM_STATS: snapshots}
    ) == [
        (1, day(1), 1, 0, 0, None, None, None, False),
        (1, day(3), 5, 1, 1, day(1), 1, 1, True),
        (1, day(400), 1, 1, None, day(3), 1, 2, False),
    ]


def test_flags_conferences_without_exactly_one_top_seed(answer):
    standings = [
        *[standing(team_id, rank) for team_id, rank in ((10, 1), (9, 1), (8, 2))],
        standing(7, 1, conference="east"),
        standing(6, 0, conference=None),
        standing(5, None, conference=None),
    ]
    assert answer("top_seed_conflicts", {tables.RAW_STANDINGS: standings}) == [
        (1, SEASON, "(none)", 2, 0, None),
        (1, SEASON, "East", 3, 2, "9,10"),
    ]


def test_flags_winners_without_standings_for_team_and_season(answer):
    winners = [
        {"player_id": 1, "team_id": 1},
        {"player_id": 2, "team_id": 1, "season": "2024-25"},
        {"player_id": 3, "league_id": 2},
    ]
    inputs = {tables.MVP_WINNERS: winners, tables.RAW_STANDINGS: [standing(1, None)]}
    assert answer("winners_without_standings", inputs, "player_id") == [2, 3]


def test_score_corrections_start_from_stored_row_and_skip_stale_fetches(answer):
    later = FETCHED_AT + timedelta(days=1)
    payloads = [
        games_payload(
            1, game(1, (1, 1), (2, 2)), fetched_at=INGESTED_AT - timedelta(seconds=1)
        ),
        games_payload(2, GAMES[0], GAMES[5], game(7, (1, None), (2, None))),
        games_payload(4, game(1, (1, None), (2, None)), fetched_at=later),
        games_payload(
            3, game(1, (1, 101), (2, 90)), game(7, (1, 5), (2, 4)), fetched_at=later
        ),
    ]
    assert answer(
        "score_corrections", {**STORED_TABLES, tables.API_PAYLOADS: payloads}
    ) == [
        ("001", 3, 1, later, 100, 90, "final", 101, 90, "final", True),
        ("001", 4, 1, later, 101, 90, "final", None, None, "scheduled", True),
        ("006", 2, 1, FETCHED_AT, 99, 98, "Final", 99, 98, "final", False),
        ("007", 3, 1, later, None, None, "scheduled", 5, 4, "final", False),
    ]


def split(player_id, team_id, zone, made, attempted):
    raw_data = json.dumps({"row": [player_id, "A", team_id]})
    return {
        "player_id": player_id,
        "zone": zone,
        "fgm": made,
        "fga": attempted,
        "raw_data": raw_data,
    }


def test_reference_check_allows_null_and_inactive_but_flags_zero_and_unknown_ids(
    answer,
):
    inputs = {
        **STORED_TABLES,
        tables.RAW_SHOT_ZONES: [
            split(1, 0, "Mid-Range", 1, 200),
            split(2, None, "Mid-Range", 1, 200),
            split(3, 77, "Mid-Range", 1, 199),
        ],
        tables.RAW_STANDINGS: [standing(5, 1)],
        tables.RAW_PLAYOFF_GAMES: playoff_run(5, (6, "L")),
        tables.MVP_WINNERS: [
            {"team_id": 7},
            {"league_id": 2},
            {"league_id": 3, "team_id": 3},
        ],
    }
    assert answer("check_references", inputs) == [
        ("games", "away_team_id", 9, 1),
        ("games", "home_team_id", 9, 2),
        ("games", "winner_id", 9, 2),
        ("mvp_winners", "team_id", 7, 1),
        ("player_shooting_zones", "team_id", 0, 1),
        ("playoff_upsets", "higher_seed_team_id", 5, 1),
        ("playoff_upsets", "lower_seed_team_id", 6, 1),
    ]


def test_shot_profiles_aggregate_all_players_per_team_and_all_teams_per_league(answer):
    splits = [
        split(1, 1, "Mid-Range", 1, 2),
        split(2, 1, "Mid-Range", None, 1),
        split(1, 1, "Restricted Area", 1, 1),
        split(3, 3, "Mid-Range", None, None),
        split(4, 77, "Mid-Range", 0, 13),
        split(5, None, "Restricted Area", 2, 3),
    ]
    standings = [standing(1, 1, win_pct=0.75)]
    inputs = {
        **STORED_TABLES,
        tables.RAW_SHOT_ZONES: splits,
        tables.RAW_STANDINGS: standings,
    }
    assert answer("team_shot_profiles", inputs) == [
        (1, SEASON, 1, "Mid-Range", 3, 1, 1 / 3, 0.75, 0.062, 0.8, Decimal("0.750")),
        (1, SEASON, 1, "Restricted Area", 1, 1, 1.0, 0.25, 0.75, 0.2, Decimal("0.750")),
        (1, SEASON, 3, "Mid-Range", 0, 0, None, None, 0.062, 0.8, None),
    ]


def test_flags_inconsistent_playoff_game_logs(answer):
    logs = {
        "sound": [(1, 2, "W", 9), (2, 1, "L", 8)],
        "alone": [(1, 2, "W", 9)],
        "stranger": [(1, None, "W", 9), (2, 1, "L", 8)],
        "unwon": [(1, 2, "w", 9), (2, 1, "L", 8)],
        "reversed": [(1, 2, "W", 7), (2, 1, "L", 8)],
    }
    columns = ("game_id", "team_id", "opponent_team_id", "win_loss", "pts")
    rows = [
        dict(zip(columns, (name, *side)))
        for name, sides in logs.items()
        for side in sides
    ]
    assert answer(
        "playoff_log_conflicts", {tables.RAW_PLAYOFF_GAMES: rows}, "game_id", "rule"
    ) == [
        ("alone", "not_two_sides"),
        ("reversed", "winner_outscored"),
        ("stranger", "opponents_differ"),
        ("unwon", "not_one_winner"),
    ]


def make_playoff_rows(*opponents):
    """Build rows for 16 top seeds (IDs 100-115): one loses to each opponent, the rest are finalists."""
    seeds = range(100, 116)
    runs = [[(opponent, "L")] for opponent in opponents]
    runs += [[(5, "W"), (6, "W")]] * (len(seeds) - len(runs))
    names = {5: "b", 6: "B", 7: "B", 8: "z"}
    return {
        tables.TEAMS: [*map(team, seeds), *map(team, names, names.values())],
        tables.RAW_STANDINGS: [
            *(standing(seed, 1) for seed in seeds),
            standing(5, 1, season="x"),
        ],
        tables.RAW_PLAYOFF_GAMES: [
            row
            for seed, series in zip(seeds, runs)
            for row in playoff_run(seed, *series)
        ],
    }


def test_upsetting_teams_are_ordered_by_count_then_code_point_then_id(answer):
    assert answer("upsetting_teams", make_playoff_rows(5, 7, 6, 8, 8)) == [
        (1, 5, "b", 1, 4),
        (1, 6, "B", 1, 2),
        (1, 7, "B", 1, 3),
        (1, 8, "z", 2, 1),
    ]


@pytest.mark.parametrize(("upsets", "rate"), [(1, 6.2), (3, 18.8)])
def test_upset_rates_round_half_even_and_skip_seasons_without_outcomes(
    answer, upsets, rate
):
    inputs = make_playoff_rows(*[8] * upsets)
    assert answer("upset_rate_by_season", inputs) == [(1, SEASON, 16, upsets, rate)]


def test_streamed_checks_are_grouped_by_event_date_including_late_data(answer):
    midnight = datetime(2025, 1, 7)
    tick = timedelta(microseconds=1)
    checks = [
        (midnight, True, None, None),
        (midnight - 2 * tick, False, 10, 3),
        (midnight - tick, True, 5, None),
        (midnight - 3 * tick, False, None, 1),
    ]
    columns = ("check_date", "passed", "records_checked", "records_failed")
    rows = [
        dict(zip(columns, row), table_name="games", check_name="scores")
        for row in checks
    ]
    assert answer("stream_quality_failures", {tables.CHECK_HISTORY: rows}) == [
        (date(2025, 1, 6), "games", "scores", 3, 2, 15, 4, midnight - 2 * tick),
        (date(2025, 1, 7), "games", "scores", 1, 0, 0, 0, None),
    ]


def test_misreported_top_seeds_get_first_matching_reason(answer):
    beaten_by = {11: 4, 12: None, 13: 77, 14: 2, 15: 3, 16: 1, 17: 4}
    runs = [
        playoff_run(seed, (8, "W"), (opponent, "WLL"))
        for seed, opponent in beaten_by.items()
    ]
    inputs = {
        tables.TEAMS: [*TEAMS, *map(team, range(12, 19))],
        tables.RAW_STANDINGS: [
            *(standing(seed, 1) for seed in (1, *beaten_by, 18)),
            standing(3, 0),
            standing(4, 4),
        ],
        tables.RAW_PLAYOFF_GAMES: sum(runs, playoff_run(18, (8, "W"), (77, "W"))),
    }
    result_label = "Reached Conference Finals (1-2)"
    columns = ("seed_team_id", "opponent_rank", "shown_result", "reason")
    assert answer("misreported_top_seeds", inputs, *columns) == [
        (11, 4, None, "seed_unlisted"),
        (12, None, None, "opponent_unknown"),
        (13, None, None, "opponent_unknown"),
        (14, None, result_label, "opponent_unranked"),
        (15, 0, result_label, "opponent_unranked"),
        (16, 1, result_label, "opponent_not_lower"),
    ]


def test_builds_image_links_per_board_from_templates(answer):
    inputs = {
        tables.TEAMS: TEAMS,
        tables.RAW_STANDINGS: [standing(1, 1)],
        tables.RAW_PLAYOFF_GAMES: playoff_run(1, (2, "L")),
        tables.MVP_WINNERS: [{"player_id": 7_000_000_001, "team_id": 3}],
        tables.RAW_PLAYER_SEASONS: [{"player_id": 7_000_000_001}],
    }
    links = answer(
        "board_image_links", inputs, logo_template="t/{id}", headshot_template="{id}"
    )
    assert links == [
        ("mvp_board", 1, SEASON, 3, "t/3", None, "7000000001"),
        ("upset_board", 1, SEASON, 1, "t/1", "t/2", None),
        ("upsetting_teams", 1, "all", 2, "t/2", None, None),
    ]


def test_missing_data_report_allows_five_percent_nulls_and_flags_empty_tables(answer):
    games = [game(number, (1, 0), (2, 1), raw_data="") for number in range(20)]
    games[0] |= {"home_team_score": None, "game_status": None}
    games[1] |= {"game_status": None}
    columns = (
        "table_name",
        "column_name",
        "row_count",
        "missing",
        "missing_share",
        "status",
    )
    report = answer("missing_data_report", {tables.RAW_GAMES: games}, *columns)
    assert report[:4] == [
        ("raw_games", "away_team_score", 20, 0, 0.0, "ok"),
        ("raw_games", "game_status", 20, 2, 0.1, "too_many_missing"),
        ("raw_games", "home_team_score", 20, 1, 0.05, "ok"),
        ("raw_games", "raw_data", 20, 0, 0.0, "ok"),
    ]
    assert [row[2:] for row in report[4:]] == [(0, 0, None, "no_rows")] * 30
