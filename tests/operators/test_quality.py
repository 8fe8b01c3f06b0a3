"""Tests for data quality checks, the quality gate, run records and validation rules."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from hoopmill.operators import checks, cleaning, landing, monitoring, validation
from hoopmill.plans.gate import QualityGateError, enforce_gate
from hoopmill.sources import tables
from tests.builders import GAME_HEADERS, flat_body, game, payload, team, values

NOON = datetime(2025, 1, 6, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


def check_result(check_id, passed, check_date=NOON, **columns):
    defaults = {"table_name": "games", "check_name": "scores", "check_date": check_date}
    return {"check_id": check_id, "passed": passed, **defaults, **columns}


def test_range_check_allows_nulls_and_reports_failure_details(frame):
    zones = frame(
        tables.SHOOTING_ZONES, [{"fg_pct": value} for value in (0, 1, 1.2, None)]
    )
    (result,) = checks.run_checks("zones", zones, [checks.in_range("fg_pct")]).collect()
    assert (result.passed, result.records_checked, result.records_failed) == (
        False,
        4,
        1,
    )
    assert result.failure_rate == 0.25
    assert json.loads(result.check_details) == {"rule": "fg_pct BETWEEN 0 AND 1"}
    assert "1 of 4" in result.error_message


def test_listed_leagues_are_checked_even_without_rows(frame):
    leagues = frame(tables.TEAMS, [team(1, league_id=2), team(2, league_id=3)])
    profiles = frame(tables.MVP_PROFILES, [{"league_id": 1}])
    expected = frame(tables.MVP_WINNERS, [{"league_id": 3}])
    results = checks.run_checks("profiles", profiles, [], expected, leagues)
    assert values(results, "league_id", "passed", "records_failed", "failure_rate") == [
        (2, True, 0, 0.0),
        (3, False, 1, 0.0),
    ]


def test_quality_gate_counts_failures_at_or_after_cutoff(warehouse, frame):
    check_rows = [
        check_result(1, False, records_checked=4, records_failed=1),
        check_result(2, False, records_checked=4, records_failed=1),
        check_result(3, False),
        check_result(4, True, NOON + ONE_MICROSECOND),
    ]
    check_log = frame(tables.CHECK_HISTORY, check_rows)
    tz_aware_cutoff = datetime(2025, 1, 6, 13, tzinfo=timezone(timedelta(hours=1)))
    with pytest.raises(QualityGateError) as exc_info:
        enforce_gate(
            warehouse, monitoring.evaluate_quality_gate(check_log, tz_aware_cutoff)
        )
    assert values(exc_info.value.failures, "message") == [
        "Data quality checks failed: games.scores: 1 failed of 4;"
        " games.scores: 1 failed of 4; games.scores: None failed of None"
    ]
    enforce_gate(
        warehouse, monitoring.evaluate_quality_gate(check_log, NOON + ONE_MICROSECOND)
    )


def test_quality_gate_persists_message_for_every_failed_league(warehouse, frame):
    check_rows = [
        check_result(n, n == 0, league_id=n, records_failed=n) for n in range(60)
    ]
    with pytest.raises(
        QualityGateError, match=f"59 league.*gate_failures.*{warehouse.root}"
    ):
        enforce_gate(
            warehouse,
            monitoring.evaluate_quality_gate(frame(tables.CHECK_HISTORY, check_rows)),
        )
    assert values(warehouse.read(tables.GATE_FAILURES), "league_id", "message") == [
        (n, f"Data quality checks failed: games.scores: {n} failed of None")
        for n in range(1, 60)
    ]


def test_durations_truncate_toward_zero_and_ignore_session_time_zone(frame, configure):
    # The start time falls in this zone's DST gap (02:00 to 03:00).
    configure({"spark.sql.session.timeZone": "America/New_York"})
    start = datetime(2024, 3, 10, 2, 30)
    ends = [start + timedelta(seconds=seconds) for seconds in (1.9, -1.9, 3600)]
    runs = frame(
        tables.RUN_HISTORY,
        [{"start_time": start, "end_time": e} for e in (*ends, None)],
    )
    assert values(monitoring.build_run_records(runs), "duration_seconds") == [
        -1,
        1,
        3600,
        None,
    ]


def test_matches_checks_to_runs_with_inclusive_time_bounds(frame):
    intervals = [
        (NOON, NOON),
        (NOON - ONE_MICROSECOND, NOON + ONE_MICROSECOND),
        (NOON + ONE_MICROSECOND, NOON),
        (NOON, None),
    ]
    runs = [
        {"run_id": run_id, "start_time": start, "end_time": end, "status": "success"}
        for run_id, (start, end) in enumerate(intervals)
    ]
    check_rows = [
        check_result(1, True),
        check_result(2, False, NOON + ONE_MICROSECOND),
        check_result(3, False, league_id=2),
    ]
    audit = monitoring.match_checks_to_runs(
        frame(tables.RUN_HISTORY, runs), frame(tables.CHECK_HISTORY, check_rows)
    )
    assert values(audit, "run_id", "checks", "first_failure", "gate_missed") == [
        (0, 1, None, False),
        (1, 2, NOON + ONE_MICROSECOND, True),
        (2, 0, None, False),
        (3, 0, None, False),
    ]


def test_reports_multiple_constraint_violations_per_row(frame):
    rows = [
        ["1", "2024-01-01", 7, "x" * 20],
        ["1", "no date", 7.0, "x" * 21],
        ["1", "2024-01-01", None],
        ["1", "2024-01-01", None],
        ["01", "2024-01-01", 7],
    ]
    payloads = [payload(1, landing.GAME_SIDES, flat_body(GAME_HEADERS, rows))] * 2
    responses = landing.parse_responses(frame(tables.API_PAYLOADS, payloads))
    assert values(
        validation.constraint_violations(responses), "row_position", "rule"
    ) == [
        (1, "duplicate_key"),
        (1, "not_null"),
        (1, "too_long"),
        (2, "not_null"),
        (3, "not_null"),
    ]


def test_counts_null_and_duplicate_keys_separately(frame):
    df = frame(
        tables.RAW_STANDINGS, [{"team_id": key} for key in (1, 1, 1, 2, None, None)]
    )
    assert values(
        validation.summarize_key_violations(df, tables.RAW_STANDINGS.key)
    ) == [(6, 2, 2)]


def test_flags_implausible_games_for_each_rule(frame):
    games = [
        game(
            1,
            (1, 30),
            (2, 200),
            game_date=date(2024, 7, 31),
            raw_data='{"team_1": {"PTS": 30}}',
        ),
        game(2, (1, 99), (2, 98), game_status="Final"),
        game(3, (1, 99), (2, None)),
        game(4, (1, 99), (1, 99)),
        game(5, (1, 99), (2, 29)),
        game(6, (1, 99), (2, 98), raw_data='{"team_2": {"PTS": "99"}}'),
        game(7, (1, 0), (2, 0), game_status="scheduled", game_date=date(2024, 8, 1)),
    ]
    violations = validation.implausible_games(frame(tables.RAW_GAMES, games))
    assert values(violations, "game_id", "rule") == [
        ("002", "unknown_status"),
        ("003", "final_without_score"),
        ("004", "plays_itself"),
        ("004", "tied"),
        ("005", "score_out_of_range"),
        ("006", "score_differs_from_source"),
        ("007", "wrong_season"),
    ]


def test_team_validation_reports_invalid_side(frame):
    pairs = [(1, 2), (3, 1), (2, 4), (5, 3)]
    games = frame(
        tables.RAW_GAMES, [game(n, (a, 1), (b, 0)) for n, (a, b) in enumerate(pairs)]
    )
    teams = [team(1), team(2), team(3, is_active=False), team(4, is_active=None)]
    for validated in (
        cleaning.validate_by_active_teams(games, frame(tables.TEAMS, teams)),
        cleaning.validate_by_id_range(games, 1, 2),
    ):
        assert values(validated, "game_id", "admitted", "reason") == [
            ("000", True, None),
            ("001", False, "home"),
            ("002", False, "away"),
            ("003", False, "both"),
        ]
