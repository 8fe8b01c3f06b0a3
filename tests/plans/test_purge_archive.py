"""Tests for previewing a purge and fully or partially restoring the purged data."""

from datetime import timedelta

import pytest

from hoopmill.operators.purging import compute_purge_impact
from hoopmill.plans import game_history, game_loads
from hoopmill.plans.maintenance import purge_teams
from hoopmill.plans.purge_archive import restore_teams
from hoopmill.sources import tables
from tests.builders import FETCHED_AT, SEASON, day, game, games_payload, team, values
from tests.faults import stopped_at

TEAMS = [team(1), team(2), team(90)]
GAMES = [
    game(1, (1, 9), (2, 8)),
    game(2, (1, 5), (90, 6)),
    game(3, (91, 7), (2, 7)),
    game(4, (90, 3), (91, 4)),
    game(-400, (1, 9), (2, 8), season="2022-23"),
]
AFFECTED_TABLES = (tables.TEAMS, tables.RAW_GAMES, tables.GAMES, tables.TEAM_STATS)


@pytest.fixture
def built(warehouse, frame):
    warehouse.replace(tables.TEAMS, frame(tables.TEAMS, TEAMS))
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, GAMES))
    game_history.rebuild_game_tables(warehouse)
    return warehouse


def read_affected_tables(warehouse):
    return [values(warehouse.read(table)) for table in AFFECTED_TABLES]


def test_preview_shows_purged_teams_and_their_opponents(frame):
    impact_df = compute_purge_impact(
        frame(tables.RAW_GAMES, GAMES), frame(tables.TEAMS, TEAMS), 90, 99
    )
    assert values(impact_df) == [
        (1, SEASON, day(2), 1, "1-1", 0.5, "1-0", 1.0, False, "Team 1", True),
        (2, SEASON, day(3), 1, "0-2", 0.0, "0-1", 0.0, False, "Team 2", True),
        (90, SEASON, day(2), 2, "1-1", 0.5, "0-0", None, True, "Team 90", True),
        (91, SEASON, day(3), 2, "1-1", 0.5, "0-0", None, True, None, False),
    ]


@pytest.mark.usefixtures("few_buckets")
def test_game_is_restored_only_after_all_its_purged_teams_are_restored(built):
    original_rows = read_affected_tables(built)
    old_season_files = built.read(tables.TEAM_STATS, ["2022-23"]).inputFiles()
    purge_teams(built, 90, 90)
    purge_teams(built, 91, 91)
    assert values(restore_teams(built, 90, 90)) == [("raw_games", 1), ("teams", 1)]
    assert values(built.read(tables.PURGED_GAMES), "game_id") == ["003", "004"]

    assert values(restore_teams(built, 90, 99)) == [("raw_games", 2), ("teams", 0)]
    assert read_affected_tables(built) == original_rows
    assert built.read(tables.TEAM_STATS, ["2022-23"]).inputFiles() == old_season_files
    assert (
        built.read(tables.PURGED_GAMES).isEmpty()
        and built.read(tables.PURGED_TEAMS).isEmpty()
    )


def test_interrupted_purge_and_restore_cause_no_data_loss(built):
    original_rows = read_affected_tables(built)
    with stopped_at(tables.GAMES):
        purge_teams(built, 90, 99)
    purge_teams(built, 90, 99)
    with stopped_at(tables.PURGED_TEAMS):
        restore_teams(built, 90, 99)
    restore_teams(built, 90, 99)
    assert read_affected_tables(built) == original_rows


def test_restore_does_not_overwrite_rows_written_after_purge(built, frame):
    purge_teams(built, 90, 99)
    refetched_payload = games_payload(
        1, game(2, (1, 8), (90, 6)), fetched_at=FETCHED_AT + timedelta(1)
    )
    game_loads.load_games(built, frame(tables.API_PAYLOADS, [refetched_payload]))
    built.append(tables.TEAMS, frame(tables.TEAMS, [team(90, "NEW")]))

    restore_teams(built, 90, 99)
    assert values(built.read(tables.TEAMS), "team_abbr") == ["NEW", "T1", "T2"]
    scores = values(built.read(tables.GAMES, [SEASON]), "game_id", "home_score")
    assert scores == [("001", 9), ("002", 8), ("003", 7), ("004", 3)]
