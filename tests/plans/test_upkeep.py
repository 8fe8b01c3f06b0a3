"""Tests for detecting stale derived tables and refreshing only those tables."""

import pytest

from hoopmill.cli import main
from hoopmill.plans import analytics, game_history, game_loads, upkeep
from hoopmill.sources import tables
from tests.builders import SEASON, playoff_run, game, games_payload, standing, values

STORED_GAMES = [game(1, (1, 9), (2, 8)), game(-400, (1, 9), (2, 8), season="2022-23")]


@pytest.fixture
def built(warehouse, frame):
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, STORED_GAMES))
    game_history.rebuild_game_tables(warehouse)
    return warehouse


@pytest.fixture
def load(built, frame):
    def load_games(*games):
        game_loads.load_games(
            built, frame(tables.API_PAYLOADS, [games_payload(1, *games)])
        )

    return load_games


def get_maintenance_status(warehouse):
    return values(upkeep.report(warehouse.spark, upkeep.get_pending_changes(warehouse)))


def test_only_stale_tables_are_flagged_and_refreshed(built, frame, load):
    game_history.rebuild_playoff_form(built)
    analytics.build_analytics(built, [tables.SHOOTING_ZONES, tables.PLAYOFF_UPSETS])
    load(STORED_GAMES[0], game(2, (1, 3), (2, 4)), game(3, (2, 5), (1, 6)))
    built.replace(tables.RAW_STANDINGS, frame(tables.RAW_STANDINGS, [standing(1, 1)]))
    playoff_games_df = frame(tables.RAW_PLAYOFF_GAMES, playoff_run(1, (2, "LLLL")))
    built.replace(tables.RAW_PLAYOFF_GAMES, playoff_games_df)
    assert get_maintenance_status(built) == [
        ("complete_games", "outdated", SEASON, None),
        ("games", "outdated", SEASON, 2),
        ("player_shooting_zones", "current", None, None),
        ("playoff_form", "outdated", SEASON, None),
        ("playoff_upsets", "outdated", SEASON, None),
        ("team_stats", "outdated", SEASON, 2),
    ]

    derived_tables = list(upkeep.refresh_stale_tables(built))
    assert (
        built.read(tables.GAMES).count()
        == built.read(tables.COMPLETE_GAMES).count()
        == 4
    )
    assert built.read(tables.TEAM_STATS).count() == 8
    assert built.read(tables.PLAYOFF_UPSETS).count() == 1
    assert built.version_number(tables.SHOOTING_ZONES) == 1
    assert not built.has(tables.TEAM_FORM) and not built.has(tables.MVP_PROFILES)

    versions = list(map(built.version_number, derived_tables))
    assert upkeep.get_stale_tables(upkeep.refresh_stale_tables(built)) == []
    assert list(map(built.version_number, derived_tables)) == versions


def test_raw_data_change_marks_only_team_form_as_stale(built, load):
    game_history.rebuild_team_form(built)
    load(STORED_GAMES[0])
    assert upkeep.get_stale_tables(upkeep.refresh_stale_tables(built)) == [
        tables.TEAM_FORM
    ]
    assert built.read(tables.GAME_CHANGES).isEmpty()


def test_externally_modified_table_fails_status_check_until_rebuilt(built):
    built.replace(tables.GAMES, built.read(tables.GAMES).limit(1))
    assert [row[:2] for row in get_maintenance_status(built)] == [
        ("games", "unknown"),
        ("team_stats", "current"),
    ]
    commands = [
        "status",
        "status --require-current",
        "catch-up",
        "status --require-current",
    ]
    assert [
        main([*command.split(), "--warehouse", built.root]) for command in commands
    ] == [0, 1, 0, 0]
    assert built.read(tables.GAMES).count() == 2


def test_refresh_is_noop_for_empty_warehouse(warehouse):
    assert upkeep.refresh_stale_tables(warehouse) == {}
    assert get_maintenance_status(warehouse) == []
