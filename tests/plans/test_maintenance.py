"""Tests for dimension loads and corrections, game validation, schema migration and purges."""

from dataclasses import replace

import pytest

from hoopmill.plans import dimensions, game_history, maintenance, screening
from hoopmill.sources import tables
from tests.builders import game, games_payload, team, values
from tests.faults import stopped_at

GAMES = [game(1, (1, 9), (2, 8)), game(2, (2, 9), (90, 8)), game(3, (1, 9), (2, 8))]


def winners(*seasons_and_teams):
    return [
        {"season": season, "player_id": 1, "team_id": team_id}
        for season, team_id in seasons_and_teams
    ]


def test_dimension_load_fills_defaults_and_rejects_winners_with_unknown_teams(
    warehouse, frame
):
    teams_df = frame(tables.TEAMS, [team(1, is_active=None), team(2, is_active=False)])
    winners_df = frame(tables.MVP_WINNERS, winners(("a", 1), ("b", None), ("c", 3)))
    for _ in range(2):
        loaded_df = dimensions.replace_dimensions(warehouse, teams_df, winners_df)
        assert values(loaded_df, "is_active", "mvp_seasons") == [(False, 0), (True, 1)]
    assert values(warehouse.read(tables.MVP_WINNERS), "season") == ["a", "b"]
    assert values(warehouse.read(tables.REJECTED_WINNERS), "season") == ["c"]


def test_dimension_with_duplicate_or_null_key_is_rejected(warehouse, frame):
    duplicates_df = frame(tables.MVP_WINNERS, winners(("a", 1), ("a", 2)))
    with pytest.raises(dimensions.InvalidDimensionError, match="mvp_winners"):
        dimensions.add_missing_winners(warehouse, duplicates_df)
    with pytest.raises(dimensions.InvalidDimensionError, match="teams"):
        dimensions.replace_dimensions(
            warehouse, frame(tables.TEAMS, [team(None)]), duplicates_df.limit(1)
        )
    assert not warehouse.holds(tables.MVP_WINNERS)


def test_adding_winners_preserves_existing_seasons(warehouse, frame):
    warehouse.replace(tables.MVP_WINNERS, frame(tables.MVP_WINNERS, winners(("a", 1))))
    winners_df = frame(tables.MVP_WINNERS, winners(("a", 2), ("b", 2)))
    for is_new in (True, False):
        stored_df = dimensions.add_missing_winners(warehouse, winners_df)
        assert values(stored_df, "season", "team_id", "inserted") == [
            ("a", 1, False),
            ("b", 2, is_new),
        ]


def test_corrected_winners_are_stored(warehouse, frame):
    # The player name is fictional.
    for table, player_id in ((tables.MVP_WINNERS, 1), (tables.RAW_PLAYER_SEASONS, 2)):
        warehouse.replace(
            table, frame(table, [{"player_id": player_id, "player_name": "Ana Vel"}])
        )
    for status in ("corrected", "confirmed"):
        corrected_df = dimensions.correct_winners(warehouse)
        assert values(corrected_df, "player_id", "status") == [(2, status)]


def test_every_landed_game_is_either_accepted_or_quarantined(warehouse, frame):
    warehouse.replace(tables.TEAMS, frame(tables.TEAMS, [team(1), team(2)]))
    payloads = frame(tables.API_PAYLOADS, [games_payload(1, *GAMES)])
    screening.validate_landed_games(warehouse, payloads)
    valid_df, quarantined_df = map(
        warehouse.read, (tables.ADMITTED_GAMES, tables.QUARANTINED_GAMES)
    )
    assert values(valid_df.dropna(), "game_id") == ["001", "003"]
    assert values(quarantined_df, "game_id", "reason") == [("002", "away")]
    assert values(screening.load_admitted_games(warehouse), "game_id") == ["001", "003"]


def test_validation_results_accumulate_and_revalidation_reclassifies_games(
    warehouse, frame
):
    def validate_games(payload_id, *games, max_team_id=89):
        payloads = frame(tables.API_PAYLOADS, [games_payload(payload_id, *games)])
        screening.record_violations(warehouse, payloads)
        screening.validate_landed_games(warehouse, payloads, (1, max_team_id))
        result_tables = (tables.ADMITTED_GAMES, tables.QUARANTINED_GAMES)
        return [
            values(warehouse.read(table), "payload_id", "game_id")
            for table in result_tables
        ]

    assert validate_games(1, GAMES[0], GAMES[1], GAMES[1]) == [
        [(1, "001")],
        [(1, "002")],
    ]
    assert validate_games(2, GAMES[2], GAMES[2]) == [
        [(1, "001"), (2, "003")],
        [(1, "002")],
    ]
    revalidated = validate_games(1, GAMES[0], GAMES[1], GAMES[1], max_team_id=99)
    assert revalidated == [[(1, "001"), (1, "002"), (2, "003")], []]
    violations_df = warehouse.read(tables.CONSTRAINT_VIOLATIONS)
    assert values(violations_df, "payload_id", "row_position") == [
        (1, 4),
        (1, 5),
        (2, 2),
        (2, 3),
    ]


def test_migration_covers_every_stored_table(warehouse, frame):
    legacy_table = replace(
        tables.TEAMS, columns=dict(list(tables.TEAMS.columns.items())[:-2])
    )
    warehouse.replace(legacy_table, frame(tables.TEAMS, [team(1)]))
    assert maintenance.migrate_tables(warehouse) == {"teams": ["division", "is_active"]}
    assert maintenance.migrate_tables(warehouse) == {}
    assert values(warehouse.read(tables.TEAMS), "team_id", "is_active") == [(1, None)]


@pytest.fixture
def with_guest(warehouse, frame):
    warehouse.replace(tables.TEAMS, frame(tables.TEAMS, [team(1), team(2), team(90)]))
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, GAMES))
    game_history.rebuild_game_tables(warehouse)
    return warehouse


def test_purge_updates_opponent_stats_and_is_idempotent(with_guest):
    assert values(maintenance.purge_teams(with_guest, 90, 99)) == [
        ("games", 3, 1, 2),
        ("raw_games", 3, 1, 2),
        ("team_stats", 6, 1, 4),
        ("teams", 3, 1, 2),
    ]
    assert set(values(maintenance.purge_teams(with_guest, 90, 99), "rows_deleted")) == {
        0
    }


def test_rerun_completes_interrupted_purge(with_guest):
    for stage in (tables.GAMES, tables.TEAM_STATS):
        with stopped_at(stage):
            maintenance.purge_teams(with_guest, 90, 99)
    maintenance.purge_teams(with_guest, 90, 99)
    team_stats_df = with_guest.read(tables.TEAM_STATS)
    assert values(team_stats_df, "team_id", "wins", "losses") == [
        (1, 1, 0),
        (1, 2, 0),
        (2, 0, 1),
        (2, 0, 2),
    ]
