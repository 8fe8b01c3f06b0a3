"""Tests for loading standings, playoff logs, player seasons, shot zones and MVP stat lines."""

import json

import pytest

from hoopmill import Warehouse
from hoopmill.operators import awards, landing, shooting
from hoopmill.plans import loads
from hoopmill.sources import tables
from hoopmill.sources.increments import BUCKETS_SETTING
from tests.builders import SEASON, flat_body, payload, shots_payload, values

PLAYERS_BODY = flat_body(
    ["PLAYER_ID", "TEAM_ID", "MIN", "PTS", "FGA", "FTA"],
    [[1, 7, 36, 30, 20, 5], [2, 7, 15, 10, "NaN", 2]],
)
TEAM_WINS_BODY = flat_body(["TEAM_ID", "W"], [[7, 50], [7, 57], [7, None]])


@pytest.mark.parametrize(
    "load",
    [
        loads.load_standings,
        loads.load_playoff_games,
        loads.load_player_seasons,
        loads.load_shot_zones,
        loads.load_league_averages,
    ],
)
def test_load_is_idempotent(spark, awkward_dir, load):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    payloads = warehouse.read(tables.API_PAYLOADS)
    first_load_df = load(warehouse, payloads)
    assert values(load(warehouse, payloads)) == values(first_load_df)


@pytest.mark.parametrize(
    ("load", "endpoint", "header"),
    [
        (loads.load_standings, landing.STANDINGS, "TeamID"),
        (loads.load_player_seasons, landing.PLAYER_SEASONS, "PLAYER_ID"),
        (loads.load_shot_zones, landing.SHOT_LOCATIONS, None),
    ],
)
def test_correction_rewrites_only_affected_buckets_even_across_leagues(
    warehouse, frame, configure, load, endpoint, header
):
    def load_responses(*ids_and_leagues):
        responses = [
            (
                payload(
                    entity_id,
                    endpoint,
                    flat_body([header], [[entity_id]]),
                    league_id=league_id,
                )
                if header
                else shots_payload(entity_id, [entity_id], league_id=league_id)
            )
            for entity_id, league_id in ids_and_leagues
        ]
        stored_df = load(warehouse, frame(tables.API_PAYLOADS, responses))
        return stored_df, {path.rpartition("/")[0] for path in stored_df.inputFiles()}

    configure({BUCKETS_SETTING: "8"})
    initial_df, initial_dirs = load_responses(*[(n, n) for n in range(1, 41)])
    _, corrected_dirs = load_responses((1, 1))
    final_df, final_dirs = load_responses((1, 2))
    assert [
        len(initial_dirs),
        len(initial_dirs - corrected_dirs),
        len(corrected_dirs - final_dirs),
    ] == [8, 1, 2]
    assert final_df.count() == initial_df.count()
    assert set(values(final_df.filter(f"{final_df.columns[0]} = 1"), "league_id")) == {
        2
    }


def test_only_requested_seasons_are_loaded(warehouse, frame):
    responses = [
        payload(n, landing.PLAYER_SEASONS, PLAYERS_BODY, season=str(n))
        for n in (1, 2, 3)
    ]
    stored_df = loads.load_player_seasons(
        warehouse, frame(tables.API_PAYLOADS, responses), ["1", "3"]
    )
    assert set(values(stored_df, "season")) == {"1", "3"}


def test_builds_can_read_fields_stored_only_in_raw_data(warehouse, frame):
    responses = [
        payload(1, landing.PLAYER_SEASONS, PLAYERS_BODY),
        shots_payload(2, [5, 90, 200]),
    ]
    payloads = frame(tables.API_PAYLOADS, responses)
    player_stats_df = awards.add_shooting_stats(
        loads.load_player_seasons(warehouse, payloads)
    )
    assert values(player_stats_df, "player_id", "ts_pct") == [(1, 0.676), (2, None)]
    zones_df = shooting.shooting_zones(loads.load_shot_zones(warehouse, payloads))
    assert values(zones_df, "team_id") == [1] * 6


def test_zones_for_each_player_are_stored_in_one_file(warehouse, frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    responses = [shots_payload(1, *[[player_id] for player_id in range(50)])]
    stored_df = loads.load_shot_zones(warehouse, frame(tables.API_PAYLOADS, responses))
    assert len(stored_df.inputFiles()) > 1
    assert len(set(values(stored_df, "player_id", "input_file_name()"))) == 50


def test_winner_stats_include_team_wins_and_seasons_without_winner_are_reported(
    warehouse, frame
):
    warehouse.replace(tables.MVP_WINNERS, frame(tables.MVP_WINNERS, [{"player_id": 1}]))
    responses = [
        payload(1, landing.PLAYER_SEASONS, PLAYERS_BODY),
        payload(2, landing.PLAYER_SEASONS, PLAYERS_BODY, season="2024-25"),
        payload(3, landing.TEAM_SEASONS, TEAM_WINS_BODY),
    ]
    loads.load_winner_lines(warehouse, frame(tables.API_PAYLOADS, responses))
    (mvp_row,) = warehouse.read(tables.RAW_MVP_SEASONS).collect()
    assert (mvp_row.player_id, mvp_row.season) == (1, SEASON)
    assert (
        json.loads(mvp_row.raw_data).items() >= {"FGA": "20", "team_wins": "57"}.items()
    )
    assert values(warehouse.read(tables.SEASONS_WITHOUT_WINNER)) == [(1, "2024-25")]


def test_single_season_load_preserves_report_for_other_seasons(warehouse, frame):
    responses = [
        payload(n, landing.PLAYER_SEASONS, PLAYERS_BODY, season=str(n))
        for n in (1, 2, 3)
    ]
    payloads = frame(tables.API_PAYLOADS, responses)
    loads.load_winner_lines(warehouse, payloads)
    winner_df = frame(tables.MVP_WINNERS, [{"season": "2", "player_id": 1}])
    warehouse.replace(tables.MVP_WINNERS, winner_df)
    loads.load_winner_lines(warehouse, payloads, ["2"])
    assert values(warehouse.read(tables.SEASONS_WITHOUT_WINNER), "season") == ["1", "3"]


def test_league_averages_record_min_minutes_threshold(warehouse, frame):
    warehouse.replace(tables.MVP_WINNERS, frame(tables.MVP_WINNERS, [{"player_id": 1}]))
    payloads = frame(
        tables.API_PAYLOADS, [payload(1, landing.PLAYER_SEASONS, PLAYERS_BODY)]
    )
    columns = ("qualified_players", "avg_pts", "min_minutes")
    assert values(loads.load_league_averages(warehouse, payloads), *columns) == [
        (1, 30, 20)
    ]
    lower_threshold_df = loads.load_league_averages(warehouse, payloads, min_minutes=15)
    assert values(lower_threshold_df, *columns) == [(2, 20, 15)]
