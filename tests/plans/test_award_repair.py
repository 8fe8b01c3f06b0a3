"""Tests for repairing incorrectly entered award winners. The players are fictional."""

from decimal import Decimal

from hoopmill import Warehouse
from hoopmill.operators import landing
from hoopmill.plans.award_repair import repair_profiles
from hoopmill.sources import tables
from tests.builders import flat_body, payload, values, write_inputs
from tests.faults import stopped_at


def player_row(league_id, player_id, name, **columns):
    return {
        "league_id": league_id,
        "player_id": player_id,
        "player_name": name,
        **columns,
    }


def player_payload(league_id, *row):
    body = flat_body(["PLAYER_ID", "PLAYER_NAME", "PTS", "REB"], [row])
    return payload(league_id, landing.PLAYER_SEASONS, body, league_id=league_id)


INPUTS = {
    tables.MVP_WINNERS: [
        player_row(league, 10 * league, "Ana Vel") for league in range(1, 6)
    ],
    tables.RAW_PLAYER_SEASONS: [
        player_row(1, 10, "Ana Vel", points_per_game=20),
        player_row(2, 20, "Ana Vel", points_per_game=20),
        player_row(3, 30, "Bo Tarn", points_per_game=5),
    ],
    tables.API_PAYLOADS: [
        player_payload(2, 20, "Ana Vel", 20, 7),
        player_payload(3, 31, "Ána Vel", 30, 7),
        player_payload(4, 40, "Ana Vel", 25, 7),
    ],
}


def test_assigns_first_matching_repair_action_to_each_winner(answer):
    columns = ("typed_player_id", "player_id", "status", "action")
    points_delta = "new_points_per_game - old_points_per_game"
    assert answer("repair_mvp_profiles", INPUTS, *columns, points_delta) == [
        (10, 10, "confirmed", "unchanged", Decimal(0)),
        (20, 20, "confirmed", "updated", Decimal(0)),
        (30, 31, "corrected", "replaced", Decimal(25)),
        (40, 40, "confirmed", "added", None),
        (50, 50, "unmatched", "missing", None),
    ]


def test_retrying_interrupted_repair_is_idempotent(spark, tmp_path):
    warehouse = Warehouse.scratch(spark, write_inputs(tmp_path, INPUTS))
    payloads = warehouse.read(tables.API_PAYLOADS)
    for failing_table in (tables.RAW_PLAYER_SEASONS, tables.CHECK_LOG):
        with stopped_at(failing_table):
            repair_profiles(warehouse, payloads)
    assert set(values(repair_profiles(warehouse, payloads), "action")) == {
        "unchanged",
        "missing",
    }
    assert values(warehouse.read(tables.MVP_PROFILES), "player_id") == [10, 20, 31, 40]
    assert len(set(values(warehouse.read(tables.CHECK_LOG), "check_name"))) == 3
