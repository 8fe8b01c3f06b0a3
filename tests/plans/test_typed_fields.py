"""Tests for backfilling the typed columns extracted from raw JSON and building from them."""

import json
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql.functions import lit

from hoopmill import Warehouse
from hoopmill.plans import analytics, loads, maintenance, typed_fields
from hoopmill.queries.catalog import all_queries
from hoopmill.queries.definitions import load_definition
from hoopmill.sources import tables
from tests.builders import shots_payload, values
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at

SPLITS = tables.RAW_SHOT_ZONES
PLAYERS = tables.RAW_PLAYER_SEASONS
RAW_PAYLOADS = [shots_payload(1, [4], season="a")]
BUILD_JOBS_BY_TABLE = {
    tables.SHOOTING_ZONES: "build_shooting_zones",
    tables.MVP_PROFILES: "build_mvp_profiles",
}


def split(player_id, season, team_id):
    raw_data = json.dumps({"row": [player_id, "A", team_id]})
    return {
        "player_id": player_id,
        "season": season,
        "zone": "Mid-Range",
        "raw_data": raw_data,
    }


def stored(warehouse, *columns):
    return values(
        typed_fields.read_stored_fields(warehouse), "player_id", *columns, "filled_by"
    )


def test_backfill_preserves_malformed_rows_and_existing_columns(warehouse, frame):
    # The last three JSON strings are intentionally malformed.
    raw_values = [
        '{"FGA": 12.25, "FTA": "3"}',
        None,
        '{"FGA": 1',
        '{"FGA": 1} x',
        "{'FGA': 1}",
    ]
    players_df = frame(
        PLAYERS, [{"player_id": n, "raw_data": raw} for n, raw in enumerate(raw_values)]
    )
    extended_table = replace(PLAYERS, columns={**PLAYERS.columns, "note": "string"})
    original_rows = values(
        warehouse.replace(extended_table, players_df.withColumn("note", lit("kept")))
    )

    assert typed_fields.backfill(warehouse) == {
        SPLITS.name: [],
        PLAYERS.name: ["2023-24"],
    }
    assert stored(warehouse, "fga_per_game", "fta_per_game") == [
        (0, Decimal("12.3"), 3, "backfill"),
        *[(n, None, None, "backfill") for n in range(1, 5)],
    ]
    assert values(warehouse.read(extended_table)) == original_rows
    version = warehouse.version_number(PLAYERS)
    typed_fields.backfill(warehouse)
    assert warehouse.version_number(PLAYERS) == version


def test_interrupted_backfill_resumes_after_intervening_load(warehouse, frame):
    warehouse.replace(
        SPLITS, frame(SPLITS, [split(1, "a", 0), split(2, "b", 7), split(3, "c", 8)])
    )
    for after_commit in (False, True):
        with stopped_at(SPLITS, after_commit):
            typed_fields.backfill(warehouse, seasons_per_commit=1)
    assert "raw_data" in typed_fields.read(warehouse, SPLITS).columns
    assert "raw_data" not in typed_fields.read(warehouse, SPLITS, ["c"]).columns

    loads.load_shot_zones(warehouse, frame(tables.API_PAYLOADS, RAW_PAYLOADS))
    assert typed_fields.backfill(warehouse)[SPLITS.name] == ["a", "b"]
    assert set(stored(warehouse, "team_id")) == {
        (1, 0, "backfill"),
        (2, 7, "backfill"),
        (3, 8, "backfill"),
        (4, 1, "load"),
    }


def test_typed_fields_are_invalidated_by_write_that_omits_them(warehouse, frame):
    loads.load_shot_zones(warehouse, frame(tables.API_PAYLOADS, RAW_PAYLOADS))
    assert typed_fields.get_seasons_to_backfill(warehouse, SPLITS) == []
    warehouse.update(
        SPLITS, frame(SPLITS, [split(4, "a", 9)]), lambda _, incoming_df: incoming_df
    )
    assert "team_id" not in typed_fields.read(warehouse, SPLITS).columns
    typed_fields.backfill(warehouse)
    assert stored(warehouse, "team_id") == [(4, 1, "load")] * 5 + [(4, 9, "backfill")]


def test_builds_and_queries_match_sql_without_reading_raw_data(
    spark, awkward_dir, capsys
):
    def assert_matches_sql_without_raw_data(df, name):
        df.explain("formatted")
        assert "raw_data" not in capsys.readouterr().out
        assert_matches_sql(df, load_definition(name), awkward_dir)

    warehouse = Warehouse.scratch(spark, awkward_dir)
    maintenance.import_tables(warehouse)
    read_table = partial(typed_fields.read, Warehouse.scratch(spark, warehouse.root))
    for table, name in BUILD_JOBS_BY_TABLE.items():
        assert_matches_sql_without_raw_data(
            analytics.derive_analytics_table(table, read_table)[table], name
        )
    for name in ("team_shot_profiles", "player_directory", "player_true_shooting"):
        assert_matches_sql_without_raw_data(
            all_queries()[name](spark, warehouse.root), name
        )
