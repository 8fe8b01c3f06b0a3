"""Tests for incrementally rebuilding and exporting the seasons whose inputs have changed."""

import pytest
from pyspark.sql.functions import col

from hoopmill import Warehouse
from hoopmill.plans import analytics, freshness, loads, publishing, refresh
from hoopmill.sources import tables
from hoopmill.sources.tables import PLAYOFF_UPSETS, RAW_SHOT_ZONES, SHOOTING_ZONES
from tests.builders import shots_payload, standing, values, write_inputs
from tests.faults import stopped_at

OLD, LAST, NEW = "2022-23", "2023-24", "2024-25"


@pytest.fixture
def store_shots(warehouse, frame):
    """Return a function that overwrites each given season's shot zones with one player's attempts."""

    def overwrite_seasons(attempts_by_season):
        rows = [
            {
                "player_id": 5,
                "season": season,
                "zone": "Mid-Range",
                "fga": fga,
                "fgm": 1,
            }
            for season, fga in attempts_by_season.items()
        ]
        warehouse.replace(
            RAW_SHOT_ZONES, frame(RAW_SHOT_ZONES, rows), list(attempts_by_season)
        )

    return overwrite_seasons


def get_stale_seasons(warehouse, table=SHOOTING_ZONES):
    return freshness.lag(warehouse, table, analytics.TABLE_INPUTS[table]).seasons


def build_and_get_seasons(warehouse, table=SHOOTING_ZONES, **options):
    return analytics.build_analytics(warehouse, [table], **options).seasons[table.name]


def list_season_files(warehouse, season):
    return warehouse.read(SHOOTING_ZONES, [season]).inputFiles()


def test_updated_added_and_deleted_seasons_are_rebuilt_and_exported(
    spark, warehouse, store_shots
):
    snapshot = Warehouse.scratch(spark)
    store_shots({"": 300, OLD: 300, LAST: 300})
    assert build_and_get_seasons(warehouse, changed_only=True) is None
    publishing.export_snapshot(warehouse, snapshot)
    old_season_files = list_season_files(warehouse, OLD), list_season_files(
        snapshot, OLD
    )

    store_shots({LAST: 400, NEW: 500})
    warehouse.delete(RAW_SHOT_ZONES, col("season") == "")
    build_and_get_seasons(warehouse, seasons=[NEW])
    assert build_and_get_seasons(warehouse, changed_only=True) == ["", LAST]
    assert get_stale_seasons(warehouse) == []
    publishing.export_snapshot(warehouse, snapshot)
    for store in (warehouse, snapshot):
        zones_df = store.read(SHOOTING_ZONES)
        assert values(zones_df, "season", "fga") == [
            (OLD, 300),
            (LAST, 400),
            (NEW, 500),
        ]
    assert (
        list_season_files(warehouse, OLD),
        list_season_files(snapshot, OLD),
    ) == old_season_files

    warehouse.delete(SHOOTING_ZONES, col("season") == OLD)
    assert get_stale_seasons(warehouse) is None


def test_single_season_refresh_includes_changes_loaded_by_another_job(warehouse, frame):
    def make_payloads(season, attempts):
        return frame(
            tables.API_PAYLOADS,
            [shots_payload(1, [5, 90, attempts, 0.4], season=season)],
        )

    loads.load_shot_zones(warehouse, make_payloads(OLD, 200))
    build_and_get_seasons(warehouse)
    loads.load_shot_zones(warehouse, make_payloads(OLD, 300))
    refresh.refresh(warehouse, make_payloads(NEW, 400), [NEW])
    zones_df = warehouse.read(SHOOTING_ZONES).filter("fga > 0")
    assert values(zones_df, "season", "fga") == [(OLD, 300), (NEW, 400)]


def test_build_interrupted_before_writing_unresolved_seeds_stays_stale(
    warehouse, frame
):
    build_and_get_seasons(warehouse, PLAYOFF_UPSETS)
    warehouse.replace(
        tables.RAW_STANDINGS, frame(tables.RAW_STANDINGS, [standing(1, 1)])
    )
    with stopped_at(tables.UNRESOLVED_TOP_SEEDS):
        build_and_get_seasons(warehouse, PLAYOFF_UPSETS, changed_only=True)
    build_and_get_seasons(warehouse, PLAYOFF_UPSETS, changed_only=True)
    assert values(warehouse.read(tables.UNRESOLVED_TOP_SEEDS), "team_id") == [1]


def test_staleness_is_unknown_for_source_directory_or_changed_dimension(
    spark, warehouse, frame, tmp_path
):
    profiles = tables.MVP_PROFILES
    winners = tables.MVP_WINNERS
    warehouse.replace(winners, frame(winners, []))
    watermark = freshness.lag(
        warehouse, profiles, analytics.TABLE_INPUTS[profiles]
    ).mark_after()
    warehouse.replace(profiles, frame(profiles, []), mark=watermark)
    assert get_stale_seasons(warehouse, profiles) == []

    warehouse_with_source = Warehouse(
        spark, warehouse.root, write_inputs(tmp_path / "inputs", {})
    )
    assert get_stale_seasons(warehouse_with_source, profiles) is None
    warehouse.replace(
        winners, frame(winners, [{"player_id": 5, "player_name": "Player 5"}])
    )
    assert get_stale_seasons(warehouse, profiles) is None
