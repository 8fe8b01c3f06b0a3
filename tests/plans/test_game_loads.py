"""Tests for loading games and deriving completed games and team form from them."""

from datetime import datetime, timedelta

import pytest

from hoopmill import Warehouse
from hoopmill.operators import landing
from hoopmill.plans import backfill, game_history, game_loads
from hoopmill.plans.game_loads import SeasonResult
from hoopmill.plans.ingestion import run_ingestion
from hoopmill.queries.definitions import load_definition
from hoopmill.sources import tables
from hoopmill.sources.inputs import read_files
from tests.builders import (
    INGESTED_AT,
    SEASON,
    day,
    flat_body,
    game,
    games_payload,
    payload,
    team,
    values,
)
from tests.comparison import assert_matches_sql
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_commits, stopped_at

SNAPSHOT_PAYLOAD = payload(9, landing.TEAM_SEASONS, flat_body(["TEAM_ID"], [[1]]))
ON_DAY_10 = datetime(2023, 11, 10, 8)


@pytest.fixture
def landed(frame):
    return lambda *responses: frame(tables.API_PAYLOADS, responses)


def test_upsert_updates_scores_and_status_but_preserves_game_identity(
    warehouse, frame, landed
):
    existing_games = [
        game(1, (1, None), (2, None), game_status="scheduled"),
        *[game(number, (1, 100), (2, 90)) for number in (2, 3, 4)],
    ]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, existing_games))
    rescheduled_swapped_game = game(1, (2, 110), (1, 80), game_date=day(9))
    payloads = landed(
        games_payload(
            1, rescheduled_swapped_game, game(5, (1, 88), (2, 70)), season="2024-25"
        ),
        games_payload(2, game(2, (1, None), (2, None)), fetched_at=INGESTED_AT),
        games_payload(
            3,
            game(3, (1, 1), (2, 2)),
            fetched_at=INGESTED_AT - timedelta(microseconds=1),
        ),
        payload(4, landing.GAME_SIDES, None),
    )
    upserted_df = game_loads.load_games(warehouse, payloads).stored
    columns = (
        "game_id",
        "game_date",
        "season",
        "home_team_id",
        "home_team_score",
        "game_status",
    )
    assert values(
        upserted_df, *columns, "get_json_object(raw_data, '$.team_1.PTS')"
    ) == [
        ("001", day(1), SEASON, 1, 110, "final", "80"),
        ("002", day(2), SEASON, 1, None, "scheduled", None),
        ("003", day(3), SEASON, 1, 100, "final", None),
        ("004", day(4), SEASON, 1, 100, "final", None),
        ("005", day(5), "2024-25", 1, 88, "final", "88"),
    ]
    assert values(game_loads.load_games(warehouse, payloads).stored) == values(
        upserted_df
    )


def test_lookback_window_is_inclusive_and_may_be_empty(warehouse, landed):
    games = [game(number, (1, 9), (2, 8)) for number in (2, 3, 9, 11)]
    payloads = landed(games_payload(1, *games, fetched_at=ON_DAY_10))
    empty_result = game_loads.load_recent_games(warehouse, payloads, days_back=0)
    assert empty_result.success
    assert empty_result.written().isEmpty()
    game_loads.load_recent_games(warehouse, payloads, days_back=1)
    week_result = game_loads.load_recent_games(warehouse, payloads)
    assert values(week_result.written(), "game_id", "action") == [
        ("003", "inserted"),
        ("009", "updated"),
    ]


def test_backfill_reports_each_season_and_continues_after_unreadable_response(
    warehouse, landed
):
    payloads = landed(
        games_payload(1, *[game(number, (1, 9), (2, 8)) for number in (1, 2, 3)]),
        payload(2, landing.GAME_SIDES, "<html>", season="2022-23"),
        games_payload(3, game(4, (1, 9), (2, 8), game_date=day(2)), season="2021-22"),
    )
    result = backfill.backfill_games(
        warehouse, payloads, ["2022-23", SEASON], day(2), day(3)
    )
    assert result.seasons == (
        SeasonResult("2022-23", day(2), day(3), 0, "no readable response has landed"),
        SeasonResult(SEASON, day(2), day(3), 2),
    )
    assert (result.success, result.total_games) == (False, 2)
    assert values(result.stored, "game_id") == ["002", "003"]


def test_corrupt_file_in_one_season_does_not_block_other_seasons(
    spark, warehouse, landed, tmp_path
):
    landing_dir = tmp_path / "landing"
    landed(
        games_payload(1, game(1, (1, 9), (2, 8)), fetched_at=ON_DAY_10),
        games_payload(
            2, game(2, (1, 9), (2, 8)), fetched_at=ON_DAY_10, season="2022-23"
        ),
    ).write.partitionBy("season").parquet(str(landing_dir))
    (landing_dir / "season=2022-23" / "damaged.parquet").write_text(
        "made up for the test"
    )

    payloads = read_files(spark, str(landing_dir), tables.API_PAYLOADS)
    result = backfill.backfill_games(warehouse, payloads, ["2022-23", SEASON])
    failed_season, loaded_season = result.seasons
    assert "damaged.parquet" in failed_season.error
    assert (loaded_season.error, values(result.stored, "game_id")) == (None, ["001"])
    assert values(result.report()) == [(1, SEASON, 1, 1, 1, 1)]


def test_snapshots_are_loaded_even_if_game_load_fails(warehouse, frame, landed):
    warehouse.replace(tables.TEAMS, frame(tables.TEAMS, [team(1)]))
    with failing_commits(tables.RAW_GAMES):
        ingestion = run_ingestion(warehouse, landed(SNAPSHOT_PAYLOAD))
    assert (ingestion.success, ingestion.failures) == (
        False,
        [f"OSError: {INJECTED_FAILURE_MESSAGE}"],
    )
    assert warehouse.read(tables.RAW_TEAM_STATS).count() == 1


def test_games_are_loaded_even_if_no_team_is_active(warehouse, landed):
    payloads = landed(
        SNAPSHOT_PAYLOAD,
        games_payload(1, game(9, (1, 9), (2, 8)), fetched_at=ON_DAY_10),
    )
    ingestion = run_ingestion(warehouse, payloads, "historical", days=1)
    (failure,) = ingestion.failures
    assert failure.startswith("NoActiveTeamsError")
    assert warehouse.read(tables.RAW_GAMES).count() == 1
    with pytest.raises(ExceptionGroup):
        ingestion.report()


def test_option_for_another_mode_is_rejected_before_any_write(warehouse, landed):
    with pytest.raises(TypeError, match="seasons"):
        run_ingestion(warehouse, landed(), "recent", seasons=[SEASON])
    assert not warehouse.holds(tables.RAW_GAMES)


def test_update_retains_retracted_game_and_rebuild_drops_it(warehouse, frame):
    def write_raw_games(*home_scores):
        rows = [
            game(number, (1, score), (2, 5)) for number, score in enumerate(home_scores)
        ]
        warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, rows))

    write_raw_games(9, 9, 9)
    game_history.update_games(warehouse)
    write_raw_games(9, 1, None, 9)
    assert game_history.update_games(warehouse, ["2019-20"]).isEmpty()
    assert values(
        game_history.update_games(warehouse), "game_id", "winner_id", "action"
    ) == [
        ("000", 1, "unchanged"),
        ("001", 2, "updated"),
        ("002", 1, "retained"),
        ("003", 1, "inserted"),
    ]
    game_history.rebuild_game_tables(warehouse)
    assert values(warehouse.read(tables.GAMES), "game_id") == ["000", "001", "003"]


def test_game_pipeline_recovers_from_interruption_at_every_stage(spark, small_dir):
    warehouse = Warehouse.scratch(spark, small_dir)
    payloads = warehouse.read(tables.API_PAYLOADS)
    stages = (tables.RAW_GAMES, tables.GAMES, tables.TEAM_STATS)
    for stage in stages:
        with stopped_at(stage):
            game_history.refresh_game_history(warehouse, payloads)
    row_counts = game_history.refresh_game_history(warehouse, payloads)
    assert row_counts == {stage.name: warehouse.read(stage).count() for stage in stages}
    team_stats_df = warehouse.read(tables.TEAM_STATS)
    assert_matches_sql(
        team_stats_df, load_definition("game_history_refresh"), small_dir
    )
