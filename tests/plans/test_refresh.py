"""Tests for analytics rebuilds, the scheduled refresh, run and check logs, and publishing."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from hoopmill import Warehouse
from hoopmill.operators import landing
from hoopmill.plans import analytics, publishing, refresh
from hoopmill.plans.gate import QualityGateError
from hoopmill.plans.run_log import recorded_run
from hoopmill.queries.definitions import load_definition
from hoopmill.sources import tables
from tests.builders import (
    GAME_HEADERS,
    playoff_run,
    flat_body,
    payload,
    shots_payload,
    standing,
    team,
    values,
)
from tests.comparison import assert_matches_sql
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_commits, stopped_at


def test_rebuild_overwrites_tables_and_appends_to_check_log(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    first_build = analytics.build_analytics(warehouse)
    second_build = analytics.build_analytics(warehouse)
    assert values(second_build.sizes()) == values(first_build.sizes())

    check_log_df = warehouse.read(tables.CHECK_LOG)
    assert check_log_df.count() == 2 * second_build.checks.count()
    assert len(set(values(check_log_df, "table_name", "check_name"))) == 8
    assert set(values(check_log_df, "passed", "error_message IS NULL")) == {
        (True, True),
        (False, False),
    }
    for audit_table in (tables.UNRESOLVED_TOP_SEEDS, tables.WINNERS_WITHOUT_STANDINGS):
        assert_matches_sql(
            warehouse.read(audit_table), load_definition(audit_table.name), awkward_dir
        )


def test_incremental_rebuild_matches_full_rebuild(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    initial_build = analytics.build_analytics(warehouse, seasons=["2023-24"])
    for raw_table in (
        tables.RAW_SHOT_ZONES,
        tables.RAW_PLAYOFF_GAMES,
        tables.RAW_PLAYER_SEASONS,
    ):
        warehouse.delete(raw_table, expr("season = '2023-24' AND league_id = 1"))
    incremental_build = analytics.build_analytics(warehouse, seasons=["2023-24"])
    full_build = analytics.build_analytics(warehouse)
    for name, df in full_build.tables.items():
        assert (
            values(incremental_build.tables[name])
            == values(df)
            != values(initial_build.tables[name])
        )
        rewritten_files = set(incremental_build.tables[name].inputFiles()) ^ set(
            initial_build.tables[name].inputFiles()
        )
        assert all("/season=2023-24/" in path for path in rewritten_files)


def test_refresh_rebuilds_other_season_affected_by_correction(warehouse, frame):
    (lost_game,) = playoff_run(1, (8, "L"))
    warehouse.replace(
        tables.RAW_STANDINGS, frame(tables.RAW_STANDINGS, [standing(1, 1)])
    )
    warehouse.replace(
        tables.RAW_PLAYOFF_GAMES, frame(tables.RAW_PLAYOFF_GAMES, [lost_game])
    )
    initial_build = analytics.build_analytics(warehouse, [tables.PLAYOFF_UPSETS])
    assert values(initial_build.tables["playoff_upsets"], "series_result") == ["0-1"]

    body = flat_body(
        [*GAME_HEADERS, "WL"],
        [[lost_game["game_id"], "2023-11-01", 1, "A vs. B", 9, "W"]],
    )
    correction = payload(1, landing.PLAYOFF_LOGS, body, season="2024-25")
    refresh.refresh(warehouse, frame(tables.API_PAYLOADS, [correction]), ["2024-25"])
    assert warehouse.read(tables.PLAYOFF_UPSETS).isEmpty()


def test_refresh_recovers_from_interruption_at_every_stage(spark, small_dir):
    warehouse = Warehouse.scratch(spark, small_dir)
    payloads = warehouse.read(tables.API_PAYLOADS)
    for stage in (tables.RAW_SHOT_ZONES, tables.PLAYOFF_UPSETS, tables.CHECK_LOG):
        with stopped_at(stage):
            refresh.refresh(warehouse, payloads)
    report_df = refresh.refresh(warehouse, payloads)
    assert_matches_sql(report_df, load_definition("weekly_refresh"), small_dir)

    columns = ("league_id", "status", "error_message")
    failed_runs = [(None, "failed", f"OSError: {INJECTED_FAILURE_MESSAGE}")] * 3
    assert (
        values(warehouse.read(tables.RUN_LOG), *columns)
        == values(report_df, *columns) + failed_runs
    )


def test_quality_gate_checks_only_current_run_and_does_not_block_writes(
    warehouse, frame
):
    def run_refresh(fg_pct):
        responses = [shots_payload(1, [5, 90, 200, fg_pct])]
        return refresh.refresh(warehouse, frame(tables.API_PAYLOADS, responses))

    warehouse.replace(tables.TEAMS, frame(tables.TEAMS, [team(1)]))
    with pytest.raises(QualityGateError) as exc_info:
        refresh.enforce_quality_gate(warehouse, run_refresh(4.5))
    assert "fg_pct_in_range: 1 failed of 6" in exc_info.value.failures.first().message
    assert warehouse.read(tables.SHOOTING_ZONES).count() == 6
    refresh.enforce_quality_gate(warehouse, run_refresh(0.45))
    runs = values(
        warehouse.read(tables.RUN_LOG), "start_time", "status", "records_processed"
    )
    assert [row[1:] for row in runs] == [("failed", 6), ("success", 6)]


def test_run_log_records_execution_date_and_duration(warehouse):
    execution_date = datetime(2025, 1, 6)
    with recorded_run(warehouse, "trial", execution_date):
        pass
    (run,) = warehouse.read(tables.RUN_LOG).collect()
    assert (run.dag_name, run.execution_date, run.status) == (
        "trial",
        execution_date,
        "success",
    )
    assert run.duration_seconds == int((run.end_time - run.start_time).total_seconds())


def test_run_log_write_failure_does_not_mask_job_error(warehouse):
    with (
        failing_commits(tables.RUN_LOG),
        pytest.raises(ZeroDivisionError),
        recorded_run(warehouse, "trial"),
    ):
        raise ZeroDivisionError


def test_published_views_match_sql_and_depend_only_on_snapshot(spark, awkward_dir):
    snapshot = Warehouse.scratch(spark)
    warehouse = Warehouse.scratch(spark, awkward_dir)
    export_before_build = values(publishing.export_snapshot(warehouse, snapshot))
    analytics.build_analytics(warehouse)
    assert (
        values(publishing.export_snapshot(warehouse, snapshot)) == export_before_build
    )
    for table in publishing.SNAPSHOT_TABLES:
        assert values(snapshot.read(table)) == values(warehouse.read(table))

    view_names = values(publishing.publish_views(snapshot), "view_name")
    assert len(view_names) == 12
    for name in view_names:
        assert_matches_sql(
            snapshot.read(snapshot.describe(name)), load_definition(name), awkward_dir
        )
