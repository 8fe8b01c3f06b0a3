"""Tests that stored counts and reconciliation detect any write and skip unchanged seasons."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql.functions import col, expr, lit

from hoopmill import Warehouse
from hoopmill.operators import checks
from hoopmill.operators.merge import diff_table_versions
from hoopmill.plans import analytics, game_changes, maintenance, refresh
from hoopmill.plans.reconciliation import INPUTS, reconcile
from hoopmill.plans.season_counts import get_current_counts
from hoopmill.queries.definitions import load_definition
from hoopmill.sources import tables
from tests.builders import SEASON, standing, values
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at

DEFINITIONS = (
    "process_games",
    "calculate_team_stats",
    "build_shooting_zones",
    "build_playoff_upsets",
    "build_mvp_profiles",
)


def get_input_files(warehouse, stored_tables):
    return {
        path for table in stored_tables for path in warehouse.read(table).inputFiles()
    }


def test_single_season_refresh_skips_other_partitions_and_logs_same_checks(
    spark, awkward_dir
):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    payloads = warehouse.read(tables.API_PAYLOADS)
    full_refresh_report = values(refresh.refresh(warehouse, payloads))
    initial_checks = values(warehouse.read(tables.CHECK_LOG).drop("check_date"))

    raw_tables = (
        tables.RAW_STANDINGS,
        tables.RAW_PLAYER_SEASONS,
        tables.RAW_SHOT_ZONES,
    )
    all_files = get_input_files(warehouse, (*analytics.ANALYTICS_TABLES, *raw_tables))
    other_season_files = [
        path for path in all_files if f"/season={SEASON}/" not in path
    ]
    assert 0 < len(other_season_files) < len(all_files)
    for path in other_season_files:
        Path(unquote(urlparse(path).path)).write_text(
            "damaged on purpose, so that a read fails"
        )

    non_game_log_payloads = payloads.filter("endpoint <> 'leaguegamelog'")
    assert (
        values(refresh.refresh(warehouse, non_game_log_payloads, [SEASON]))
        == full_refresh_report
    )
    check_log_df = warehouse.read(tables.CHECK_LOG).drop("check_date")
    assert values(check_log_df) == [row for row in initial_checks for _ in range(2)]


def test_counts_reflect_changes_from_any_writer(warehouse, frame):
    table = tables.RAW_STANDINGS
    rows = [standing(1, 1, season=season) for season in ("a", "b", "")]
    warehouse.replace(table, frame(table, rows))
    get_current_counts(warehouse, [table])
    warehouse.append(table, frame(table, [standing(2, 1, season="a")]))
    warehouse.delete(table, expr("season = 'b'"))

    expected_counts = values(checks.compute_table_counts(table, warehouse.read(table)))
    for _ in range(2):
        assert (
            values(get_current_counts(warehouse, [table]).drop("table_name", "stamp"))
            == expected_counts
        )
    assert warehouse.version_number(tables.SEASON_COUNTS) == 2


def test_diff_detects_outdated_orphaned_missing_and_duplicate_rows(frame):
    def make_team_stats(*team_wins):
        return frame(
            tables.TEAM_STATS,
            [{"team_id": team_id, "wins": wins} for team_id, wins in team_wins],
        )

    stored_df = make_team_stats((1, None), (2, 1), (3, None), (4, 1), (6, 1), (6, 1))
    recomputed_df = make_team_stats((1, None), (2, 1), (3, 0), (5, 1), (6, 1))
    diff_df = diff_table_versions(
        stored_df, recomputed_df, tables.TEAM_STATS, ["team_id"]
    )
    assert values(
        diff_df, "team_id", "is_wanted", "wins", "missing", "outdated", "orphaned"
    ) == [
        (3, True, 0, 0, 1, 0),
        (4, False, None, 0, 0, 1),
        (5, True, 1, 1, 0, 0),
        (6, True, 1, 0, 0, 1),
    ]


def test_reconcile_builds_tables_then_repairs_only_modified_partitions(
    spark, awkward_dir, caplog
):
    def assert_tables_match_sql():
        for table, name in zip(INPUTS, DEFINITIONS, strict=True):
            assert_matches_sql(
                warehouse.read(table), load_definition(name), awkward_dir
            )

    warehouse = Warehouse.scratch(spark, awkward_dir)
    maintenance.import_tables(warehouse)
    in_season = col("season") == SEASON
    late_arriving_df = warehouse.read(tables.RAW_SHOT_ZONES).filter(in_season)
    warehouse.delete(tables.RAW_SHOT_ZONES, in_season)
    with stopped_at(tables.TEAM_STATS):
        reconcile(warehouse)
    assert set(values(reconcile(warehouse).filter("stale"), "table_name")) == {
        "team_stats"
    }

    warehouse.append(tables.RAW_SHOT_ZONES, late_arriving_df)
    warehouse.delete(tables.TEAM_STATS, in_season)
    files_before_repair = get_input_files(warehouse, INPUTS)
    with caplog.at_level("INFO", "hoopmill"):
        report_df = reconcile(warehouse)
    assert (
        f"comparing player_shooting_zones in the seasons: ['{SEASON}']" in caplog.text
    )
    assert "comparing games in the seasons: []" in caplog.text
    assert set(
        values(
            report_df.filter("stale"), "table_name", "season", "missing = rows_after"
        )
    ) == {
        ("player_shooting_zones", SEASON, True),
        ("team_stats", SEASON, True),
    }
    assert all(
        f"/season={SEASON}/" in path
        for path in files_before_repair ^ get_input_files(warehouse, INPUTS)
    )
    assert_tables_match_sql()
    assert game_changes.get_backlog(warehouse, tables.TEAM_STATS).is_current

    files_after_repair = get_input_files(warehouse, INPUTS)
    assert reconcile(warehouse, recheck=True).filter("stale").isEmpty()
    assert get_input_files(warehouse, INPUTS) == files_after_repair
    check_log_df = warehouse.read(tables.CHECK_LOG)
    latest_checks_df = check_log_df.filter(
        col("check_date") == lit(str(max(values(check_log_df, "check_date"))))
    )
    actual_df = latest_checks_df.drop("check_date", "check_details", "error_message")
    assert_matches_sql(
        actual_df, load_definition("analytics_quality_checks"), awkward_dir
    )
