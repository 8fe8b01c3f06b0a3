"""Execution plan tests for scan pruning, shuffle counts, join strategies and skew handling."""

import re

import pytest
from pyspark.sql.functions import count, lit

from hoopmill import Warehouse
from hoopmill.operators import shooting, skew
from hoopmill.queries.catalog import all_queries
from hoopmill.sources import tables
from hoopmill.sources.warehouse import read_table

QUERIES = all_queries()

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EXPECTED_SHUFFLE_COUNTS = {
    "games_in_range": 0,
    "team_game_rows": 0,
    "player_true_shooting": 0,
    "implausible_games": 0,
    "decode_result_sets": 1,
    "pack_source_rows": 1,
    "pair_team_games": 1,
    "unpivot_shot_zones": 1,
    "team_rolling_box_stats": 1,
    "team_win_streaks": 1,
    "playoff_rounds": 1,
    "league_season_averages": 1,
    "home_court_advantage": 1,
    "player_progressions": 1,
    "season_team_summary": 2,
    "league_zone_baseline": 2,
    "approx_player_counts": 2,
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert extract_plan_operators(plan).count("Scan") == 1
    assert (
        extract_plan_operators(plan).count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    )
    assert "Python" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "games_near_date",
        "team_shot_profiles",
        "player_cards",
        "compare_players",
        "upset_summary",
        "compare_mvps",
        "mvp_league_percentiles",
        "quality_scorecard",
        "run_gate_audit",
        "snapshots_vs_games",
        "check_references",
    ],
)
def test_large_tables_use_equi_joins_without_forced_broadcast(
    spark, small_dir, configure, plan_of, name
):
    configure(NO_AUTO_BROADCAST_CONF)
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_endpoint_filter_is_pushed_down_and_json_is_parsed_once(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["pair_team_games"](spark, small_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(endpoint,leaguegamefinder\)", plan)
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1


def test_unused_raw_data_column_is_pruned(spark, small_dir, plan_of):
    assert "raw_data" not in plan_of(
        QUERIES["zone_selection_quality"](spark, small_dir)
    )


def test_team_shot_profiles_parse_raw_data_once_without_shuffling_it(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["team_shot_profiles"](spark, small_dir))
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1
    assert not re.search(r"\) Exchange\nInput .*raw_data", plan)


def test_shooting_zones_does_not_shuffle_raw_data(spark, small_dir, plan_of):
    plan = plan_of(
        shooting.shooting_zones(read_table(spark, small_dir, tables.RAW_SHOT_ZONES))
    )
    assert re.search(r"\) Exchange\nInput .*team_id", plan)
    assert not re.search(r"\) Exchange\nInput .*raw_data", plan)


def test_get_qualified_players_uses_no_window_or_join(spark, small_dir, plan_of):
    shot_zones_df = read_table(spark, small_dir, tables.RAW_SHOT_ZONES)
    for df, expected_shuffles in (
        (shot_zones_df, 2),
        (shot_zones_df.withColumn("team_id", lit(1)), 1),
    ):
        plan = plan_of(shooting.qualified_players(df))
        assert not re.search("Window|Join", plan)
        assert [
            extract_plan_operators(plan).count(op) for op in ("Scan", "Exchange")
        ] == [1, expected_shuffles]
    assert "raw_data" not in plan


@pytest.mark.parametrize(
    "name", ["player_zone_profiles", "player_cards", "compare_players"]
)
def test_view_does_not_recompute_shooting_zones(spark, small_dir, plan_of, name):
    assert tables.RAW_SHOT_ZONES.name not in plan_of(QUERIES[name](spark, small_dir))


def test_top_seed_semi_join_runs_before_playoff_round_window(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["unresolved_top_seeds"](spark, small_dir))
    assert plan.index("Window") < plan.index("LeftSemi") < plan.index("\n\n")


def test_endpoint_filter_prunes_partitions(spark, small_dir, tmp_path, plan_of):
    payloads_df = read_table(spark, small_dir, tables.API_PAYLOADS)
    payloads_df.write.partitionBy("endpoint").parquet(
        str(tmp_path / "api_payloads.parquet")
    )
    games_df = QUERIES["pair_team_games"](spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*endpoint.* = leaguegamefinder", plan_of(games_df)
    )
    assert games_df.count() == QUERIES["pair_team_games"](spark, small_dir).count()


def test_season_filter_prunes_partitions(spark, small_dir, plan_of):
    warehouse = Warehouse.scratch(spark, small_dir)
    warehouse.replace(tables.RAW_GAMES, warehouse.read(tables.RAW_GAMES))
    plan = plan_of(QUERIES["games_in_range"](spark, warehouse.root))
    assert re.search(r"PartitionFilters: .*season.* = 2023-24", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(game_date,2023-12-01\)", plan
    )


def test_aggregate_with_separate_shuffle_allows_aqe_skew_join(
    spark, configure, plan_of
):
    configure(
        {
            **NO_AUTO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "xxhash64(id) id", "if(id % 9 > 0, 0, id) key"
    )
    joined_df = skewed_df.join(
        skew.aggregate_with_separate_shuffle(skewed_df, ["key"], count("*")), "key"
    )
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("excess", "hinted"), [(0, True), (1, False)])
def test_broadcast_hint_applies_only_within_row_limit(
    spark, configure, plan_of, excess, hinted
):
    configure(NO_AUTO_BROADCAST_CONF)
    row_count = skew.MAX_BROADCAST_ROWS + excess
    joined_df = spark.range(9).join(
        skew.broadcast_if_small(spark.range(row_count), row_count), "id"
    )
    assert ("Broadcast" in plan_of(joined_df)) == hinted
