"""Jobs on stored tables shuffle only affected rows, not rows that pass through unchanged."""

import re
from dataclasses import replace
from functools import partial
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from hoopmill import Warehouse
from hoopmill.operators import shooting
from hoopmill.operators.merge import collapse
from hoopmill.plans import game_history, game_loads, loads, maintenance, typed_fields
from hoopmill.plans.form_update import update_team_stats
from hoopmill.sources import increments, tables
from hoopmill.sources import warehouse as storage
from hoopmill.sources.tables import Table
from tests.builders import game, games_payload, shots_payload, values, write_inputs

SCORES = Table(
    "scores",
    {"id": "bigint", "season": "string", "points": "int"},
    key=("id",),
    by_season=True,
)


@pytest.fixture
def many_keys(monkeypatch, configure):
    """Disable broadcast joins so that every key set is treated as large."""
    monkeypatch.setattr(increments, "MAX_BROADCAST_KEYS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def plans_for(monkeypatch, capsys, few_buckets):
    """Return a function listing a table's captured write plans. Treat every table as large."""
    monkeypatch.setattr(storage, "MIN_DIRECT_BYTES", 0, raising=False)
    plans = {}
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def explain_and_write(writer, path, **options):
        with stdout_lock:
            writer._df.explain("formatted")
            plans[path] = capsys.readouterr().out
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda table: [
        plan for path, plan in plans.items() if f"/{table.name}/" in path
    ]


def make_scores_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "'a' AS season", "0 AS points")


def keep_best(seen, stored, incoming):
    seen.append(stored.count())
    return collapse(stored.unionByName(incoming), SCORES.key, ["points"])


@pytest.mark.usefixtures("many_keys")
def test_large_update_merges_only_candidate_stored_rows(spark, warehouse):
    warehouse.replace(SCORES, make_scores_df(spark, 1000))
    incoming_df = spark.range(990, 1010).selectExpr(
        "int(id) AS id", "'a' AS season", "1 AS points"
    )
    merge_input_counts = []
    warehouse.update(SCORES, incoming_df, partial(keep_best, merge_input_counts))
    assert values(warehouse.read(SCORES)) == [
        (n, "a", int(n >= 990)) for n in range(1010)
    ]
    assert merge_input_counts == [10]


def test_first_update_merges_only_source_rows_with_duplicate_or_matching_keys(
    spark, tmp_path
):
    duplicates = [(5, "a", 2), (None, "a", 3), (None, "a", 4)]
    source_df = make_scores_df(spark, 1000).union(
        spark.createDataFrame(duplicates, SCORES.schema)
    )
    source_df.write.parquet(str(tmp_path / "scores.parquet"))
    warehouse = Warehouse.scratch(spark, str(tmp_path))
    merge_input_counts = []
    incoming_df = spark.createDataFrame([(7, "a", 1)], SCORES.schema)
    warehouse.update(SCORES, incoming_df, partial(keep_best, merge_input_counts))
    expected = [(n, {5: 2, 7: 1}.get(n, 0)) for n in range(1000)]
    assert values(warehouse.read(SCORES), "id", "points") == [*expected, (None, 4)]
    assert merge_input_counts == [5]


@pytest.mark.parametrize(("buckets", "is_gathered"), [(3, False), (17, True)])
def test_bucketed_write_shuffles_only_for_high_bucket_counts(
    spark, warehouse, configure, plans_for, buckets, is_gathered
):
    configure({increments.BUCKETS_SETTING: str(buckets)})
    stored_df = warehouse.replace(
        replace(SCORES, bucket_by="id"), make_scores_df(spark, 200)
    )
    assert values(stored_df, "id") == list(range(200))
    assert len({path.rpartition("/")[0] for path in stored_df.inputFiles()}) == buckets
    assert all(path.endswith(".zstd.parquet") for path in stored_df.inputFiles())
    assert ["Exchange" in plan for plan in plans_for(SCORES)] == [is_gathered]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.usefixtures("many_keys")
def test_game_load_shuffles_once_and_detects_changes_by_hash(
    warehouse, frame, plans_for
):
    stored_games = [
        game(1, (1, 9), (2, 8)),
        game(2, (1, 9), (3, 8)),
        game(3, (2, 9), (3, 8)),
    ]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, stored_games))
    game_history.rebuild_game_tables(warehouse, [tables.GAMES])
    payloads = [
        games_payload(1, *stored_games[:2]),
        games_payload(2, game(1, (1, 7), (2, 8))),
    ]
    load_result = game_loads.load_games(warehouse, frame(tables.API_PAYLOADS, payloads))

    assert values(load_result.stored, "game_id", "home_team_score") == [
        ("001", 7),
        ("002", 9),
        ("003", 9),
    ]
    changes_df = warehouse.read(tables.GAME_CHANGES)
    assert values(changes_df, "game_id", "result_changed") == [
        ("001", True),
        ("002", False),
    ]
    assert len(re.findall(r"\) Exchange", plans_for(tables.RAW_GAMES)[-1])) == 1
    assert "raw_data:bigint" in plans_for(tables.GAME_CHANGES)[-1]


def test_first_shot_zone_load_shuffles_once_and_populates_typed_fields(
    spark, frame, tmp_path, plans_for
):
    table = tables.RAW_SHOT_ZONES
    raw_json = '{"row": [1, "A", 7]}'
    source_rows = [
        {"player_id": n, "zone": "Restricted Area", "raw_data": raw_json}
        for n in (1, 2)
    ]
    warehouse = Warehouse.scratch(spark, write_inputs(tmp_path, {table: source_rows}))
    payloads = [shots_payload(2, [2, 1, 5], [2, 1, 6]), shots_payload(1, [2, 1, 9])]
    loads.load_shot_zones(warehouse, frame(tables.API_PAYLOADS, payloads))

    stored_df = warehouse.read(warehouse.describe(table.name)).filter(
        "zone = 'Restricted Area'"
    )
    assert values(stored_df, "player_id", "fga", "team_id") == [(1, None, 7), (2, 6, 1)]
    assert [len(re.findall(r"\) Exchange", plan)) for plan in plans_for(table)] == [1]


def test_shooting_zones_filters_unqualified_players_before_shuffle(frame, capsys):
    attempts_by_player = {1: (6, 4), 2: (9, None), None: (5, 7)}
    splits = [
        {"player_id": player_id, "zone": zone, "fga": fga}
        for player_id, zone_attempts in attempts_by_player.items()
        for zone, fga in zip("ab", zone_attempts, strict=True)
    ]
    zones_df = shooting.shooting_zones(
        frame(tables.RAW_SHOT_ZONES, splits), 10, prefilter=True
    )
    zones_df.explain()
    assert re.search(
        r"(?s)hashpartitioning\(player_id.*LeftSemi", capsys.readouterr().out
    )
    assert values(zones_df, "player_id", "fga") == [
        (1, 4),
        (1, 6),
        (None, 5),
        (None, 7),
    ]


def test_purge_does_not_shuffle_retained_games(warehouse, frame, plans_for):
    stored_games = [game(1, (1, 9), (2, 8)), game(2, (1, 9), (90, 8))]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, stored_games))
    maintenance.purge_teams(warehouse, 90, 99)
    assert values(warehouse.read(tables.TEAM_STATS), "team_id", "wins") == [
        (1, 1),
        (2, 0),
    ]
    assert ["Exchange" in plan for plan in plans_for(tables.RAW_GAMES)] == [
        False,
        False,
    ]


@pytest.mark.usefixtures("many_keys")
def test_large_purge_does_not_shuffle_recomputed_team_stats(
    warehouse, frame, plans_for
):
    stored_games = [
        game(1, (1, 9), (2, 8)),
        game(2, (1, 9), (90, 8)),
        game(3, (1, 9), (2, 8)),
    ]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, stored_games))
    game_history.rebuild_game_tables(warehouse, [tables.TEAM_STATS])
    maintenance.purge_teams(warehouse, 90, 99)
    team_stats = values(
        warehouse.read(tables.TEAM_STATS), "team_id", "day(stat_date)", "wins"
    )
    assert team_stats == [(1, 1, 1), (1, 3, 2), (2, 1, 0), (2, 3, 0)]
    plan = plans_for(tables.TEAM_STATS)[-1]
    assert "rolling_points" in plan
    assert not re.search(r"\) Exchange\nInput .*rolling_points", plan)
    # Team stats columns are shuffled only for stored rows that may be replaced.
    assert len(re.findall(r"\) Exchange\nInput .*avg_points", plan)) == 1


@pytest.mark.usefixtures("many_keys")
def test_large_team_stats_update_reports_changes_without_shuffling_join_inputs(
    warehouse, frame, capsys
):
    stored_games = [game(1, (1, 9), (2, 8)), game(2, (1, 9), (3, 8))]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, stored_games))
    payload = games_payload(1, game(1, (1, None), (2, None)), game(3, (4, 2), (5, 1)))
    changes_df = update_team_stats(
        warehouse, frame(tables.API_PAYLOADS, [payload])
    ).changes()
    changes_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.index("FullOuter") < plan.index("Exchange")
    assert values(
        changes_df, "team_id", "day(stat_date)", "games_played", "action", "touched"
    ) == [
        (1, 1, 1, "deleted", True),
        (1, 2, 1, "updated", True),
        (2, 1, 1, "deleted", True),
        (3, 2, 1, "unchanged", False),
        (4, 3, 1, "inserted", True),
        (5, 3, 1, "inserted", True),
    ]


@pytest.mark.parametrize(
    "table", [tables.RAW_GAMES, tables.RAW_SHOT_ZONES], ids=lambda t: t.name
)
def test_import_does_not_shuffle(spark, small_dir, plans_for, table):
    warehouse = Warehouse.scratch(spark, small_dir)
    source_rows = values(warehouse.read(table))
    assert (
        values(maintenance.import_tables(warehouse, [table])[table.name]) == source_rows
    )
    assert ["Exchange" in plan for plan in plans_for(table)] == [False]


def test_typed_field_backfill_does_not_shuffle(warehouse, frame, plans_for):
    table = tables.RAW_SHOT_ZONES
    split = {"player_id": 1, "zone": "Mid-Range", "raw_data": '{"row": [1, "A", 7]}'}
    warehouse.replace(table, frame(table, [split]))
    typed_fields.backfill(warehouse)
    assert values(typed_fields.read(warehouse, table), "player_id", "team_id") == [
        (1, 7)
    ]
    assert ["Exchange" in plan for plan in plans_for(table)] == [False, False]
