"""Warehouse writes are atomic and rewrite only the affected data."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from hoopmill import Warehouse
from hoopmill.operators.merge import upsert
from hoopmill.sources import increments, tables
from hoopmill.sources.filesystem import Folder
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import MigrationRequiredError, read_table
from tests.builders import team, values, write_inputs
from tests.faults import stopped_at

SCORES = Table(
    "scores",
    {"id": "bigint", "season": "string", "points": "int"},
    key=("id",),
    fixed=("season",),
    by_season=True,
)
FIRST = [(1, "2022-23", 10), (2, "2023-24", 20), (3, "2024-25", None)]


@pytest.fixture
def scores(frame):
    return lambda *rows: frame(
        SCORES, [dict(zip(SCORES.columns, r, strict=True)) for r in rows]
    )


@pytest.fixture
def stored(warehouse, scores):
    return warehouse.replace(SCORES, scores(*FIRST))


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.holds(SCORES)
    assert warehouse.read(SCORES).dtypes == list(SCORES.columns.items())
    assert warehouse.read(SCORES).isEmpty()


def test_read_rejects_string_as_season_list(warehouse):
    with pytest.raises(TypeError, match="list"):
        warehouse.read(SCORES, "2023-24")


def test_reads_use_snapshot_isolation(warehouse, scores, stored):
    assert warehouse.replace(SCORES, scores()).isEmpty()
    assert values(stored) == FIRST


def test_failed_write_or_commit_leaves_table_unchanged(warehouse, stored):
    failing_df = stored.withColumn(
        "points", expr("if(id = 3, raise_error('bad row'), 0)")
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="bad row"):
            write(SCORES, failing_df)
        with stopped_at(SCORES):
            write(SCORES, stored.limit(1))
    assert values(warehouse.read(SCORES)) == FIRST


def test_replace_all_commits_nothing_if_any_write_fails(warehouse, stored):
    other_table = replace(SCORES, name="other")
    failing_df = stored.withColumn("points", expr("raise_error('bad row')"))
    with pytest.raises(Exception, match="bad row"):
        warehouse.replace_all({SCORES: stored.limit(1), other_table: failing_df})
    assert (values(warehouse.read(SCORES)), warehouse.holds(other_table)) == (
        FIRST,
        False,
    )


def test_append_does_not_rewrite_existing_files(warehouse, scores, stored):
    assert values(warehouse.append(SCORES, scores((4, "2022-23", 1)))) == [
        (4, "2022-23", 1)
    ]
    assert set(stored.inputFiles()) < set(warehouse.read(SCORES).inputFiles())


@pytest.mark.parametrize("broadcast_keys", [0, increments.MAX_BROADCAST_KEYS])
def test_update_rewrites_only_affected_season_partitions(
    warehouse, scores, stored, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(increments, "MAX_BROADCAST_KEYS", broadcast_keys)
    changed_season_df = scores((1, "2024-25", 11))
    affected_seasons = warehouse.update(
        SCORES, changed_season_df, partial(upsert, table=SCORES)
    )
    assert affected_seasons == ["2022-23", "2024-25"]
    assert values(warehouse.read(SCORES)) == [(1, "2022-23", 11), *FIRST[1:]]
    (unchanged_file,) = set(stored.inputFiles()) & set(
        warehouse.read(SCORES).inputFiles()
    )
    assert "season=2023-24" in unchanged_file


def test_update_fails_on_commit_conflict_and_preserves_concurrent_write(
    warehouse, scores, stored
):
    def merge_with_concurrent_append(stored_df, incoming_df):
        warehouse.append(SCORES, scores((4, "2022-23", 1)))
        return upsert(stored_df, incoming_df, SCORES)

    with pytest.raises(FileExistsError):
        warehouse.update(
            SCORES, scores((5, "2022-23", 1)), merge_with_concurrent_append
        )
    assert values(warehouse.read(SCORES), "id") == [*values(stored, "id"), 4]


def test_append_retries_on_commit_conflict(warehouse, scores, monkeypatch):
    original_create_text = Folder.create_text

    def create_text_after_concurrent_commit(folder, name, text):
        monkeypatch.undo()
        warehouse.append(SCORES, scores(FIRST[0]))
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_after_concurrent_commit)
    warehouse.append(SCORES, scores(*FIRST[1:]))
    assert values(warehouse.read(SCORES)) == FIRST


@pytest.mark.parametrize("by_season", [True, False])
def test_partial_writes_preserve_undeclared_columns(warehouse, scores, by_season):
    narrow_table = replace(SCORES, by_season=by_season)
    wide_table = replace(narrow_table, columns={**SCORES.columns, "note": "bigint"})
    warehouse.replace(
        wide_table, scores(*FIRST, (4, "2022-23", 1)).withColumn("note", -col("id"))
    )
    warehouse.update(
        narrow_table, scores((1, "2022-23", 11)), partial(upsert, table=narrow_table)
    )
    warehouse.delete(narrow_table, col("id") == 4)
    warehouse.replace(narrow_table, scores((5, "2024-25", 50)), ["2024-25"])
    stored_rows = values(warehouse.read(wide_table), "id", "points", "note")
    assert stored_rows == [(1, 11, -1), (2, 20, -2), (5, 50, None)]


def test_unpartitioned_table_is_partitioned_on_next_rewrite(warehouse, scores):
    warehouse.replace(replace(SCORES, by_season=False), scores(*FIRST[:2]))
    warehouse.append(SCORES, scores(FIRST[2]))
    stored_df = warehouse.replace(SCORES, scores((1, "2022-23", 11)), ["2022-23"])
    assert values(stored_df) == [(1, "2022-23", 11), *FIRST[1:]]
    assert warehouse.describe(SCORES.name).by_season


@pytest.mark.usefixtures("few_buckets")
@pytest.mark.parametrize("broadcast_keys", [0, increments.MAX_BROADCAST_KEYS])
def test_group_read_and_replace_use_bucket_pruning(
    warehouse, scores, configure, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(increments, "MAX_BROADCAST_KEYS", broadcast_keys)
    table = replace(SCORES, bucket_by="id")
    rows = [(n, "2023-24", n) for n in range(20)]
    original_df = warehouse.replace(table, scores(*rows))
    configure({increments.BUCKETS_SETTING: "7"})
    group_keys_df = scores(rows[0]).select("id", "season")
    matched_df = warehouse.read_matching(table, group_keys_df, ["id"])
    assert (values(matched_df), len(matched_df.inputFiles())) == (rows[:1], 1)

    warehouse.replace_groups({table: scores()}, group_keys_df)
    assert values(warehouse.read(table)) == rows[1:]
    assert (
        len(set(original_df.inputFiles()) & set(warehouse.read(table).inputFiles()))
        == 2
    )
    (obsolete_folder,) = warehouse.obsolete_folders(table, kept_versions=1)
    assert obsolete_folder in matched_df.inputFiles()[0]


@pytest.mark.usefixtures("stored")
def test_delete_keeps_rows_where_predicate_is_null(warehouse):
    assert values(warehouse.delete(SCORES, col("points") > 10), "id") == [1, 3]


def test_arbitrary_season_labels_round_trip_as_partition_values(warehouse, scores):
    labels = ["", "007", "2023/24", "a=b %41 [c]*", "{x,y}", "2023-01-01"]
    rows = [(row_id, label, 1) for row_id, label in enumerate(labels)]
    assert values(warehouse.replace(SCORES, scores(*rows))) == rows
    updated_rows = [(row_id, label, 2) for row_id, label, _ in rows]
    warehouse.update(SCORES, scores(*updated_rows), partial(upsert, table=SCORES))
    assert values(warehouse.read(SCORES)) == updated_rows


def test_add_missing_columns_is_idempotent_and_metadata_only(warehouse, stored):
    evolved_table = replace(SCORES, columns={**SCORES.columns, "share": "decimal(5,3)"})
    with pytest.raises(MigrationRequiredError, match="share"):
        warehouse.read(evolved_table)
    assert warehouse.add_missing_columns(evolved_table) == ["share"]
    assert warehouse.add_missing_columns(evolved_table) == []
    assert set(warehouse.read(evolved_table).inputFiles()) == set(stored.inputFiles())
    warehouse.append(
        evolved_table, stored.filter("id = 1").withColumn("share", lit(0.5))
    )
    assert values(warehouse.read(warehouse.describe("scores")), "share") == [
        0.5,
        None,
        None,
        None,
    ]


@pytest.mark.usefixtures("stored")
def test_migration_rejects_column_type_change(warehouse):
    with pytest.raises(TypeError, match="points"):
        warehouse.add_missing_columns(replace(SCORES, columns={"points": "string"}))


def test_obsolete_folders_are_listed_but_not_deleted(warehouse, scores, stored):
    warehouse.replace(SCORES, scores((1, "2022-23", 0)), seasons=["2022-23"])
    assert warehouse.obsolete_folders(SCORES) == []
    (obsolete_folder,) = warehouse.obsolete_folders(SCORES, kept_versions=1)
    assert obsolete_folder.endswith("/season=2022-23")
    assert not any(
        obsolete_folder in path for path in warehouse.read(SCORES).inputFiles()
    )
    warehouse.replace(SCORES, scores(*FIRST))
    assert warehouse.obsolete_folders(SCORES) == [obsolete_folder]
    assert len(warehouse.obsolete_folders(SCORES, kept_versions=1)) == 2
    with pytest.raises(ValueError, match="current"):
        warehouse.obsolete_folders(SCORES, kept_versions=0)
    assert values(stored) == FIRST


def test_scratch_warehouse_reads_source_without_modifying_it(spark, frame, tmp_path):
    source_dir = write_inputs(tmp_path, {tables.TEAMS: [team(1)]})
    original_contents = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    first_warehouse = Warehouse.scratch(spark, source_dir)
    first_warehouse.append(tables.TEAMS, frame(tables.TEAMS, [team(2)]))
    second_warehouse = Warehouse.scratch(spark, first_warehouse.root)
    assert values(
        second_warehouse.delete(tables.TEAMS, col("team_id") == 1), "team_id"
    ) == [2]
    assert values(read_table(spark, first_warehouse.root, tables.TEAMS), "team_id") == [
        1,
        2,
    ]
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_contents


def test_missing_source_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.scratch(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError, match="teams"):
        read_table(spark, str(tmp_path), tables.TEAMS)
