"""Large updates match a full merge while only merging keys that need conflict resolution."""

from functools import partial

import pytest

from hoopmill.operators.merge import NOT_OLDER_CONDITION, collapse, upsert
from hoopmill.plans import game_loads
from hoopmill.sources import increments, tables
from hoopmill.sources.key_filter import DEFAULT_MAX_BYTES, MAX_BYTES_SETTING
from hoopmill.sources.tables import Table
from tests.builders import FETCHED_AT, INGESTED_AT, day, game, games_payload, values

SCORES = Table(
    "scores",
    {"id": "bigint", "venue": "int", "points": "int", "ingested_at": "bigint"},
    key=("id",),
    fixed=("venue",),
)


def generate_versioned_rows(spark, num_rows, seed, timestamp_col):
    """Generate rows with duplicate keys, tied timestamps, and null keys, timestamps and venues."""
    return spark.range(num_rows).selectExpr(
        f"int(nullif(pmod(hash(id, {seed}), 3000), 0)) AS id",
        f"if(pmod(hash(id, {seed}, 1), 20) = 0, 1, NULL) AS venue",
        f"nullif(bigint(pmod(hash(id, {seed}, 2), 6)), 0) AS {timestamp_col}",
        f"pmod(hash(id, {seed}, 3), 2) + {seed} AS points",
    )


def keep_latest(stored, incoming):
    order_cols = ["fetched_at", "points"]
    latest_df = collapse(
        incoming, SCORES.key, order_cols, SCORES.fixed, [*order_cols, "venue"]
    )
    return upsert(
        stored,
        latest_df.withColumnRenamed("fetched_at", "ingested_at"),
        SCORES,
        NOT_OLDER_CONDITION,
    )


@pytest.mark.parametrize("filter_bytes", [DEFAULT_MAX_BYTES, 0])
def test_prefiltered_merge_matches_full_merge(spark, configure, filter_bytes):
    configure({MAX_BYTES_SETTING: str(filter_bytes)})
    stored_df = generate_versioned_rows(spark, 2000, 10, "ingested_at")
    incoming_df = generate_versioned_rows(spark, 9000, 20, "fetched_at")
    rule = increments.LastWriteWins(["fetched_at", "points"], agreeing=SCORES.fixed)
    merged_df = increments.merge_contested(
        stored_df, incoming_df, SCORES, keep_latest, rule
    )
    assert values(merged_df) == values(
        keep_latest(stored_df, incoming_df), *stored_df.columns
    )


def test_key_filter_false_positives_are_dropped(spark, configure):
    # At three bits per latest record, about a quarter of the superseded rows are false positives.
    configure({MAX_BYTES_SETTING: "4096"})
    incoming_df = spark.range(20_000).selectExpr(
        "id div 2 AS id", "1 venue", "int(id % 2) AS points"
    )
    stored_df = spark.createDataFrame([(0, 1, 7, -1)], SCORES.schema)
    incoming_df = incoming_df.selectExpr("*", "points AS fetched_at")
    rule = increments.LastWriteWins(["fetched_at"])
    merged_df = increments.merge_contested(
        stored_df, incoming_df, SCORES, keep_latest, rule
    )
    assert values(merged_df, "id", "points") == [(n, 1) for n in range(10_000)]


def test_large_load_shuffles_raw_data_only_for_conflicting_games(
    warehouse, frame, monkeypatch
):
    shuffled_game_ids = []

    def collapse_spy(df, *args):
        if ("raw_data", "string") in df.dtypes:
            shuffled_game_ids.extend(values(df, "game_id"))
        return collapse(df, *args)

    monkeypatch.setattr(increments, "MIN_SIFTED_ROWS", 0, raising=False)
    monkeypatch.setattr(game_loads, "collapse", collapse_spy)
    old_game = partial(game, home=(1, 9), away=(2, 8))
    new_game = partial(game, home=(1, 7), away=(2, 8))
    warehouse.replace(
        tables.RAW_GAMES, frame(tables.RAW_GAMES, map(old_game, (1, 2, 3, 4)))
    )
    payloads = [
        games_payload(1, old_game(1), old_game(5)),
        games_payload(2, new_game(1), new_game(2, game_date=day(9)), new_game(5)),
        games_payload(3, new_game(3), fetched_at=INGESTED_AT.replace(year=2023)),
    ]
    stored_df = game_loads.load_games(
        warehouse, frame(tables.API_PAYLOADS, payloads)
    ).stored
    assert values(
        stored_df, "game_id", "day(game_date)", "home_team_score", "ingested_at"
    ) == [
        ("001", 1, 7, FETCHED_AT),
        ("002", 2, 7, FETCHED_AT),
        ("003", 3, 9, INGESTED_AT),
        ("004", 4, 9, INGESTED_AT),
        ("005", 5, 7, FETCHED_AT),
    ]
    assert shuffled_game_ids == ["002", "002", "003", "003"]
