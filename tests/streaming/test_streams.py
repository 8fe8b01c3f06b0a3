"""Streaming jobs converge to the batch result regardless of arrival order or restarts."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hoopmill import Warehouse
from hoopmill.plans.analytics import build_analytics
from hoopmill.plans.game_loads import load_games
from hoopmill.plans.maintenance import purge_teams
from hoopmill.queries.definitions import load_definition
from hoopmill.sources import tables
from hoopmill.sources.increments import BUCKETS_SETTING
from hoopmill.sources.inputs import stream_files
from hoopmill.streaming import analytics, games, monitoring, runner
from tests.builders import (
    FETCHED_AT,
    playoff_run,
    day,
    game,
    games_payload,
    shots_payload,
    standing,
    values,
    write_file,
)
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at

JOBS = {
    "stream_game_upserts": (games.stream_games, tables.API_PAYLOADS, tables.RAW_GAMES),
    "stream_team_form": (games.stream_team_form, tables.RAW_GAMES, games.CURRENT_FORM),
    "stream_zone_baseline": (
        analytics.stream_zone_baseline,
        tables.API_PAYLOADS,
        tables.ZONE_BASELINE,
    ),
    "stream_playoff_upsets": (
        analytics.stream_playoff_upsets,
        tables.RAW_PLAYOFF_GAMES,
        tables.PLAYOFF_UPSETS,
    ),
    "stream_quality_failures": (
        monitoring.stream_check_failures,
        tables.CHECK_HISTORY,
        monitoring.DAILY_FAILURES,
    ),
}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def run_stream_to_completion(job, warehouse, input_dir, source):
    stream_df = stream_files(warehouse.spark, str(input_dir), source, files_per_batch=1)
    job(warehouse, stream_df, str(input_dir.parent / "checkpoint")).awaitTermination()


@pytest.mark.usefixtures("few_buckets")
@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, inbox, name
):
    job, source, target = JOBS[name]
    warehouse = Warehouse.scratch(spark, awkward_dir)
    if source is tables.RAW_PLAYOFF_GAMES:
        warehouse.replace(source, warehouse.read(source).limit(0))
    rows = pq.read_table(f"{awkward_dir}/{source.name}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))

    for part, after_commit in enumerate((False, True)):
        pq.write_table(rows.take(shuffled_indices[part::3]), inbox / f"{part}.parquet")
        with stopped_at(target, after_commit):
            run_stream_to_completion(job, warehouse, inbox, source)
    pq.write_table(rows.take(shuffled_indices[2::3]), inbox / "2.parquet")
    run_stream_to_completion(job, warehouse, inbox, source)

    result_df = warehouse.read(target).drop("raw_data", "last_games")
    assert_matches_sql(result_df, load_definition(name), awkward_dir)


def test_earliest_fetch_sets_fixed_game_columns_even_if_it_arrives_last(
    warehouse, frame, inbox
):
    earlier = FETCHED_AT - timedelta(weeks=9)
    later = FETCHED_AT + timedelta(weeks=1)
    payloads = [
        games_payload(2, game(1, (2, 99), (1, 98), game_date=day(5)), season="2024-25"),
        games_payload(1, game(1, (1, None), (2, None)), fetched_at=earlier),
    ]
    for index, payload in enumerate(payloads):
        write_file(inbox / f"{index}.parquet", tables.API_PAYLOADS, [payload])
        run_stream_to_completion(
            games.stream_games, warehouse, inbox, tables.API_PAYLOADS
        )
    columns = ("season", "game_date", "home_team_id", "home_team_score")
    assert values(warehouse.read(tables.RAW_GAMES), *columns) == [
        ("2023-24", day(1), 1, 99)
    ]

    correction = games_payload(3, game(1, (1, 101), (2, 98)), fetched_at=later)
    stored_df = load_games(warehouse, frame(tables.API_PAYLOADS, [correction])).stored
    assert values(stored_df, *columns) == [("2023-24", day(1), 1, 101)]


def test_first_batch_of_new_stream_is_not_skipped_as_duplicate(warehouse, tmp_path):
    for game_number in (1, 2):
        input_dir = tmp_path / str(game_number) / "inbox"
        write_file(
            input_dir / "games.parquet",
            tables.RAW_GAMES,
            [game(game_number, (1, 9), (2, 8))],
        )
        run_stream_to_completion(
            games.stream_team_form, warehouse, input_dir, tables.RAW_GAMES
        )
    assert values(warehouse.read(games.CURRENT_FORM), "last_5_record") == ["0-2", "2-0"]


def test_file_with_old_modification_time_is_processed(warehouse, inbox):
    for game_number, modified_at in (
        (1, FETCHED_AT),
        (2, FETCHED_AT - timedelta(weeks=9)),
    ):
        path = inbox / f"{game_number}.parquet"
        write_file(path, tables.RAW_GAMES, [game(game_number, (1, 9), (2, 8))])
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        run_stream_to_completion(
            games.stream_team_form, warehouse, inbox, tables.RAW_GAMES
        )
    assert values(warehouse.read(games.CURRENT_FORM), "games_played") == [2, 2]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, warehouse, inbox, tmp_path
):
    stream_df = stream_files(spark, str(inbox), tables.RAW_GAMES)
    query = games.stream_team_form(
        warehouse, stream_df, str(tmp_path / "state"), "200 milliseconds"
    )
    try:
        for game_number in (1, 2):
            # Input files must appear atomically, so write elsewhere and then hard-link them in.
            staged_path = tmp_path / f"{game_number}.parquet"
            write_file(
                staged_path, tables.RAW_GAMES, [game(game_number, (1, 9), (2, 8))]
            )
            (inbox / staged_path.name).hardlink_to(staged_path)
            query.processAllAvailable()
            assert (
                values(warehouse.read(games.CURRENT_FORM), "games_played")
                == [game_number] * 2
            )
    finally:
        query.stop()


def test_late_arriving_game_retracts_playoff_upset(warehouse, frame, inbox):
    warehouse.replace(
        tables.RAW_STANDINGS, frame(tables.RAW_STANDINGS, [standing(1, 1)])
    )
    first_game, *remaining_games = playoff_run(1, (8, "WWL"))
    for index, (incoming_games, expected) in enumerate(
        [(remaining_games, ["1-1"]), ([first_game], [])]
    ):
        write_file(inbox / f"{index}.parquet", tables.RAW_PLAYOFF_GAMES, incoming_games)
        run_stream_to_completion(
            analytics.stream_playoff_upsets, warehouse, inbox, tables.RAW_PLAYOFF_GAMES
        )
        assert (
            values(warehouse.read(tables.PLAYOFF_UPSETS), "series_result") == expected
        )


def test_streamed_playoff_games_update_batch_built_upsets(warehouse, frame, inbox):
    ongoing_run = playoff_run(1, (8, "WWWW"), (4, "LL"))
    unchanged_run = playoff_run(2, (7, "L"))
    new_run = playoff_run(3, (6, "WLL"))
    standings = [standing(1, 1), standing(2, 1), standing(3, 1), standing(4, 4)]
    warehouse.replace(tables.RAW_STANDINGS, frame(tables.RAW_STANDINGS, standings))
    initial_games_df = frame(tables.RAW_PLAYOFF_GAMES, ongoing_run[:3] + unchanged_run)
    warehouse.replace(tables.RAW_PLAYOFF_GAMES, initial_games_df)
    build_analytics(warehouse, [tables.PLAYOFF_UPSETS])

    write_file(
        inbox / "games.parquet", tables.RAW_PLAYOFF_GAMES, ongoing_run[3:] + new_run
    )
    run_stream_to_completion(
        analytics.stream_playoff_upsets, warehouse, inbox, tables.RAW_PLAYOFF_GAMES
    )
    streamed_df = warehouse.read(tables.PLAYOFF_UPSETS)
    assert values(
        streamed_df, "higher_seed_team_id", "round", "series_result", "upset_margin"
    ) == [
        (1, "Round 2", "0-2", 3),
        (2, "Round 1", "0-1", 7),
        (3, "Round 1", "1-2", 7),
    ]
    assert warehouse.read(tables.UNRESOLVED_TOP_SEEDS).isEmpty()
    rebuilt_df = build_analytics(warehouse, [tables.PLAYOFF_UPSETS]).tables[
        "playoff_upsets"
    ]
    assert values(rebuilt_df) == values(streamed_df)


def test_batch_loads_and_purges_preserve_game_stream_state(warehouse, frame, inbox):
    def process_batch(name, *payloads):
        write_file(inbox / f"{name}.parquet", tables.API_PAYLOADS, payloads)
        run_stream_to_completion(
            games.stream_games, warehouse, inbox, tables.API_PAYLOADS
        )

    stale_payload = games_payload(2, game(1, (1, 90), (2, 80)))
    process_batch("both", stale_payload, games_payload(3, game(1, (1, 101), (2, 80))))
    other_games_payload = games_payload(
        4, game(2, (3, 70), (4, 60)), game(3, (3, 70), (90, 60))
    )
    load_games(
        warehouse, frame(tables.API_PAYLOADS, [other_games_payload, stale_payload])
    )
    purge_teams(warehouse, 90, 99)
    earliest_version = game(1, (1, None), (2, None), game_date=day(9))
    process_batch(
        "late",
        stale_payload,
        games_payload(1, earliest_version, fetched_at=FETCHED_AT - timedelta(weeks=1)),
    )
    assert values(
        warehouse.read(tables.RAW_GAMES), "game_id", "game_date", "home_team_score"
    ) == [
        ("001", day(9), 101),
        ("002", day(2), 70),
    ]


@pytest.mark.usefixtures("few_buckets")
def test_single_league_batch_rewrites_only_its_bucket(warehouse, inbox):
    def process_batch(name, league_ids, **payload_fields):
        payloads = [
            shots_payload(n, [n, 1, 2], league_id=n, **payload_fields)
            for n in league_ids
        ]
        write_file(inbox / f"{name}.parquet", tables.API_PAYLOADS, payloads)
        run_stream_to_completion(
            analytics.stream_zone_baseline, warehouse, inbox, tables.API_PAYLOADS
        )
        stored_dfs = map(
            warehouse.read, (analytics.LATEST_SHOT_LINES, tables.ZONE_BASELINE)
        )
        return {os.path.dirname(path) for df in stored_dfs for path in df.inputFiles()}

    dirs_before = process_batch("all", range(12))
    dirs_after = process_batch("one", [5], fetched_at=FETCHED_AT + timedelta(days=1))
    assert (len(dirs_before), len(dirs_after), len(dirs_after - dirs_before)) == (
        6,
        6,
        2,
    )


def test_player_refetched_in_new_league_is_removed_from_old_baseline(warehouse, inbox):
    for league_id in (1, 2):
        payloads = [shots_payload(league_id, [5, 1, 2], league_id=league_id)]
        write_file(inbox / f"{league_id}.parquet", tables.API_PAYLOADS, payloads)
        with stopped_at(analytics.LATEST_SHOT_LINES, after_commit=True):
            run_stream_to_completion(
                analytics.stream_zone_baseline, warehouse, inbox, tables.API_PAYLOADS
            )
        run_stream_to_completion(
            analytics.stream_zone_baseline, warehouse, inbox, tables.API_PAYLOADS
        )
        assert set(values(warehouse.read(tables.ZONE_BASELINE), "league_id")) == {
            league_id
        }


@pytest.mark.parametrize(
    ("files", "max_bytes", "expected"), [(1, 10**9, 3), (6, 10**9, 3), (6, 1, 6)]
)
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, tmp_path, files, max_bytes, expected
):
    for index in range(files):
        rows = [{"team_id": team_id} for team_id in range(index, 12, files)]
        write_file(tmp_path / "teams.parquet" / f"{index}.parquet", tables.TEAMS, rows)
    batches = []
    stream_df = runner.replay(
        spark, str(tmp_path), tables.TEAMS, bytes_per_batch=max_bytes
    )
    runner.start(
        stream_df,
        lambda batch_df, _: batches.append(values(batch_df, "team_id")),
        str(tmp_path / "state"),
    ).awaitTermination()
    assert len(batches) == expected
    assert sorted(team_id for batch in batches for team_id in batch) == list(range(12))


def test_team_form_batch_rewrites_only_affected_buckets(warehouse, inbox, configure):
    def process_batch(name, incoming_games):
        write_file(inbox / f"{name}.parquet", tables.RAW_GAMES, incoming_games)
        run_stream_to_completion(
            games.stream_team_form, warehouse, inbox, tables.RAW_GAMES
        )
        return {
            path.rpartition("/")[0]
            for path in warehouse.read(games.CURRENT_FORM).inputFiles()
        }

    configure({BUCKETS_SETTING: "8"})
    dirs_before = process_batch(
        "many", [game(n, (n, 9), (n + 40, 8)) for n in range(40)]
    )
    dirs_after = process_batch("one", [game(50, (1, 9), (2, 8))])
    assert [len(dirs_before), len(dirs_before - dirs_after)] == [8, 2]
    assert values(
        warehouse.read(games.CURRENT_FORM).filter("games_played = 2"), "team_id"
    ) == [1, 2]
