"""End-to-end CLI tests, from an empty warehouse to a published snapshot."""

import shutil

import pytest

from hoopmill import Warehouse
from hoopmill.cli import jobs, main, reports
from hoopmill.queries.catalog import all_queries
from hoopmill.queries.definitions import load_definition
from hoopmill.sources import tables
from tests.builders import shots_payload, team, values, write_inputs
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(warehouse):
    return lambda command: main([*command.split(), "--warehouse", warehouse.root])


@pytest.mark.parametrize(
    "command", [*jobs.COMMANDS, *reports.COMMANDS], ids=lambda cmd: cmd.name
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, warehouse, run, small_dir, tmp_path, capsys):
    landing_arg = f"--landing {small_dir}/api_payloads.parquet"
    winners_arg = f"--winners {small_dir}/mvp_winners.parquet"
    calendar_arg = f"--calendar {small_dir}/season_calendar.parquet"
    commands = [
        f"install --teams {small_dir}/teams.parquet {winners_arg} {calendar_arg}",
        f"validate {landing_arg} --load",
        f"ingest {landing_arg} --days 3",
        f"refresh-games {landing_arg}",
        "process-games",
        f"update-form {landing_arg}",
        "build-form",
        "purge-teams 9000000001 9000000018 --dry-run",
        "purge-teams 9000000001 9000000018",
        "restore-teams 9000000001 9000000003",
        *[
            f"load {table} {landing_arg}"
            for table in ("standings", "player-seasons", "shot-zones")
        ],
        "correct-winners",
        f"add-winners {winners_arg}",
        f"repair-profiles {landing_arg}",
        "report-gaps --max-missing 0.1",
        "migrate",
        "backfill-fields --seasons-per-commit 2",
        "build-complete-games",
        "build-playoff-form",
        "plan-backfill --as-of 2025-02-03",
        "update-form",
        "build --only player_shooting_zones",
        "reconcile",
        "build --changed",
        "forecast-awards 2024-25",
        f"publish --snapshot {tmp_path}/snapshot",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    logged_runs = values(
        warehouse.read(tables.RUN_LOG), "start_time", "replace(dag_name, '_', '-')"
    )
    assert [name for _, name in logged_runs] == [
        command.split()[0] for command in commands
    ]

    snapshot = Warehouse(spark, f"{tmp_path}/snapshot")
    cards_df = snapshot.read(snapshot.describe("player_cards"))
    output_path = f"{tmp_path}/cards"
    assert (
        main(
            ["query", "player_cards", "--data", warehouse.root, "--output", output_path]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path)) == values(cards_df) != []

    capsys.readouterr()
    assert (
        run("show team_stats --columns last_5_record --where games_played=1 --rows 1")
        == 0
    )
    assert run("obsolete team_stats") == 0
    stdout = capsys.readouterr().out
    assert "|last_5_record|" in stdout
    assert f"{warehouse.root}/team_stats/write=" in stdout


def test_import_copies_only_missing_tables(warehouse, run, frame, small_dir):
    warehouse.replace(tables.TEAMS, frame(tables.TEAMS, [team(1)]))
    assert [run(f"import-tables --source {small_dir}") for _ in range(2)] == [0, 0]
    assert values(warehouse.read(tables.TEAMS), "team_id") == [1]
    assert run("show raw_games") == 0
    assert run("show api_payloads") == 1


def test_failed_check_or_load_returns_nonzero_exit_code(
    warehouse, run, tmp_path, caplog
):
    inputs = {
        tables.TEAMS: [team(1)],
        tables.API_PAYLOADS: [shots_payload(1, [5, 90, 200, 4.5])],
    }
    source_dir = write_inputs(tmp_path / "inputs", inputs)
    input_args = f"--source {source_dir} --landing {source_dir}/api_payloads.parquet"
    assert run(f"weekly-refresh {input_args}") == 1
    assert "1 league(s), listed in the table gate_failures" in caplog.text
    assert run("gate --since 2000-01-01") == 1
    messages = values(warehouse.read(tables.GATE_FAILURES), "message")
    assert ["fg_pct_in_range: 1 failed of 6" in message for message in messages] == [
        True,
        True,
    ]
    assert run("gate --since 2999-01-01") == 0
    assert run(f"ingest {input_args} --mode multi-season --seasons 2019-20") == 1
    failed_runs_df = warehouse.read(tables.RUN_LOG).filter("status = 'failed'")
    assert values(failed_runs_df, "dag_name") == ["gate", "ingest", "weekly_refresh"]


def test_stream_resumes_from_warehouse_checkpoint(warehouse, run, small_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copyfile(f"{small_dir}/raw_games.parquet", input_dir / "games.parquet")
    assert [run(f"stream team-form --input {input_dir}") for _ in range(2)] == [0, 0]
    form_df = warehouse.read(warehouse.describe("current_team_form")).drop("last_games")
    assert_matches_sql(form_df, load_definition("stream_team_form"), small_dir)

    # Replaying the job as a query on this warehouse must not double-count games in its table.
    warehouse.replace(tables.RAW_GAMES, warehouse.spark.read.parquet(str(input_dir)))
    replayed_df = all_queries()["stream_team_form"](warehouse.spark, warehouse.root)
    assert values(replayed_df) == values(form_df)


def test_query_accepts_parameters_and_writes_csv(spark, small_dir, tmp_path):
    command = (
        f"query latest_team_stats --data {small_dir} --param limit=2 --columns recency"
    )
    assert (
        main(
            [*command.split(), "--output", f"{tmp_path}/out", "--output-format", "csv"]
        )
        == 0
    )
    assert set(values(spark.read.csv(f"{tmp_path}/out", header=True), "recency")) == {
        "1",
        "2",
    }


@pytest.mark.usefixtures("spark")
def test_enforced_quality_gate_query_sets_exit_code(awkward_dir):
    args = ["query", "quality_gate", "--data", awkward_dir, "--param", "enforce=true"]
    assert main(args) == 1
    assert main([*args, "--param", "since=2999-01-01"]) == 0


def test_invalid_options_report_error_messages(run, caplog, capsys):
    assert run("ingest --landing unread --seasons 2023-24") == 1
    assert "need --mode" in caplog.text
    with pytest.raises(SystemExit, match="2"):
        main(["--conf", "no-value", "queries"])
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_every_query_is_listed_with_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(all_queries())
    assert all(line.endswith(".") for line in lines[1::2])
