"""Tests for the team form table with box scores and incremental updates of daily team stats."""

import json
from decimal import Decimal

import pytest

from hoopmill.plans import game_history, maintenance
from hoopmill.plans.form_update import update_team_stats
from hoopmill.sources import tables
from tests.builders import SEASON, day, game, games_payload, values
from tests.faults import stopped_at

# On day 2, team 1 also has a game labeled with the next season, in which it has fewer games.
STORED_GAMES = [
    game(1, (1, 9), (2, 8)),
    game(2, (1, 9), (3, 8)),
    game(3, (1, 5), (4, 6), game_date=day(2), season="2024-25"),
    game(4, (5, 9), (6, 8), season="2022-23"),
]
LANDED_PAYLOADS = [
    games_payload(
        1, STORED_GAMES[0], game(2, (1, None), (3, None)), game(5, (2, 7), (7, 6))
    ),
    games_payload(2, STORED_GAMES[3], season="2022-23"),
]
COMPARED_COLUMNS = ("team_id", "stat_date", "season", "wins", "losses")
EXPECTED_AFTER_LOAD = [
    (1, day(1), SEASON, 1, 0, "unchanged", True),
    (1, day(2), "2024-25", 0, 1, "updated", False),
    (2, day(1), SEASON, 0, 1, "unchanged", True),
    (2, day(5), SEASON, 1, 1, "inserted", True),
    (3, day(2), SEASON, 0, 1, "deleted", True),
    (4, day(2), "2024-25", 1, 0, "unchanged", False),
    (5, day(4), "2022-23", 1, 0, "unchanged", False),
    (6, day(4), "2022-23", 0, 1, "unchanged", False),
    (7, day(5), SEASON, 0, 1, "inserted", True),
]


@pytest.fixture
def payloads(warehouse, frame):
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, STORED_GAMES))
    game_history.rebuild_team_stats(warehouse)
    return frame(tables.API_PAYLOADS, LANDED_PAYLOADS)


def test_retracted_score_deletes_row_and_reassigns_date_to_other_season(
    warehouse, payloads
):
    update = update_team_stats(warehouse, payloads)
    assert (
        values(update.changes(), *COMPARED_COLUMNS, "action", "touched")
        == EXPECTED_AFTER_LOAD
    )
    (unchanged_file,) = set(update.before.inputFiles()) & set(update.after.inputFiles())
    assert "season=2022-23" in unchanged_file

    rerun = update_team_stats(warehouse, payloads)
    assert set(values(rerun.changes(), "action", "touched")) == {("unchanged", False)}
    assert set(rerun.after.inputFiles()) == set(update.after.inputFiles())


def test_rerun_completes_update_interrupted_at_any_stage(warehouse, payloads):
    for stage in (tables.GAME_CHANGES, tables.RAW_GAMES, tables.TEAM_STATS):
        with stopped_at(stage):
            update_team_stats(warehouse, payloads)
    team_stats_df = update_team_stats(warehouse, payloads.limit(0)).after
    assert values(team_stats_df, *COMPARED_COLUMNS) == [
        row[:5] for row in EXPECTED_AFTER_LOAD if row[5] != "deleted"
    ]


def test_box_scores_round_half_up_and_are_null_on_overflow(warehouse, frame):
    box_score = {
        "FGM": 1,
        "FGA": 16,
        "FG3M": 100,
        "FG3A": 1,
        "FTM": 0,
        "FTA": 0,
        "REB": 1,
        "AST": 10_000,
    }
    box_scores = [box_score, {"REB": 0}, {"REB": 0}, {"REB": 0, "TOV": 3}]
    games = [
        game(number, (1, 9), (90, 8), raw_data=json.dumps({"team_1": stats}))
        for number, stats in enumerate(box_scores, start=1)
    ]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, games))
    last_day_df = game_history.rebuild_team_form(warehouse).filter("games_played = 4")
    assert values(last_day_df, "team_id", *list(tables.TEAM_FORM.columns)[-7:]) == [
        (1, "4-0", Decimal("0.063"), None, None, Decimal("0.3"), None, Decimal("3.0")),
        (90, "0-4", *[None] * 6),
    ]
    maintenance.purge_teams(warehouse, 90, 99)
    assert warehouse.read(tables.TEAM_FORM).isEmpty()
