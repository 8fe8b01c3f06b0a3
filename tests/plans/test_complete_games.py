"""Tests for combining regular-season and playoff games and quarantining unpaired log rows."""

from hoopmill.plans.game_history import rebuild_complete_games, rebuild_playoff_form
from hoopmill.sources import tables
from tests.builders import day, game, values
from tests.faults import stopped_at

HOME, AWAY = "AAA vs. BBB", "BBB @ AAA"
RAW_GAMES = [
    game(1, (1, 9), (2, 8)),
    game(2, (1, 9), (2, 8)),
    game(3, (1, None), (2, None), game_status="scheduled"),
]
PLAYOFF_LOGS_BY_GAME = {
    2: [(HOME, 1)],
    3: [(AWAY, 7), (HOME, 5)],
    4: [(HOME, 5)],
    5: [(HOME, 5), (AWAY, 4), (AWAY, 3)],
    6: [(HOME, 5), (None, 4)],
    7: [(HOME, 5), (AWAY, None)],
    8: [(HOME, 5), ("no separator", 4)],
    9: [(AWAY, 5), (AWAY, 4)],
}


def test_playoff_games_are_flagged_inserted_or_quarantined(warehouse, frame):
    log_rows = [
        {
            "game_id": f"00{n}",
            "team_id": team_id,
            "game_date": day(team_id),
            "matchup": matchup,
            "pts": pts,
        }
        for n, rows in PLAYOFF_LOGS_BY_GAME.items()
        for team_id, (matchup, pts) in enumerate(rows, start=11)
    ]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, RAW_GAMES))
    warehouse.replace(
        tables.RAW_PLAYOFF_GAMES, frame(tables.RAW_PLAYOFF_GAMES, log_rows)
    )
    complete_games = rebuild_complete_games(warehouse)
    assert values(
        complete_games, "game_id", "game_date", "winner_id", "is_playoff", "source"
    ) == [
        ("001", day(1), 1, False, "games"),
        ("002", day(2), 1, True, "games"),
        ("003", day(12), 11, True, "playoff_log"),
    ]
    quarantined = (
        warehouse.read(tables.UNPAIRED_PLAYOFF_ROWS)
        .groupBy("game_id", "reason")
        .count()
    )
    assert values(quarantined) == [
        ("004", "one_side", 1),
        ("005", "too_many_sides", 3),
        ("006", "no_matchup", 2),
        ("007", "no_points", 2),
        ("008", "both_at_home", 2),
        ("009", "both_away", 2),
    ]

    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, []))
    with stopped_at(tables.COMPLETE_GAMES):
        rebuild_complete_games(warehouse)
    assert values(warehouse.read(tables.COMPLETE_GAMES)) == values(complete_games)


def test_form_resets_for_playoffs_and_rebuilds_games_only_when_stale(warehouse, frame):
    def write_playoff_log(*game_numbers):
        log_rows = [
            {"game_id": f"00{n}", "team_id": 1, "game_date": day(n)}
            for n in game_numbers
        ]
        warehouse.replace(
            tables.RAW_PLAYOFF_GAMES, frame(tables.RAW_PLAYOFF_GAMES, log_rows)
        )

    def rebuild_form():
        regular_columns = ("regular_games", "regular_win_pct", "regular_point_diff")
        return values(
            rebuild_playoff_form(warehouse),
            "team_id",
            "last_5_record",
            *regular_columns,
        )

    games = [game(1, (1, 9), (2, 5)), game(2, (1, 7), (2, 8)), game(3, (1, 6), (3, 8))]
    warehouse.replace(tables.RAW_GAMES, frame(tables.RAW_GAMES, games))
    write_playoff_log(3)
    assert (
        rebuild_form()
        == rebuild_form()
        == [(1, "0-1", 2, 0.5, 1.5), (3, "1-0", 0, None, None)]
    )
    assert warehouse.version_number(tables.COMPLETE_GAMES) == 1
    write_playoff_log(2, 3)
    assert rebuild_form()[:3] == [
        (1, "0-1", 1, 1.0, 4.0),
        (1, "0-2", 1, 1.0, 4.0),
        (2, "1-0", 1, 0, -4.0),
    ]
