"""Tests for playoff series, top-seed outcomes and elimination chains."""

import pytest

from hoopmill.operators import checks, playoff_views, playoffs
from hoopmill.sources import tables
from tests.builders import playoff_run, standing, team, values

# Teams 11 to 17 are top seeds. An opponent's ID equals its rank; team 99 has no standings row.
PLAYOFF_RUNS = {
    11: [(7, "WLLLL")],
    12: [(8, "WWWW"), (5, "WLWLWLL")],
    13: [(8, "WWWW"), (4, "WWLWLW"), (2, "LLLL")],
    14: [(8, "WL")],
    15: [(8, "WWWW"), (99, "LLLL")],
    16: [(8, "WWWW")],
    17: [],
}


@pytest.fixture
def standings(frame):
    top_seeds = [
        standing(team_id, 1, conference=str(team_id)) for team_id in PLAYOFF_RUNS
    ]
    return frame(
        tables.RAW_STANDINGS, top_seeds + [standing(rank, rank) for rank in range(2, 9)]
    )


@pytest.fixture
def logs(frame):
    def build_game_logs(runs):
        rows = [
            row
            for team_id, series in runs.items()
            for row in playoff_run(team_id, *series)
        ]
        return frame(tables.RAW_PLAYOFF_GAMES, rows)

    return build_game_logs


@pytest.fixture
def outcomes(standings, logs):
    return playoffs.compute_top_seed_outcomes(standings, logs(PLAYOFF_RUNS))


def test_outcome_uses_first_round_if_lost_otherwise_second_round(outcomes):
    columns = ("round", "lower_seed_rank", "series_result", "upset_margin")
    assert values(outcomes, "higher_seed_team_id", *columns) == [
        (11, "Round 1", 8, "1-4", 7),
        (12, "Round 2", 5, "3-4", 4),
        (13, "Conference Finals", 4, "4-2", 0),
        (14, "Round 1", 8, "1-1", 7),
        (15, "Round 2", None, "0-4", 0),
    ]


def test_unresolved_top_seeds_are_reported_and_fail_row_count_check(
    standings, logs, outcomes
):
    unresolved = playoffs.find_unresolved_playoff_runs(
        playoffs.build_top_seed_runs(standings, logs(PLAYOFF_RUNS))
    )
    assert values(unresolved, "team_id", "reason", "games_logged") == [
        (16, "no_round_2", 4),
        (17, "no_games", 0),
    ]
    failed = checks.check_playoff_upsets(outcomes, standings).filter("NOT passed")
    assert values(
        failed, "check_name", "records_checked", "records_failed", "failure_rate"
    ) == [("row_count_matches_expected", 5, 2, 0.4)]


def test_upset_board_summary_and_rates(outcomes, frame):
    team_rows = [team(team_id) for team_id in range(100)]
    teams = frame(tables.TEAMS, [*team_rows, team(100, league_id=2)])
    board = playoff_views.upset_board(outcomes, teams)
    assert values(board, "seed_team_id", "went_the_distance", "result") == [
        (11, False, "Eliminated in Round 1, 4-1"),
        (12, True, "Eliminated in Round 2, 4-3"),
        (13, False, "Reached Conference Finals (4-2)"),
        (14, False, "Eliminated in Round 1, 1-1"),
        (15, False, "Reached Conference Finals (0-4)"),
    ]
    assert values(playoff_views.upset_summary(board, teams)) == [
        (1, 5, 3, 60.0),
        (2, 0, 0, 0.0),
    ]
    assert playoff_views.upset_rates(board, "conference").isEmpty()


def test_flags_play_in_opponent_as_irregular_pairing(standings, logs):
    irregular = playoffs.find_irregular_pairings(standings, logs(PLAYOFF_RUNS))
    assert values(irregular, "team_id", "opponent_rank", "expected_opponent_rank") == [
        (11, 7, 8)
    ]


def test_change_to_null_or_earlier_opponent_starts_new_round(logs):
    games = logs({1: [(None, "WW"), (2, "Ww"), (None, [None]), (2, "W")]})
    rounds = playoffs.playoff_rounds(games)
    assert values(rounds, "round_no", "opponent_team_id", "wins", "losses", "won") == [
        (1, None, 2, 0, True),
        (2, 2, 1, 1, False),
        (3, None, 0, 1, False),
        (4, 2, 1, 0, True),
    ]


def test_long_elimination_chains_resolve_and_cycles_have_no_survivor(logs):
    long_chain = {loser: loser + 1 for loser in range(100, 170)}
    eliminated_by = {1: 2, 2: 3, 3: 1, 4: 1, 5: 5, 6: None, 7: 6, **long_chain}
    games = logs({loser: [(winner, "L")] for loser, winner in eliminated_by.items()})
    chains = playoffs.build_elimination_chains(playoffs.playoff_rounds(games))
    assert values(chains, "team_id", "survivor_id", "chain_length") == [
        *[(team_id, None, None) for team_id in range(1, 6)],
        (6, 6, 0),
        (7, 6, 1),
        *[(loser, 170, 170 - loser) for loser in long_chain],
    ]
