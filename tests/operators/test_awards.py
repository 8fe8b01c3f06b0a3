"""League averages, award-winner profiles and their views. The players are made up."""

import json

import pytest

from hoopmill.operators import award_views, awards, cleaning
from hoopmill.sources import tables
from tests.builders import standing, team, values


def player_season(player_id, minutes=30, points=20, fga=15, fta=5, **columns):
    return {
        "player_id": player_id,
        "minutes_per_game": minutes,
        "points_per_game": points,
        "raw_data": json.dumps({"FGA": fga, "FTA": fta}),
        **columns,
    }


def winner(player_id=1, name="Ana Vel", **columns):
    return {"player_id": player_id, "player_name": name, "team_id": 7, **columns}


PLAYER_SEASON_ROWS = [
    player_season(1, 36, 30, 20, 5),
    player_season(2, 20, 10, 8, 2),
    player_season(3, 19.9, 50, 30, 9),
    player_season(4, None, 5),
]


@pytest.fixture
def profile(frame):
    return lambda winners, season_stats, standings: awards.mvp_profiles(
        frame(tables.MVP_WINNERS, winners),
        frame(tables.RAW_PLAYER_SEASONS, season_stats),
        frame(tables.RAW_STANDINGS, standings),
    )


def test_league_averages_include_players_with_at_least_twenty_minutes(frame):
    averages_df = awards.compute_league_averages(
        awards.add_shooting_stats(frame(tables.RAW_PLAYER_SEASONS, PLAYER_SEASON_ROWS))
    )
    columns = ("qualified_players", "avg_pts", "avg_fga", "avg_fta", "avg_reb")
    assert values(averages_df, *columns) == [(2, 20.0, 14.0, 3.5, None)]


def test_true_shooting_requires_points_and_valid_attempts(frame):
    rows = [
        player_season(1, fga=0, fta=0),
        player_season(2, points=None),
        player_season(3, fta="n/a"),
        player_season(4, raw_data='{"FGA": 15, "FTA": 5'),
        player_season(5, points=9, fga="1.96", fta=0),
    ]
    shooting_df = awards.add_shooting_stats(
        frame(tables.RAW_PLAYER_SEASONS, rows)
    ).dropna(subset="ts_pct")
    assert values(shooting_df, "player_id", "ts_pct") == [(5, 2.25)]


def test_profile_requires_season_stats_but_not_standings(profile):
    columns = ("ts_pct", "league_avg_ts_pct", "team_wins", "team_seed")
    standings = [standing(7, 2, wins=57)]
    assert values(profile([winner()], PLAYER_SEASON_ROWS, standings), *columns) == [
        (0.676, 0.644, 57, 2)
    ]
    assert values(profile([winner()], PLAYER_SEASON_ROWS, []), *columns) == [
        (0.676, 0.644, None, None)
    ]
    assert profile([winner(9)], PLAYER_SEASON_ROWS, standings).isEmpty()


def test_league_percentiles_rank_winner_against_other_qualified_players(frame):
    stats_df = frame(
        tables.RAW_PLAYER_SEASONS,
        [
            *PLAYER_SEASON_ROWS,
            player_season(5, points=30),
            player_season(6, league_id=2),
        ],
    )
    result_df = awards.compute_league_percentiles(
        frame(tables.MVP_WINNERS, [winner()]), stats_df
    )
    assert values(
        result_df.filter("metric < 'r'"), "metric", "peers", "peers_below", "percentile"
    ) == [
        ("ast", 0, None, None),
        ("pts", 2, 1, 50.0),
    ]


@pytest.fixture
def board(profile, frame):
    points = {"2019": 10, "2020": 20, "2021": 20, "2022": 30, "2023": None}
    winners = [winner(season=season) for season in points]
    stats = [
        player_season(1, points=value, season=season)
        for season, value in points.items()
    ]
    return award_views.mvp_board(
        profile(winners, stats, []),
        frame(tables.MVP_WINNERS, winners),
        frame(tables.TEAMS, [team(7)]),
    )


def test_tied_winners_share_their_mean_rank(board):
    percentiles = values(board, "list_position", "pts_percentile")
    assert percentiles == [(1, None), (2, 100), (3, 62), (4, 62), (5, 25)]


def test_era_index_uses_earliest_winner_as_baseline(board):
    assert values(award_views.era_index(board), "pts_idx") == [
        100.0,
        200.0,
        200.0,
        300.0,
        None,
    ]


def test_compares_winner_with_other_winners_and_league_average(board):
    comparison_df = award_views.compare_winners(board).filter(
        "season = '2019' AND metric = 'pts'"
    )
    assert values(comparison_df, "compared_to", "mvp_score", "other_score") == [
        ("2020", -25, 25),
        ("2021", -25, 25),
        ("2022", -25, 75),
        ("2023", -25, None),
        ("League average", -25, -25),
    ]


def test_reconciles_winners_by_accent_insensitive_name(frame):
    names = {1: "Ilo Vranic", 2: "Ilo Vranić", 3: "ILO VRANIC", 4: "Ilo Vranic"}
    winners = [
        winner(2, name, league_id=league_id) for league_id, name in names.items()
    ]
    players = [
        player_season(
            player_id, player_name="Ilo Vranić", league_id=min(player_id, 4), team_id=8
        )
        for player_id in range(1, 6)
    ]
    reconciled_df = cleaning.reconcile_winners(
        frame(tables.MVP_WINNERS, winners),
        frame(tables.RAW_PLAYER_SEASONS, players),
        frame(tables.TEAMS, [team(8)]),
    )
    assert values(
        reconciled_df, "league_id", "status", "player_id", "team_id", "team_abbr"
    ) == [
        (1, "corrected", 1, 8, "T8"),
        (2, "confirmed", 2, 8, "T8"),
        (3, "unmatched", 2, 7, None),
        (4, "ambiguous", 2, 7, None),
    ]
