"""Winning and losing streaks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmill.operators.games import GAME_ORDER, explode_team_games
from hoopmill.operators.keys import TEAM_SEASON
from hoopmill.operators.ordering import with_run_number


def compute_win_streaks(games: DataFrame) -> DataFrame:
    """Compute the longest win and loss streaks and the current streak per team and season.

    ``win_streak_start`` is the start date of the longest win streak. ``current_streak`` is negative
    for a losing streak. A tie counts as a loss for both teams.
    """
    results = explode_team_games(games).select(*TEAM_SEASON, *GAME_ORDER, "won")
    streaks = (
        with_run_number(results, TEAM_SEASON, GAME_ORDER, "won", "streak_no")
        .groupBy(*TEAM_SEASON, "streak_no", "won")
        .agg(expr("count(*) AS length"), expr("min(game_date) AS start"))
    )
    return streaks.groupBy(*TEAM_SEASON).agg(
        expr("sum(length) AS games"),
        expr("max(if(won, length, 0)) AS longest_win_streak"),
        expr("max(if(won, 0, length)) AS longest_loss_streak"),
        expr(
            "min_by(start, if(won, struct(-length, streak_no), NULL)) AS win_streak_start"
        ),
        expr("max_by(if(won, length, -length), streak_no) AS current_streak"),
    )
