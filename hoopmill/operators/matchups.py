"""Head-to-head records, home advantage and rest-day splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from hoopmill.operators.games import GAME_ORDER, explode_team_games
from hoopmill.operators.keys import LEAGUE_SEASON, TEAM_SEASON
from hoopmill.operators.ordering import with_lag

RECENT_MEETINGS = 10
# Baseline points ratios: home team to away team, and team on a back-to-back to rested team.
TYPICAL_HOME_ADVANTAGE = 1.05
TYPICAL_BACK_TO_BACK_PENALTY = 0.95

_TEAM_PAIR_KEY = ["team_id_a", "team_id_b"]


def compute_head_to_head(
    games: DataFrame, lookback: int = RECENT_MEETINGS
) -> DataFrame:
    """Return the overall and recent head-to-head record of each team pair, lower id first.

    Spark limits each task's rows to a pair's latest ``lookback`` games before the shuffle, so the
    window scales to any number of meetings per pair.
    """
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    meetings = games.filter("home_team_id <> away_team_id").selectExpr(
        "least(home_team_id, away_team_id) AS team_id_a",
        "greatest(home_team_id, away_team_id) AS team_id_b",
        "game_date",
        "game_id",
        "winner_id",
    )
    overall = meetings.groupBy(*_TEAM_PAIR_KEY).agg(
        *_record_aggregates(""),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
    )
    recency_window = Window.partitionBy(*_TEAM_PAIR_KEY).orderBy(
        desc("game_date"), desc("game_id")
    )
    recent = (
        meetings.withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= lookback)
        .groupBy(*_TEAM_PAIR_KEY)
        .agg(*_record_aggregates("recent_"))
    )
    return overall.join(recent, _TEAM_PAIR_KEY)


def compute_home_advantage(games: DataFrame) -> DataFrame:
    """Return the home win rate and home-to-away points ratio per league season."""
    totals = games.groupBy(*LEAGUE_SEASON).agg(
        expr("count(*) AS games"),
        expr("count_if(home_score > away_score) AS home_wins"),
        expr("sum(home_score) AS home_points"),
        expr("sum(away_score) AS away_points"),
    )
    return totals.selectExpr(
        *LEAGUE_SEASON,
        "games",
        "home_wins",
        "home_wins / games AS home_win_rate",
        "home_points",
        "away_points",
        "try_divide(home_points, away_points) AS points_ratio",
        f"points_ratio / {TYPICAL_HOME_ADVANTAGE}D AS vs_typical",
    )


def compute_rest_splits(games: DataFrame) -> DataFrame:
    """Aggregate each league season's results by rest days since a team's previous game.

    Zero rest days is a back-to-back. A team's first game of the season is excluded.
    ``points_ratio`` compares a row's average score with that of all games played on at least one
    day of rest in the league season.
    """
    team_games = explode_team_games(games).select(
        *TEAM_SEASON, *GAME_ORDER, "league_id", "points", "opp_points", "won"
    )
    totals = (
        with_lag(team_games, TEAM_SEASON, GAME_ORDER, "game_date", "last_date")
        .filter("last_date IS NOT NULL")
        .withColumn(
            "rest_days", expr("greatest(datediff(game_date, last_date) - 1, 0)")
        )
        .groupBy(*LEAGUE_SEASON, "rest_days")
        .agg(
            expr("count(*) AS games"),
            expr("count_if(won) AS wins"),
            expr("sum(points) AS points"),
            expr("sum(opp_points) AS opp_points"),
        )
    )

    def sum_rested(column: str) -> str:
        return f"sum(if(rest_days > 0, {column}, NULL)) OVER (PARTITION BY league_id, season)"

    rested_mean = f"{sum_rested('points')} / {sum_rested('games')} AS rested_mean"
    return totals.selectExpr("*", rested_mean).selectExpr(
        *LEAGUE_SEASON,
        "rest_days",
        "games",
        "wins",
        "wins / games AS win_rate",
        "points / games AS avg_points",
        "opp_points / games AS avg_opp_points",
        "try_divide(avg_points, rested_mean) AS points_ratio",
        f"if(rest_days = 0, points_ratio / {TYPICAL_BACK_TO_BACK_PENALTY}D, NULL) AS vs_typical",
    )


def _record_aggregates(prefix: str) -> list[Column]:
    return [
        expr(f"count(*) AS {prefix}games"),
        expr(f"count_if(winner_id = team_id_a) AS {prefix}wins_a"),
        expr(f"count_if(winner_id = team_id_b) AS {prefix}wins_b"),
        expr(f"count_if(winner_id IS NULL) AS {prefix}ties"),
    ]
