"""Team ratings: scoring margin adjusted for strength of schedule.

Ratings start at 0. Each iteration updates a team's rating to
``(previous rating + average margin + opponents' average previous rating) / 2``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, expr

from hoopmill.operators.games import explode_team_games
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.skew import aggregate_with_separate_shuffle, split_skewed_groups
from hoopmill.sources.scratch import materialize

NUM_ITERATIONS = 20
_CHECKPOINT_INTERVAL = 5

_TEAM_KEY = [*LEAGUE_SEASON, "team_id"]
_SOURCE_KEY = [*LEAGUE_SEASON, "source_id"]


def compute_strength_ratings(
    games: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Compute ``games``, ``avg_margin`` and ``rating`` per league, season and team.

    A league season with few enough pairings (30 teams have 870) is collected into a single row and
    iterated with array functions, avoiding a shuffle per iteration. Larger ones are iterated with
    distributed joins.
    """
    pairings = materialize(
        explode_team_games(games)
        .groupBy(*_TEAM_KEY, "opponent_id")
        .agg(
            expr("count(*) AS meetings"),
            expr("sum(bigint(points) - opp_points) AS margin"),
        )
    )
    small_groups, large_groups = split_skewed_groups(pairings, LEAGUE_SEASON)
    ratings = _compute_ratings_with_arrays(small_groups, num_iterations)
    return (
        ratings
        if large_groups is None
        else ratings.unionByName(
            _compute_ratings_with_joins(large_groups, num_iterations)
        )
    )


def _aggregate_by_team(pairings: DataFrame, *agg_exprs: str) -> DataFrame:
    return pairings.groupBy(*_TEAM_KEY).agg(
        expr("sum(meetings) AS games"),
        expr("sum(margin) / sum(meetings) AS avg_margin"),
        *map(expr, agg_exprs),
    )


def _compute_ratings_with_arrays(pairings: DataFrame, num_iterations: int) -> DataFrame:
    # Every team also appears as an opponent, so ranking opponents gives their index in `teams`.
    opponent_index = (
        dense_rank().over(Window.partitionBy(*LEAGUE_SEASON).orderBy("opponent_id")) - 1
    )
    teams = _aggregate_by_team(
        pairings.withColumn("place", opponent_index),
        "collect_list(struct(place, meetings)) AS opponents",
    )
    seasons = teams.groupBy(*LEAGUE_SEASON).agg(
        expr(
            "sort_array(collect_list(struct(team_id, games, avg_margin, opponents))) AS teams"
        )
    )
    ratings_expr = f"""
        aggregate(
            array_repeat(0, {num_iterations:d}),
            transform(teams, team -> 0D),
            (old, pass) -> transform(teams, (team, own) -> (
                old[own] + team.avg_margin
                + aggregate(team.opponents, 0D, (total, o) -> total + o.meetings * old[o.place])
                  / team.games) / 2))"""
    return (
        seasons.selectExpr(*LEAGUE_SEASON, "teams", f"{ratings_expr} AS rating")
        .selectExpr(
            *LEAGUE_SEASON, "inline(arrays_zip(teams, rating)) AS (team, rating)"
        )
        .selectExpr(
            *LEAGUE_SEASON, "team.team_id", "team.games", "team.avg_margin", "rating"
        )
    )


def _compute_ratings_with_joins(pairings: DataFrame, num_iterations: int) -> DataFrame:
    teams = materialize(_aggregate_by_team(pairings))
    # A new rating is a weighted sum of previous ratings plus a constant. With a self-edge per team,
    # each iteration reads the previous ratings once and adds only one join to the query plan.
    opponent_edges = pairings.join(teams, _TEAM_KEY).selectExpr(
        *_TEAM_KEY,
        "opponent_id AS source_id",
        "meetings / games / 2 AS weight",
        "0D AS constant",
    )
    self_edges = teams.selectExpr(
        *_TEAM_KEY,
        "team_id AS source_id",
        "0.5D AS weight",
        "avg_margin / 2 AS constant",
    )
    edges = materialize(opponent_edges.unionByName(self_edges))
    ratings = teams.selectExpr(*_TEAM_KEY, "0D AS rating")
    new_rating = expr("sum(weight * rating + constant) AS rating")
    for iteration in range(1, num_iterations + 1):
        joined = edges.join(
            ratings.withColumnRenamed("team_id", "source_id"), _SOURCE_KEY
        )
        ratings = aggregate_with_separate_shuffle(joined, _TEAM_KEY, new_rating)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ratings = materialize(ratings)
    return teams.join(ratings, _TEAM_KEY)
