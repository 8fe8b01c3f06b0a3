"""Team strength metrics: expected wins, strength of schedule and point-in-time pregame form."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from hoopmill.operators.games import IS_FINISHED, explode_team_games
from hoopmill.operators.keys import TEAM_SEASON
from hoopmill.operators.skew import aggregate_with_separate_shuffle

# The standard exponent of the Pythagorean expectation for basketball.
PYTHAGOREAN_EXPONENT = 13.91
CLOSE_MARGIN = 5
MIN_GAMES = 5

_TOTAL_COLUMNS = ("games", "wins", "points", "opp_points")


def expected_wins(games: DataFrame) -> DataFrame:
    """Return actual wins, Pythagorean expected wins and the close-game record per team-season.

    ``luck`` is actual minus expected wins. Both it and ``expected_wins`` are null unless the team
    scored.
    """
    is_close = f"abs(bigint(points) - opp_points) <= {CLOSE_MARGIN}"
    by_team_season = explode_team_games(games).groupBy(*TEAM_SEASON)
    return by_team_season.agg(
        expr("count(*) AS games"),
        expr("count_if(won) AS wins"),
        expr("sum(points) AS points"),
        expr("sum(opp_points) AS opp_points"),
        expr(f"count_if({is_close}) AS close_games"),
        expr(f"count_if({is_close} AND won) AS close_wins"),
    ).selectExpr(
        "*",
        f"""if(points > 0 AND opp_points >= 0,
               games / (1 + pow(opp_points / points, {PYTHAGOREAN_EXPONENT})), NULL
            ) AS expected_wins""",
        "wins - expected_wins AS luck",
    )


def compute_schedule_strength(games: DataFrame) -> DataFrame:
    """Return each team-season's game-weighted average opponent win rate against other teams.

    Games against an opponent that played no other team are left out of the average. Games in which
    a team is listed as its own opponent are excluded entirely.
    """
    matchups = aggregate_with_separate_shuffle(
        explode_team_games(games).filter("team_id <> opponent_id"),
        [*TEAM_SEASON, "opponent_id"],
        expr("count(*) AS meetings"),
        expr("count_if(won) AS won"),
    )
    season_records = aggregate_with_separate_shuffle(
        matchups, TEAM_SEASON, expr("sum(meetings) AS games"), expr("sum(won) AS wins")
    )
    return (
        matchups.join(season_records, TEAM_SEASON)
        .withColumn("rate", expr("try_divide(wins - won, games - meetings)"))
        .groupBy(col("opponent_id").alias("team_id"), "season")
        .agg(
            expr("sum(meetings) AS games"),
            expr("count(*) AS opponents"),
            expr("sum(if(rate IS NULL, 0, meetings)) AS rated_games"),
            expr("sum(rate * meetings) AS rates"),
        )
        .selectExpr(
            "* EXCEPT (rates)", "try_divide(rates, rated_games) AS opponents_win_rate"
        )
    )


def pregame_form(raw_games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Return each team's season-to-date stats as of the day before every game, played or not.

    Data from game day or later is excluded, so the rows can be used for training or inference
    without leakage. Rates are null until a team has ``min_games`` finished games. The window runs
    over daily aggregates, so its size is bounded by the number of days in a season.
    """
    games = raw_games.selectExpr(
        "*",
        "home_team_score home_score",
        "away_team_score away_score",
        f"{IS_FINISHED} AS played",
    )
    team_games = explode_team_games(games, "played")
    team_day_key = [*TEAM_SEASON, "game_date"]
    daily_totals = aggregate_with_separate_shuffle(
        team_games,
        team_day_key,
        expr("count_if(played) AS games"),
        expr("count_if(played AND won) AS wins"),
        expr("sum(if(played, points, 0)) AS points"),
        expr("sum(if(played, opp_points, 0)) AS opp_points"),
    )
    season_window = Window.partitionBy(*TEAM_SEASON).orderBy("game_date")
    prior_days = season_window.rowsBetween(Window.unboundedPreceding, -1)
    pregame_totals = daily_totals.select(
        *team_day_key,
        *[F.sum(name).over(prior_days).alias(name) for name in _TOTAL_COLUMNS],
        expr("max(if(games > 0, game_date, NULL))")
        .over(prior_days)
        .alias("last_played"),
    ).fillna(0, ["games", "wins"])
    rate_denominator = when(col("games") >= min_games, col("games"))
    fixtures = team_games.select(
        "game_id", "is_away", "league_id", *team_day_key, "opponent_id"
    )
    return fixtures.join(pregame_totals, team_day_key).select(
        *fixtures.columns,
        col("games").alias("games_played"),
        "wins",
        expr("datediff(game_date, last_played) - 1 AS rest_days"),
        try_divide("wins", rate_denominator).alias("win_rate"),
        try_divide("points", rate_denominator).alias("avg_points"),
        try_divide("opp_points", rate_denominator).alias("avg_opp_points"),
    )
