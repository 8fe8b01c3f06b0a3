"""Combine regular season and playoff games into one table of finished games.

The game responses have no playoff flag and omit some playoff games. The playoff logs fill both
gaps, but have one row per team, so their rows must first be paired into games.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from hoopmill.functions.text import is_away
from hoopmill.operators.games import IS_FINISHED, get_finished_games


def pair_playoff_logs(playoff_games: DataFrame) -> DataFrame:
    """Pair playoff log rows into games in the raw game schema, with a ``reason`` if pairing fails.

    A valid game has exactly two rows, one home and one away, both with a matchup and points.
    League, season and date come from the home row. The result and opponent columns are ignored.
    """
    is_away_team = is_away(col("matchup"))
    team_struct = struct("team_id", "pts", "league_id", "season", "game_date")
    games = playoff_games.groupBy("game_id").agg(
        expr("count(*) AS sides"),
        expr("count(matchup) AS matchups"),
        expr("count(pts) AS scores"),
        F.max(when(~is_away_team, team_struct)).alias("home"),
        F.max(when(is_away_team, team_struct)).alias("away"),
    )
    return games.selectExpr(
        "game_id",
        "home.league_id",
        "home.game_date",
        "home.season",
        "home.team_id AS home_team_id",
        "away.team_id AS away_team_id",
        "home.pts AS home_team_score",
        "away.pts AS away_team_score",
        "'final' AS game_status",
        """CASE WHEN sides < 2 THEN 'one_side'
                WHEN sides > 2 THEN 'too_many_sides'
                WHEN matchups < 2 THEN 'no_matchup'
                WHEN scores < 2 THEN 'no_points'
                WHEN away IS NULL THEN 'both_at_home'
                WHEN home IS NULL THEN 'both_away' END AS reason""",
    )


def complete_games(raw_games: DataFrame, paired_logs: DataFrame) -> DataFrame:
    """Flag finished games with ``is_playoff`` and add missing games from :func:`pair_playoff_logs`.

    A finished game's values take precedence over the log's. ``source`` records each row's origin.
    """
    existing_games = (
        get_finished_games(raw_games)
        .join(paired_logs.selectExpr("game_id", "true AS is_logged"), "game_id", "left")
        .withColumns({"is_playoff": isnotnull("is_logged"), "source": lit("games")})
    )
    missing_games = get_finished_games(
        _find_log_only_games(raw_games, paired_logs).filter("reason IS NULL")
    ).withColumns({"is_playoff": lit(True), "source": lit("playoff_log")})
    return existing_games.drop("is_logged").unionByName(missing_games)


def find_unpaired_rows(
    raw_games: DataFrame, paired_logs: DataFrame, playoff_games: DataFrame
) -> DataFrame:
    """Return the log rows of games that :func:`complete_games` excludes, with their ``reason``."""
    rejected_games = _find_log_only_games(raw_games, paired_logs).filter(
        "reason IS NOT NULL"
    )
    return playoff_games.join(rejected_games.select("game_id", "reason"), "game_id")


def _find_log_only_games(raw_games: DataFrame, paired_logs: DataFrame) -> DataFrame:
    return paired_logs.join(raw_games.filter(IS_FINISHED), "game_id", "left_anti")
