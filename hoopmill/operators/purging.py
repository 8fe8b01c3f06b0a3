"""Identify the rows deleted by purging a range of team ids and the impact on win-loss records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from hoopmill.functions.rounding import ratio_half_away
from hoopmill.functions.text import format_record
from hoopmill.operators.games import get_finished_games, explode_team_games
from hoopmill.operators.keys import TEAM_SEASON
from hoopmill.operators.teams import join_team_attributes

TEAM_ID_COLUMNS = ("home_team_id", "away_team_id")


def has_team_in_range(first_id: int, last_id: int) -> Column:
    """Return a predicate matching raw or finished games with either team id in the range."""
    home_in_range, away_in_range = (
        col(column).between(first_id, last_id) for column in TEAM_ID_COLUMNS
    )
    return home_in_range | away_in_range


def compute_purge_impact(
    raw_games: DataFrame, teams: DataFrame, first_id: int, last_id: int
) -> DataFrame:
    """Return each team-season with finished games to be purged, and its record before and after.

    A team flagged ``is_purged`` has all its games deleted and a null ``win_pct_after``; if it is
    also flagged ``is_active``, the range is probably wrong. Any other team's form changes from
    ``first_change`` onward. A tie counts as a loss for both teams, and a team missing from
    ``teams`` has a null name.
    """
    is_purged = col("team_id").between(first_id, last_id)
    is_deleted = is_purged | col("opponent_id").between(first_id, last_id)
    team_seasons = (
        explode_team_games(get_finished_games(raw_games))
        .groupBy(*TEAM_SEASON)
        .agg(
            F.min(when(is_deleted, col("game_date"))).alias("first_change"),
            count_if(is_deleted).alias("games_deleted"),
            *_record_columns(lit(True), "before"),
            *_record_columns(~is_deleted, "after"),
        )
    )
    affected = team_seasons.filter("games_deleted > 0").withColumn(
        "is_purged", is_purged
    )
    enriched = join_team_attributes(
        affected, teams, "team_id", team_name="team_name", is_active="is_active"
    )
    return enriched.fillna({"is_active": False})


def _record_columns(condition: Column, suffix: str) -> list[Column]:
    games_played = count_if(condition)
    wins = count_if(condition & col("won"))
    return [
        format_record(wins, games_played - wins).alias(f"record_{suffix}"),
        ratio_half_away(wins, games_played, 3).alias(f"win_pct_{suffix}"),
    ]
