"""Validate and correct games and the manually maintained lists of teams and award winners."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hoopmill.functions.text import strip_accents
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.teams import join_team_attributes

_REJECTION_REASON_SQL = """CASE WHEN home_valid AND away_valid THEN NULL
                  WHEN away_valid THEN 'home'
                  WHEN home_valid THEN 'away'
                  ELSE 'both' END AS reason"""


def validate_by_active_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``admitted`` (true if both teams are active) and ``reason`` (which team is invalid)."""
    flagged_games = join_team_attributes(
        games, teams, "home_team_id", home_valid="is_active"
    )
    flagged_games = join_team_attributes(
        flagged_games, teams, "away_team_id", away_valid="is_active"
    )
    return flagged_games.selectExpr(
        *games.columns, _REJECTION_REASON_SQL, "reason IS NULL AS admitted"
    )


def validate_by_id_range(
    games: DataFrame, min_team_id: int, max_team_id: int
) -> DataFrame:
    """Validate games like :func:`validate_by_active_teams`, using an inclusive range of team ids."""
    flagged_games = games.withColumns(
        {
            f"{side}_valid": col(f"{side}_team_id").between(min_team_id, max_team_id)
            for side in ("home", "away")
        }
    )
    return flagged_games.selectExpr(
        *games.columns, _REJECTION_REASON_SQL, "reason IS NULL AS admitted"
    )


def reconcile_winners(
    winners: DataFrame, player_seasons: DataFrame, teams: DataFrame
) -> DataFrame:
    """Correct each winner's ids using a unique name match among that league season's players.

    Matching ignores accents but is sensitive to case and whitespace. ``status`` is ``confirmed``,
    ``corrected``, ``unmatched`` or ``ambiguous``; the last two keep the manually entered values.
    """
    winner_names = winners.selectExpr(*LEAGUE_SEASON, "player_name", "true AS typed")
    candidates = player_seasons.join(winners, LEAGUE_SEASON, "left_semi").selectExpr(
        *LEAGUE_SEASON, "player_name", "false AS typed", "player_id", "team_id"
    )
    matches = (
        _strip_accents(winner_names.unionByName(candidates, allowMissingColumns=True))
        .groupBy(*LEAGUE_SEASON, "player_name")
        .agg(
            expr("bool_or(typed) AS wanted"),
            expr("count_if(NOT typed) AS matches"),
            expr("max(player_id) AS found_player_id"),
            expr("max(team_id) AS found_team_id"),
        )
        .filter("wanted AND matches > 0")
        .drop("player_name")
    )
    matches = join_team_attributes(
        matches, teams, "found_team_id", found_team_abbr="team_abbr"
    )
    return winners.join(matches, LEAGUE_SEASON, "left").selectExpr(
        "league_id",
        "season",
        "if(matches = 1, found_player_id, player_id) AS player_id",
        "player_name",
        "if(matches = 1, found_team_id, team_id) AS team_id",
        "if(matches = 1, found_team_abbr, team_abbr) AS team_abbr",
        "player_id AS typed_player_id",
        """CASE WHEN matches IS NULL THEN 'unmatched'
                WHEN matches > 1 THEN 'ambiguous'
                WHEN found_player_id = player_id THEN 'confirmed'
                ELSE 'corrected' END AS status""",
    )


def _strip_accents(df: DataFrame) -> DataFrame:
    """Strip accents from ``player_name`` and drop rows where it is null.

    Only non-ASCII names are passed to the Python UDF.
    """
    is_ascii = expr("octet_length(player_name) = length(player_name)")
    normalized_df = df.filter(~is_ascii).withColumn(
        "player_name", strip_accents("player_name")
    )
    return df.filter(is_ascii).unionByName(normalized_df)
