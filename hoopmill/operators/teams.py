"""Lookups against the team dimension.

The dimension grows with the number of leagues, so joins on it have no broadcast hint. Spark
broadcasts it while it is small enough and falls back to a shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def get_active_teams(teams: DataFrame) -> DataFrame:
    """Return the active teams, treating a null ``is_active`` as inactive."""
    return teams.filter("is_active")


def join_team_attributes(
    df: DataFrame,
    teams: DataFrame,
    id_column: str,
    how: str = "left",
    **attributes: str
) -> DataFrame:
    """Join team attributes on ``id_column``, each specified as ``alias="column in teams"``."""
    lookup = teams.select(
        col("team_id").alias(id_column),
        *[col(attribute).alias(name) for name, attribute in attributes.items()],
    )
    return df.join(lookup, id_column, how)
