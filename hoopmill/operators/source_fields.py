"""Parse fields from ``raw_data`` for raw tables that do not store them as typed columns.

Null or malformed JSON in ``raw_data`` yields nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopmill.functions.cells import as_decimal, as_whole
from hoopmill.functions.json_text import array_cell, parse_json
from hoopmill.operators.records import TEAM_ID_PLACE
from hoopmill.sources import tables

# Maps each attempt field of a landed player-season record to its stored column name.
ATTEMPT_COLUMNS = {"fga": "fga_per_game", "fta": "fta_per_game"}


def parse_team_id(splits: DataFrame) -> DataFrame:
    """Parse ``team_id`` from each shot split's ``raw_data``. An id of 0 is preserved."""
    extracted = splits.withColumn(
        "team_id", array_cell(col("raw_data"), "row", TEAM_ID_PLACE)
    )
    return extracted.withColumn("team_id", as_whole(col("team_id")))


def parse_attempts(player_seasons: DataFrame) -> DataFrame:
    """Parse ``fga_per_game`` and ``fta_per_game`` from each player-season's ``raw_data``."""
    source_row = parse_json(col("raw_data"), "struct<FGA: string, FTA: string>")
    attempts = {
        "fga_per_game": as_decimal(col("source_row.FGA"), tables.TENTHS),
        "fta_per_game": as_decimal(col("source_row.FTA"), tables.TENTHS),
    }
    parsed = player_seasons.withColumn("source_row", source_row)
    return parsed.withColumns(attempts).drop("source_row")


def with_team_id(splits: DataFrame) -> DataFrame:
    """Parse ``team_id`` if the column is missing, then drop ``raw_data``."""
    return (splits if "team_id" in splits.columns else parse_team_id(splits)).drop(
        "raw_data"
    )


def with_attempts(player_seasons: DataFrame) -> DataFrame:
    """Expose attempts as ``fga`` and ``fta``, parsing them if not stored, and drop ``raw_data``."""
    if not set(ATTEMPT_COLUMNS.values()) <= set(player_seasons.columns):
        player_seasons = parse_attempts(player_seasons)
    renames = {stored_name: name for name, stored_name in ATTEMPT_COLUMNS.items()}
    return player_seasons.withColumnsRenamed(renames).drop("raw_data")
