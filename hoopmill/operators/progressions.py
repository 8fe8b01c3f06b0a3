"""Season-over-season changes in player stats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, struct

from hoopmill.operators.awards import add_shooting_stats


def compute_season_changes(player_seasons: DataFrame) -> DataFrame:
    """Compute the change in points, efficiency and minutes for each season after a player's first.

    Each season is compared with the player's previous one, in any league and even across a gap;
    ``consecutive`` indicates whether their labels begin with successive years. A change is null if
    either value is null. A player has one row per season, so window partitions are small.
    """
    season_stats = add_shooting_stats(player_seasons).selectExpr(
        "*", "int(nullif(regexp_extract(season, '^[0-9]{4}', 0), '')) AS year"
    )
    stats_struct = struct(
        "season", "year", "points_per_game", "ts_pct", "minutes_per_game"
    )
    previous_stats = lag(stats_struct).over(
        Window.partitionBy("player_id").orderBy("season")
    )
    return (
        season_stats.withColumn("previous", previous_stats)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "player_id",
            "season",
            "league_id",
            "previous.season AS previous_season",
            "year - previous.year <=> 1 AS consecutive",
            "points_per_game",
            "points_per_game - previous.points_per_game AS points_change",
            "ts_pct",
            "round(ts_pct - previous.ts_pct, 3) AS ts_pct_change",
            "minutes_per_game",
            "minutes_per_game - previous.minutes_per_game AS minutes_change",
        )
    )
