"""Dashboard views of the award winners.

Each league has one winner per season, so the window partitions and pairwise comparisons stay small
regardless of league size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, first, lit, try_divide

from hoopmill.functions.rounding import percent, scale_to_range, whole_percent
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.teams import join_team_attributes

# The (min, max) range of each axis of the comparison radar chart.
AXIS_RANGES = {
    "pts": (15, 35),
    "reb": (3, 15),
    "ast": (3, 12),
    "ts_pct": (50, 70),
    "win_pct": (40, 90),
}
LEAGUE_AVERAGE = "League average"
LEAGUE_WIN_PCT = 50.0


def mvp_board(profiles: DataFrame, winners: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each winner's stats and percentile ranks among the league's winners.

    Winners whose team is not in ``teams`` are dropped. ``list_position`` numbers the remaining
    winners from the latest season to the earliest.
    """
    with_team = profiles.join(winners.select(*LEAGUE_SEASON, "team_id"), LEAGUE_SEASON)
    winner_stats = join_team_attributes(
        with_team, teams, "team_id", "inner", team="team_abbr"
    ).select(
        "league_id",
        "season",
        expr(
            "row_number() OVER (PARTITION BY league_id ORDER BY season DESC) AS list_position"
        ),
        "player_id",
        "player_name",
        "team_id",
        "team",
        expr("double(points_per_game) AS pts"),
        expr("double(rebounds_per_game) AS reb"),
        expr("double(assists_per_game) AS ast"),
        percent(col("ts_pct")).alias("ts_pct"),
        percent(col("team_win_pct")).alias("win_pct"),
        "league_avg_pts",
        "league_avg_reb",
        "league_avg_ast",
        percent(col("league_avg_ts_pct")).alias("league_avg_ts_pct"),
    )
    return winner_stats.withColumns(
        {
            f"{metric}_percentile": whole_percent(_average_percentile_rank(metric))
            for metric in AXIS_RANGES
        }
    )


def compare_winners(board: DataFrame) -> DataFrame:
    """Compare each winner with the league's other winners and its average on five scaled metrics."""

    def build_metric_map_sql(prefix: str = "") -> str:
        return f"map({', '.join(f'{metric!r}, {prefix}{metric}' for metric in AXIS_RANGES)})"

    comparisons_sql = f"""
        array_append(
            filter(
                collect_list(struct(season AS compared_to, {build_metric_map_sql()} AS other))
                    OVER (PARTITION BY league_id),
                rival -> rival.compared_to <> season),
            struct('{LEAGUE_AVERAGE}' AS compared_to, {build_metric_map_sql("league_avg_")} AS other))"""
    stack_args = ", ".join(
        f"'{metric}', {low}, {high}" for metric, (low, high) in AXIS_RANGES.items()
    )
    pairs = (
        board.withColumn("league_avg_win_pct", lit(LEAGUE_WIN_PCT))
        .selectExpr(
            "league_id",
            "season",
            f"{build_metric_map_sql()} AS own",
            f"{comparisons_sql} AS rivals",
        )
        .selectExpr("*", "inline(rivals)")
        .selectExpr(
            "*", f"stack({len(AXIS_RANGES)}, {stack_args}) AS (metric, low, high)"
        )
        .selectExpr("*", "own[metric] AS mvp_value", "other[metric] AS other_value")
    )
    low, high = col("low"), col("high")
    return pairs.select(
        "league_id",
        "season",
        "compared_to",
        "metric",
        "mvp_value",
        "other_value",
        scale_to_range(col("mvp_value"), low, high).alias("mvp_score"),
        scale_to_range(col("other_value"), low, high).alias("other_score"),
    )


def era_index(board: DataFrame) -> DataFrame:
    """Index each winner's points and true shooting to the league's earliest winner (base 100)."""
    season_window = Window.partitionBy("league_id").orderBy("season")

    def index_to_base_season(metric: str) -> Column:
        return percent(try_divide(metric, first(metric).over(season_window)))

    return board.select(
        "league_id",
        "season",
        first("season").over(season_window).alias("base_season"),
        index_to_base_season("pts").alias("pts_idx"),
        index_to_base_season("ts_pct").alias("ts_idx"),
    )


def _average_percentile_rank(metric: str) -> Column:
    """Return the rank within the league divided by the non-null count, averaging tied ranks."""
    window_sql = f"(PARTITION BY league_id ORDER BY {metric} NULLS LAST)"
    return expr(f"""CASE WHEN {metric} IS NOT NULL THEN
                (rank() OVER {window_sql} + count({metric}) OVER {window_sql}) / 2
                / count({metric}) OVER (PARTITION BY league_id) END""")
