"""Report missing rows and values in the raw tables by league season."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    try_divide,
    when,
)

from hoopmill.operators.games import IS_FINISHED
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.sources.tables import Table

MAX_MISSING_RATIO = 0.05
MIN_SEASON_GAMES = 1000

_ALWAYS_POPULATED_COLUMNS = (*LEAGUE_SEASON, "ingested_at")
_UNPOPULATED_COLUMNS = ("player_efficiency_rating", "win_shares")


def profile_missing_values(
    raw_dfs: Mapping[Table, DataFrame], max_missing_ratio: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Count the nulls in each checked column for every league season present in any table.

    ``status`` is ``no_rows``, ``too_many_missing`` (the null ratio exceeds ``max_missing_ratio``)
    or ``ok``. Each table is scanned once and aggregated to one row per league season before
    unpivoting.
    """
    counts = [
        df.groupBy(*LEAGUE_SEASON).agg(
            struct(
                count("*").alias("row_count"),
                *[
                    count_if(isnull(name)).alias(name)
                    for name in _checked_columns(table)
                ],
            ).alias(table.name)
        )
        for table, df in raw_dfs.items()
    ]
    wide_counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy(*LEAGUE_SEASON)
        .agg(*[F.max(table.name).alias(table.name) for table in raw_dfs])
    )
    stack_rows = [
        f"'{table.name}', '{name}', {table.name}.row_count, {table.name}.{name}"
        for table in raw_dfs
        for name in _checked_columns(table)
    ]
    report = wide_counts.selectExpr(
        *LEAGUE_SEASON,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (table_name, column_name, row_count, missing)",
    ).fillna(0, ["row_count", "missing"])
    missing_ratio = try_divide("missing", "row_count")
    status = when(missing_ratio.isNull(), "no_rows").when(
        missing_ratio > max_missing_ratio, "too_many_missing"
    )
    return report.withColumns(
        {"missing_share": missing_ratio, "status": status.otherwise("ok")}
    )


def season_coverage(
    raw_games: DataFrame, standings: DataFrame, min_games: int = MIN_SEASON_GAMES
) -> DataFrame:
    """Compare each league season's stored game count with the count implied by its standings.

    A standings row is usable if its wins and losses are both non-null and non-negative. Missing
    games are counted per team, so one team's surplus cannot offset another's shortfall, and the
    total is halved because each game involves two teams. ``status`` is ``no_standings``,
    ``needs_backfill`` or ``complete``; ``below_minimum`` is true if fewer than ``min_games`` are
    finished. Both tables are scanned once, without a join.
    """
    team_games = raw_games.selectExpr(
        *LEAGUE_SEASON,
        "explode(array(home_team_id, away_team_id)) AS team_id",
        f"({IS_FINISHED}) IS TRUE AS is_finished",
    )
    expected_counts = standings.selectExpr(
        *LEAGUE_SEASON,
        "team_id",
        "if(wins >= 0 AND losses >= 0, bigint(wins) + losses, NULL) AS implied",
    )
    team_counts = (
        team_games.unionByName(expected_counts, allowMissingColumns=True)
        .groupBy(*LEAGUE_SEASON, "team_id")
        .agg(
            expr("count(is_finished) AS stored"),
            expr("count_if(is_finished) AS finished"),
            expr("max(implied) AS implied"),
        )
    )
    season_counts = team_counts.groupBy(*LEAGUE_SEASON).agg(
        expr("sum(stored) DIV 2 AS stored_games"),
        expr("sum(finished) DIV 2 AS finished_games"),
        expr("count(implied) AS usable_standings"),
        expr("(sum(implied) + 1) DIV 2 AS expected_games"),
        expr("(sum(implied - least(implied, finished)) + 1) DIV 2 AS missing_games"),
    )
    status_sql = """CASE WHEN usable_standings = 0 THEN 'no_standings'
                     WHEN missing_games > 0 THEN 'needs_backfill'
                     ELSE 'complete' END"""
    return season_counts.withColumns(
        {"status": expr(status_sql), "below_minimum": col("finished_games") < min_games}
    )


def _checked_columns(table: Table) -> list[str]:
    excluded_cols = {*table.fixed, *_ALWAYS_POPULATED_COLUMNS, *_UNPOPULATED_COLUMNS}
    return [name for name in table.values if name not in excluded_cols]
