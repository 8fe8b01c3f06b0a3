"""Plan API requests to backfill game results, minimizing request count and date range size."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, datediff, expr, lag

from hoopmill.operators.completeness import season_coverage
from hoopmill.operators.games import IS_FINISHED
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.schedule import to_date

MAX_GAP_DAYS = 7


def build_refetch_requests(
    raw_games: DataFrame,
    standings: DataFrame,
    calendar: DataFrame,
    as_of: date | str,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Build one row per request with its league, season, date range and ``reason``.

    A stored game is overdue if it is dated before ``as_of`` and not finished. Overdue dates are
    batched into one request (``overdue_results``) while they are at most ``max_gap_days`` apart. If
    the standings imply more missing games than are overdue, some were never stored and their dates
    are unknown. That season gets a single request instead (``missing_games``), covering its
    calendar range and any overdue dates, or with null dates if it is not in the calendar.
    ``games`` is the number of results that a request is expected to backfill.

    Games are pre-aggregated by day, so each window partition has at most one row per date.
    """
    if max_gap_days < 0:
        raise ValueError("max_gap_days must not be negative")
    overdue_spans = _find_overdue_spans(raw_games, to_date(as_of), max_gap_days)
    incomplete_seasons = season_coverage(raw_games, standings).filter(
        "missing_games > 0"
    )

    season_window = Window.partitionBy(*LEAGUE_SEASON)
    gaps = overdue_spans.join(
        incomplete_seasons.select(*LEAGUE_SEASON, "missing_games"),
        LEAGUE_SEASON,
        "full",
    )
    classified_gaps = gaps.fillna(0, ["games", "missing_games"]).withColumns(
        {
            "is_whole": col("missing_games") > F.sum("games").over(season_window),
            "last_overdue": F.max("last_day").over(season_window),
        }
    )
    # The calendar is small enough to broadcast: one row per year, shared by all leagues.
    gaps_with_calendar = classified_gaps.join(broadcast(calendar), "season", "left")
    return gaps_with_calendar.filter(
        "NOT is_whole OR coalesce(span, 0) = 0"
    ).selectExpr(
        *LEAGUE_SEASON,
        """CASE WHEN NOT is_whole THEN first_day
                WHEN start_date IS NOT NULL THEN least(start_date, first_day) END AS start_date""",
        """CASE WHEN NOT is_whole THEN last_day
                WHEN end_date IS NOT NULL THEN greatest(end_date, last_overdue) END AS end_date""",
        "if(is_whole, 'missing_games', 'overdue_results') AS reason",
        "if(is_whole, missing_games, games) AS games",
    )


def _find_overdue_spans(
    raw_games: DataFrame, as_of: date, max_gap_days: int
) -> DataFrame:
    """Group each league season's overdue games into date ranges, numbered by ``span`` from 0."""
    overdue_games = raw_games.filter(f"({IS_FINISHED}) IS NOT TRUE").filter(
        col("game_date") < as_of
    )
    date_window = Window.partitionBy(*LEAGUE_SEASON).orderBy("game_date")
    return (
        overdue_games.groupBy(*LEAGUE_SEASON, "game_date")
        .count()
        .withColumn("gap", datediff("game_date", lag("game_date").over(date_window)))
        .withColumn("span", count_if(col("gap") > max_gap_days).over(date_window))
        .groupBy(*LEAGUE_SEASON, "span")
        .agg(
            expr("min(game_date) AS first_day"),
            expr("max(game_date) AS last_day"),
            expr("sum(count) AS games"),
        )
    )
