"""Filter games by date. The reference date is always passed in, never read from the clock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_format,
    date_sub,
    datediff,
    lit,
)

from hoopmill.operators.teams import join_team_attributes

DAYS_BACK = 7
DAYS_AHEAD = 30
CLOSING_DAYS = 30


def to_date(value: date | str) -> date:
    """Parse an ISO date string, or return a date unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def with_open_window(fetches: DataFrame) -> DataFrame:
    """Add null ``window_start`` and ``window_end`` columns, meaning an unbounded date window."""
    return fetches.selectExpr(
        "*", "date(NULL) AS window_start", "date(NULL) AS window_end"
    )


def with_recent_window(fetches: DataFrame, days_back: int = DAYS_BACK) -> DataFrame:
    """Add a lookback window of ``days_back`` days that ends on the ``fetched_at`` date."""
    fetch_date = col("fetched_at").cast("date")
    return fetches.withColumns(
        {"window_start": date_sub(fetch_date, days_back), "window_end": fetch_date}
    )


def with_season_window(
    fetches: DataFrame,
    calendar: DataFrame,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    days: int | None = None,
) -> DataFrame:
    """Add a date window for the given dates, the season's last ``days``, or the full season.

    Explicit dates take precedence over ``days``. A season missing from the calendar is assumed to
    end on the ``fetched_at`` date.
    """
    if (start_date is None) != (end_date is None):
        raise ValueError("give both start_date and end_date, or neither")
    if start_date is not None:
        return fetches.withColumns(
            {
                "window_start": lit(to_date(start_date)),
                "window_end": lit(to_date(end_date)),
            }
        )
    end = coalesce("end_date", col("fetched_at").cast("date"))
    if days is None:
        start = coalesce("start_date", date_sub(end, CLOSING_DAYS))
    else:
        start = date_sub(end, days)
    # The calendar is small enough to broadcast: one row per year, shared by all leagues.
    return (
        fetches.join(broadcast(calendar), "season", "left")
        .withColumns({"window_start": start, "window_end": end})
        .drop("start_date", "end_date")
    )


def games_in_range(
    raw_games: DataFrame, season: str, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Return a season's games in an inclusive date range, with an ``MM/dd/yyyy`` date label."""
    in_range = col("game_date").between(to_date(start_date), to_date(end_date))
    return (
        raw_games.filter((col("season") == season) & in_range)
        .drop("raw_data", "ingested_at")
        .withColumn("date_label", date_format("game_date", "MM/dd/yyyy"))
    )


def games_near_date(
    raw_games: DataFrame,
    teams: DataFrame,
    as_of: date | str,
    days_back: int = DAYS_BACK,
    days_ahead: int = DAYS_AHEAD,
) -> DataFrame:
    """Return recent and upcoming games with team names. A game on ``as_of`` is flagged as both."""
    as_of_date = to_date(as_of)
    games = raw_games.filter(
        col("game_date").between(
            as_of_date - timedelta(days_back), as_of_date + timedelta(days_ahead)
        )
    ).withColumn("days_from_as_of", datediff("game_date", lit(as_of_date)))
    games = join_team_attributes(games, teams, "home_team_id", home_team="team_name")
    games = join_team_attributes(games, teams, "away_team_id", away_team="team_name")
    return games.selectExpr(
        "game_id",
        "league_id",
        "game_date",
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
        "game_status",
        "days_from_as_of",
        "days_from_as_of <= 0 AS is_recent",
        "days_from_as_of >= 0 AS is_upcoming",
    )
