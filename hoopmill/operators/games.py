"""Finished games: outcomes, per-team rows, summaries and score corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from hoopmill.functions.json_text import parse_json
from hoopmill.operators.ordering import with_lag
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize

IS_FINISHED = "game_status = 'final' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL"

# Sort key for a team's games. is_away only breaks ties when a team is listed as its own opponent.
GAME_ORDER = ("game_date", "game_id", "is_away")


def get_finished_games(raw_games: DataFrame, *extra_columns: str) -> DataFrame:
    """Return final games that have both scores, with winner (null on a tie), margin and total.

    ``extra_columns`` are passed through to the output.
    """
    return raw_games.filter(IS_FINISHED).selectExpr(
        "game_id",
        "league_id",
        "game_date",
        "season",
        "home_team_id",
        "away_team_id",
        "home_team_score AS home_score",
        "away_team_score AS away_score",
        """CASE WHEN home_team_score > away_team_score THEN home_team_id
                WHEN home_team_score < away_team_score THEN away_team_id END AS winner_id""",
        "abs(bigint(home_team_score) - away_team_score) AS point_differential",
        "bigint(home_team_score) + away_team_score AS total_score",
        "false AS is_playoff",
        "game_status",
        *extra_columns,
    )


def explode_team_games(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each game into a home and an away row in one scan. Neither team wins a tie."""
    return games.selectExpr(
        "game_id",
        "league_id",
        "season",
        "game_date",
        """inline(array(
               named_struct('team_id', home_team_id, 'opponent_id', away_team_id, 'is_away', false,
                            'points', home_score, 'opp_points', away_score),
               named_struct('team_id', away_team_id, 'opponent_id', home_team_id, 'is_away', true,
                            'points', away_score, 'opp_points', home_score)))""",
        *extra_columns,
    ).selectExpr("*", "points > opp_points AS won")


def parse_source_rows() -> Column:
    """Parse a raw game's ``raw_data`` into a map from ``team_<id>`` to that team's JSON row."""
    return parse_json(col("raw_data"), "map<string,string>")


def explode_team_ids(games: DataFrame) -> DataFrame:
    """Explode raw or finished games into one row per distinct participating ``team_id``."""
    return games.selectExpr(
        "*", "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id"
    )


def find_changed_games(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the league, date, season and teams of raw games that differ between two snapshots.

    If those columns changed too, the game gets one row with the old values and one with the new.
    ``result_changed`` is false if only the source rows differ. The ingestion time is ignored.
    """
    fixture_expr = f"struct({', '.join(tables.RAW_GAMES.fixed)}) AS fixture"
    result_expr = f"struct({fixture_expr}, home_team_score, away_team_score, game_status) AS result"
    old, new = (
        df.selectExpr(
            "game_id", f"struct({result_expr}, xxhash64(raw_data) AS source) AS {alias}"
        )
        for alias, df in (("old", before), ("new", after))
    )
    return (
        old.join(new, "game_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "game_id",
            "inline(array_distinct(array_compact(array(old.result.fixture, new.result.fixture))))",
            "old.result IS DISTINCT FROM new.result AS result_changed",
        )
    )


def summarize_games_by_season(games: DataFrame) -> DataFrame:
    """Return the finished game count, average total score and average margin per league season."""
    return games.groupBy("league_id", "season").agg(
        expr("count(*) AS games"),
        expr("avg(total_score) AS avg_total_score"),
        expr("avg(point_differential) AS avg_margin"),
    )


def summarize_all_games(games: DataFrame) -> DataFrame:
    """Summarize all finished games in one row. Counts and averages are 0 for empty input."""
    season_totals = games.groupBy("league_id", "season").agg(
        expr("count(*) AS games"),
        expr("min(game_date) AS first_game"),
        expr("max(game_date) AS last_game"),
        expr("sum(total_score) AS points"),
        expr("sum(point_differential) AS margins"),
    )
    return season_totals.selectExpr(
        "coalesce(sum(games), 0) AS total_games",
        "count(DISTINCT league_id) AS leagues",
        "count(DISTINCT season) AS seasons",
        "min(first_game) AS first_game",
        "max(last_game) AS last_game",
        "coalesce(sum(points) / sum(games), 0) AS avg_total_score",
        "coalesce(sum(margins) / sum(games), 0) AS avg_margin",
    )


def score_corrections(raw_games: DataFrame, landed_games: DataFrame) -> DataFrame:
    """Return each landed game version whose scores or status differ from the previous version.

    The stored row, if any, is treated as the first version, and older fetches are ignored.
    """
    order = ["fetched_at", "payload_id"]
    state_expr = "struct(home_team_score, away_team_score, game_status)"
    stored = raw_games.selectExpr("game_id", "ingested_at", f"{state_expr} AS stored")
    fetched = landed_games.selectExpr(
        "game_id", *order, "league_id", f"{state_expr} AS new"
    )
    versions = materialize(
        fetched.join(stored, "game_id", "left").filter(
            "(fetched_at >= ingested_at) IS NOT FALSE"
        )
    )
    changes = (
        with_lag(versions, ["game_id"], order, "new", "previous")
        .withColumn("old", coalesce("previous", "stored"))
        .filter("old <> new")
    )
    return changes.selectExpr(
        "game_id",
        "payload_id",
        "league_id",
        "fetched_at",
        "old.home_team_score AS old_home_score",
        "old.away_team_score AS old_away_score",
        "old.game_status AS old_status",
        "new.home_team_score AS new_home_score",
        "new.away_team_score AS new_away_score",
        "new.game_status AS new_status",
        """old_status <=> 'final' AND old_home_score IS NOT NULL AND old_away_score IS NOT NULL
           AS was_finished""",
    )
