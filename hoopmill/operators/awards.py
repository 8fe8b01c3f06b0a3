"""Compute player efficiency and league averages, and compare MVPs against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, max_by, struct

from hoopmill.functions.cells import as_whole
from hoopmill.functions.json_text import with_member
from hoopmill.functions.rounding import exact_mean, share
from hoopmill.operators import landing, records
from hoopmill.operators.keys import LEAGUE_SEASON, PLAYER_SEASON, TEAM_SEASON
from hoopmill.operators.merge import collapse
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.operators.source_fields import with_attempts
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize

MIN_MINUTES = 20.0
# The fraction of free throws that end a possession in the standard true shooting formula.
FREE_THROW_WEIGHT = 0.44

# Maps each metric to its source column in the player season stats.
METRICS = {
    "pts": "points_per_game",
    "reb": "rebounds_per_game",
    "ast": "assists_per_game",
    "ts_pct": "ts_pct",
}


def true_shooting_pct(points_col: str, fga_col: str, fta_col: str) -> Column:
    """Return true shooting as a ratio rounded to three decimals, or null if there are no attempts."""
    pts, fga, fta = (
        col(name).cast("double") for name in (points_col, fga_col, fta_col)
    )
    return share(pts, 2 * (fga + FREE_THROW_WEIGHT * fta))


def add_shooting_stats(player_seasons: DataFrame) -> DataFrame:
    """Add per-game attempts (``fga``, ``fta``) and ``ts_pct`` to stored player seasons."""
    player_stats = with_attempts(player_seasons)
    return player_stats.withColumn(
        "ts_pct", true_shooting_pct("points_per_game", "fga", "fta")
    )


def compute_league_averages(
    player_stats: DataFrame, min_minutes: float = MIN_MINUTES
) -> DataFrame:
    """Compute unweighted means per league season for players with at least ``min_minutes`` per game."""
    return (
        _filter_rotation_players(player_stats, min_minutes)
        .groupBy(*LEAGUE_SEASON)
        .agg(
            expr("count(*) AS qualified_players"),
            exact_mean("points_per_game", 1).alias("avg_pts"),
            exact_mean("rebounds_per_game", 1).alias("avg_reb"),
            exact_mean("assists_per_game", 1).alias("avg_ast"),
            exact_mean("fga", 1).alias("avg_fga"),
            exact_mean("fta", 1).alias("avg_fta"),
            exact_mean("fg_pct", 3).alias("avg_fg_pct"),
        )
    )


def refresh_league_averages(
    responses: DataFrame,
    player_seasons: DataFrame,
    winners: DataFrame,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Recompute league averages for the seasons that have a winner.

    Uses the landed responses if any player in them qualifies, and falls back to the stored player
    seasons otherwise.
    """
    landed_stats = records.player_seasons(responses).drop("raw_data")
    latest_stats = collapse(landed_stats, [*LEAGUE_SEASON, "player_id"])
    landed_avgs = compute_league_averages(latest_stats, min_minutes).withColumn(
        "source", lit("landed")
    )
    stored_avgs = compute_league_averages(
        add_shooting_stats(player_seasons), min_minutes
    ).withColumn("source", lit("stored"))
    combined = landed_avgs.unionByName(stored_avgs).withColumn(
        "is_landed", col("source") == "landed"
    )
    return (
        collapse(combined, LEAGUE_SEASON, order=["is_landed"])
        .join(winners, LEAGUE_SEASON, "left_semi")
        .withColumn("min_minutes", lit(min_minutes))
        .drop("is_landed")
    )


def get_landed_winner_stats(responses: DataFrame, winners: DataFrame) -> DataFrame:
    """Return each winner's latest landed season stats and team wins, with a lookup status.

    ``status`` is ``ok``, ``player_not_found``, ``api_failed`` (the season's responses contain no
    rows) or ``not_requested``.
    """
    player_key = [*LEAGUE_SEASON, "player_id"]
    team_key = [*LEAGUE_SEASON, "team_id"]
    winner_responses = materialize(_filter_responses_to_winners(responses, winners))
    request_status = winner_responses.groupBy(*LEAGUE_SEASON).agg(
        expr("bool_or(status = 'ok') AS answered")
    )
    latest_stats = collapse(records.player_seasons(winner_responses), player_key)
    team_wins = (
        records.parse_team_seasons(responses)
        .filter("wins IS NOT NULL")
        .groupBy(*team_key)
        .agg(max_by("wins", struct(*landing.LANDING_ORDER)).alias("team_wins"))
    )
    status_sql = """CASE WHEN answered IS NULL THEN 'not_requested'
                     WHEN NOT answered THEN 'api_failed'
                     WHEN payload_id IS NULL THEN 'player_not_found'
                     ELSE 'ok' END"""
    return (
        winners.select(*player_key)
        .join(request_status, LEAGUE_SEASON, "left")
        .join(latest_stats, player_key, "left")
        .join(team_wins, team_key, "left")
        .withColumns(
            {
                "status": expr(status_sql),
                "raw_data": with_member(col("raw_data"), "team_wins", col("team_wins")),
            }
        )
    )


def mvp_profiles(
    winners: DataFrame,
    player_seasons: DataFrame,
    standings: DataFrame,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Build each winner's profile with true shooting, team record and league averages.

    Winners without season stats are dropped. Player name and team come from ``winners``. League
    true shooting is computed from the rounded league averages.
    """
    team_records = standings.selectExpr(
        "team_id",
        "season",
        "wins AS team_wins",
        "conference_rank AS team_seed",
        "win_pct AS team_win_pct",
    )
    league_avgs = compute_league_averages(
        add_shooting_stats(player_seasons), min_minutes
    ).select(
        *LEAGUE_SEASON,
        expr("avg_pts AS league_avg_pts"),
        expr("avg_reb AS league_avg_reb"),
        expr("avg_ast AS league_avg_ast"),
        true_shooting_pct("avg_pts", "avg_fga", "avg_fta").alias("league_avg_ts_pct"),
    )
    return (
        _get_winner_stats(winners, player_seasons)
        .join(team_records, TEAM_SEASON, "left")
        .join(league_avgs, LEAGUE_SEASON, "left")
        .selectExpr(*tables.MVP_PROFILES.columns)
    )


def compute_league_percentiles(
    winners: DataFrame, player_seasons: DataFrame, min_minutes: float = MIN_MINUTES
) -> DataFrame:
    """Compute each winner's percentile per metric among the league season's other rotation players."""
    metric_fields = ", ".join(
        f"double({column}) AS {metric}" for metric, column in METRICS.items()
    )
    metrics_struct = f"struct({metric_fields})"
    winner_stats = _get_winner_stats(winners, player_seasons)
    mvps = materialize(
        winner_stats.selectExpr(*LEAGUE_SEASON, "player_id", f"{metrics_struct} AS mvp")
    )
    peers = _filter_rotation_players(
        add_shooting_stats(player_seasons), min_minutes
    ).selectExpr(*LEAGUE_SEASON, "player_id AS peer_id", f"{metrics_struct} AS peer")
    peer_counts = aggregate_with_separate_shuffle(
        peers.join(mvps, LEAGUE_SEASON).filter("peer_id <> player_id"),
        LEAGUE_SEASON,
        *[expr(f"count(peer.{name}) AS {name}_peers") for name in METRICS],
        *[
            expr(f"count_if(peer.{name} < mvp.{name}) AS {name}_below")
            for name in METRICS
        ],
    )
    stack_args = ", ".join(
        f"'{name}', mvp.{name}, {name}_peers, {name}_below" for name in METRICS
    )
    return (
        mvps.join(peer_counts, LEAGUE_SEASON, "left")
        .selectExpr(
            "*",
            f"stack({len(METRICS)}, {stack_args}) AS (metric, mvp_value, total, below)",
        )
        .selectExpr(
            *LEAGUE_SEASON,
            "metric",
            "player_id",
            "mvp_value",
            "coalesce(total, 0) AS peers",
            "if(mvp_value IS NULL, NULL, coalesce(below, 0)) AS peers_below",
            "try_divide(100 * peers_below, peers) AS percentile",
        )
    )


def _filter_responses_to_winners(responses: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the player responses for seasons with a winner, with ``rows`` filtered to that winner."""

    def is_winner(row: Column) -> Column:
        return as_whole(get(row, "id_place")) == col("winner_id")

    return (
        responses.filter(col("endpoint") == landing.PLAYER_SEASONS)
        .join(
            winners.selectExpr(*LEAGUE_SEASON, "player_id AS winner_id"), LEAGUE_SEASON
        )
        .withColumn(
            "id_place", landing.header_index(records.PLAYER_SEASON_HEADERS["player_id"])
        )
        .withColumn("rows", F.filter("rows", is_winner))
    )


def _filter_rotation_players(player_stats: DataFrame, min_minutes: float) -> DataFrame:
    return player_stats.filter(
        col("minutes_per_game") >= lit(min_minutes).cast("decimal(9,3)")
    )


def _get_winner_stats(winners: DataFrame, player_seasons: DataFrame) -> DataFrame:
    player_stats = player_seasons.drop("league_id", "player_name", "team_id")
    return add_shooting_stats(winners.join(player_stats, PLAYER_SEASON))
