"""Read-only data quality and reconciliation checks across the stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, last

from hoopmill.operators.games import explode_team_ids, explode_team_games
from hoopmill.operators.keys import TEAM_SEASON
from hoopmill.operators.teams import join_team_attributes


def find_unknown_teams(raw_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return unknown or inactive team ids in the raw games, with their game and league counts."""
    per_league = (
        explode_team_ids(raw_games)
        .groupBy("team_id", "league_id")
        .agg(
            expr("count(*) AS games"),
            expr("min(game_date) AS first_game"),
            expr("max(game_date) AS last_game"),
        )
    )
    per_team = per_league.groupBy("team_id").agg(
        expr("sum(games) AS games"),
        expr("count(*) AS leagues"),
        expr("min(first_game) AS first_game"),
        expr("max(last_game) AS last_game"),
    )
    return (
        join_team_attributes(
            per_team, teams, "team_id", listed_id="team_id", active="is_active"
        )
        .filter("active IS NOT TRUE")
        .selectExpr(
            "team_id",
            "listed_id IS NOT NULL AS listed",
            "games",
            "leagues",
            "first_game",
            "last_game",
        )
    )


def find_same_day_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the dates on which a team has multiple finished games, across leagues and seasons."""
    multi_game_days = (
        explode_team_ids(games)
        .groupBy("team_id", "game_date")
        .agg(
            expr("count(*) AS games"),
            expr("bigint(size(collect_set(season))) AS seasons"),
            expr("min(game_id) AS first_game_id"),
            expr("max(game_id) AS last_game_id"),
        )
        .filter("games > 1")
    )
    return join_team_attributes(
        multi_game_days, teams, "team_id", active="is_active"
    ).selectExpr(*multi_game_days.columns, "active IS TRUE AS is_valid_team")


def summarize_game_quality(raw_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Summarize raw games per league: counts, date range, quality issues and percentage valid."""
    per_team = (
        explode_team_ids(raw_games)
        .groupBy("league_id", "team_id", "game_date")
        .count()
        .groupBy("league_id", "team_id")
        .agg(expr("count_if(count > 1) AS crowded_days"))
    )
    team_metrics = (
        join_team_attributes(per_team, teams, "team_id", active="is_active")
        .groupBy("league_id")
        .agg(
            expr("count(*) AS total_teams"),
            expr("count_if(active IS NOT TRUE) AS invalid_team_ids"),
            expr("sum(crowded_days) AS duplicate_team_days"),
        )
    )
    games = join_team_attributes(
        raw_games, teams, "home_team_id", home_active="is_active"
    )
    games = join_team_attributes(games, teams, "away_team_id", away_active="is_active")
    game_metrics = games.groupBy("league_id").agg(
        expr("count(*) AS total_games"),
        expr("min(game_date) AS first_game"),
        expr("max(game_date) AS last_game"),
        expr(
            "count_if(home_team_score IS NULL OR away_team_score IS NULL) AS missing_scores"
        ),
        expr("count_if(home_active AND away_active) AS kept_games"),
    )
    return game_metrics.join(team_metrics, "league_id").selectExpr(
        "league_id",
        "total_games",
        "total_teams",
        "first_game",
        "last_game",
        "missing_scores",
        "invalid_team_ids",
        "duplicate_team_days",
        "kept_games",
        "100 * kept_games / total_games AS completeness_pct",
    )


def top_seed_conflicts(standings: DataFrame) -> DataFrame:
    """Return the conferences that do not have exactly one team ranked first in a season."""
    return (
        standings.fillna({"conference": "(none)"})
        .groupBy("league_id", "season", "conference")
        .agg(
            expr("count(*) AS team_count"),
            expr("count_if(conference_rank = 1) AS top_seeds"),
            expr("collect_list(team_id) FILTER (WHERE conference_rank = 1) AS ids"),
        )
        .filter("top_seeds <> 1")
        .selectExpr(
            "league_id",
            "season",
            "conference",
            "team_count",
            "top_seeds",
            "nullif(array_join(CAST(sort_array(ids) AS array<string>), ','), '') AS top_seed_ids",
        )
    )


def winners_without_standings(winners: DataFrame, standings: DataFrame) -> DataFrame:
    """Return the award winners whose team is null or has no standings row for that season."""
    return winners.join(standings, TEAM_SEASON, "left_anti").select(*winners.columns)


def standings_vs_games(standings: DataFrame, games: DataFrame) -> DataFrame:
    """Reconcile each team-season's official record with the one computed from finished games."""
    official_records = standings.selectExpr(
        "team_id",
        "season",
        "wins AS official_wins",
        "losses AS official_losses",
        "true AS ranked",
    )
    computed_records = (
        explode_team_games(games)
        .groupBy(*TEAM_SEASON)
        .agg(expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses"))
    )
    return official_records.join(computed_records, TEAM_SEASON, "full").selectExpr(
        "team_id",
        "season",
        "official_wins",
        "official_losses",
        "coalesce(wins, 0) AS counted_wins",
        "coalesce(losses, 0) AS counted_losses",
        """CASE WHEN ranked IS NULL THEN 'no_standing'
                WHEN wins IS NULL THEN 'no_games'
                WHEN official_wins = wins AND official_losses = losses THEN 'match'
                ELSE 'mismatch' END AS verdict""",
    )


def compare_snapshots_to_form(snapshots: DataFrame, form: DataFrame) -> DataFrame:
    """Reconcile each team-day's latest snapshot with the record from the games before that day.

    After deduplication both sides have at most one row per team and day, so the as-of join is a
    single window pass per team. A snapshot sorts before the form row with the same date.
    """
    latest_snapshots = snapshots.groupBy("team_id", "stat_date").agg(
        expr("count(*) AS copies"),
        expr("max(struct(ingested_at, wins, losses)) AS snapshot"),
    )
    computed_records = form.selectExpr(
        "team_id", "stat_date", "struct(stat_date, wins, losses) AS form"
    )
    as_of_window = Window.partitionBy("team_id").orderBy(
        "stat_date", asc_nulls_last("copies")
    )
    return (
        latest_snapshots.unionByName(computed_records, allowMissingColumns=True)
        .withColumn("form", last("form", ignorenulls=True).over(as_of_window))
        .filter("copies IS NOT NULL")
        .selectExpr(
            "team_id",
            "stat_date",
            "copies",
            "snapshot.wins",
            "snapshot.losses",
            "form.stat_date AS form_date",
            "form.wins AS counted_wins",
            "form.losses AS counted_losses",
            "(snapshot.wins = form.wins AND snapshot.losses = form.losses) IS TRUE AS agrees",
        )
    )
