"""Compute team form after each game day: season record, rolling scoring and rolling box scores.

A guest team appears in every league, so the data can be arbitrarily skewed on ``team_id``. Form
only needs each day's totals and last ten games, so a skewed team's games are first compacted to
those, using salted groups. The size of its window partition is then bounded by the number of game
days rather than by the input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    json_tuple,
    lead,
    row_number,
    try_divide,
)

from hoopmill.functions.cells import as_whole
from hoopmill.functions.rounding import ratio_half_away
from hoopmill.functions.text import format_record
from hoopmill.operators.games import (
    GAME_ORDER,
    get_finished_games,
    parse_source_rows,
    explode_team_games,
)
from hoopmill.operators.keys import TEAM_SEASON
from hoopmill.operators.skew import aggregate_with_separate_shuffle, split_skewed_groups
from hoopmill.operators.teams import join_team_attributes
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize

ROLLING_GAMES = 10
RECENT_GAMES = 5
DAY_SALT_BUCKETS = 256

# The SQL condition under which a game increments each of its team's season counters.
SEASON_COUNTERS = {
    "home_wins": "won AND NOT is_away",
    "home_losses": "NOT won AND NOT is_away",
    "away_wins": "won AND is_away",
    "away_losses": "NOT won AND is_away",
}

# The source box score fields for each rolling ratio and rolling mean.
BOX_RATIOS = {
    "fg_pct": ("FGM", "FGA"),
    "three_pt_pct": ("FG3M", "FG3A"),
    "ft_pct": ("FTM", "FTA"),
}
BOX_MEANS = {
    "rebounds_per_game": "REB",
    "assists_per_game": "AST",
    "turnovers_per_game": "TOV",
}
_BOX_SCORE_FIELDS = [
    *(field for pair in BOX_RATIOS.values() for field in pair),
    *BOX_MEANS.values(),
]


def compute_daily_form(games: DataFrame, only: str | None = None) -> DataFrame:
    """Return one row of form stats per team and game date, as of that day's last game.

    If given, ``only`` names a team id column, and each game counts only for the team it identifies.
    """
    return select_form_columns(
        _compute_end_of_day_stats(
            _prepare_team_games(games, only), **_scoring_measures()
        )
    )


def playoff_form(games: DataFrame) -> DataFrame:
    """Run :func:`compute_daily_form` on the ``is_playoff`` games and join regular season stats.

    The record and rolling stats reset at the start of the playoffs. ``regular_games``,
    ``regular_win_pct`` and ``regular_point_diff`` cover all the team's non-playoff games that
    season; the last two are null if it has none.
    """
    game_count = count("*")
    total_point_diff = expr("sum(bigint(points) - opp_points)")
    regular_season_stats = aggregate_with_separate_shuffle(
        explode_team_games(games.filter("NOT is_playoff")),
        TEAM_SEASON,
        game_count.alias("regular_games"),
        ratio_half_away(count_if("won"), game_count, 3).alias("regular_win_pct"),
        ratio_half_away(total_point_diff, game_count, 1).alias("regular_point_diff"),
    )
    playoff_form = compute_daily_form(games.filter("is_playoff"))
    return playoff_form.join(regular_season_stats, TEAM_SEASON, "left").fillna(
        0, "regular_games"
    )


def compute_rolling_box_stats(raw_games: DataFrame) -> DataFrame:
    """Compute rolling shooting, rebound, assist and turnover stats.

    Uses the same window as :func:`compute_daily_form`, with box scores parsed from ``raw_data``. A
    game with a missing field still counts toward the ten-game window but is excluded from that
    stat. Ratios include only the games that have both of their fields.
    """
    box_stats = {
        name: try_divide(*fraction) for name, fraction in _box_fractions().items()
    }
    daily_stats = _compute_end_of_day_stats(
        _team_games_with_box_scores(raw_games), **box_stats
    )
    return daily_stats.selectExpr("team_id", "stat_date", "season", *box_stats)


def compute_form_with_box_stats(
    raw_games: DataFrame, only: str | None = None
) -> DataFrame:
    """Compute daily form and rolling box score stats in one pass, in the ``team_form`` schema.

    Combines :func:`compute_daily_form` and :func:`compute_rolling_box_stats`. Box score stats are
    rounded half away from zero, and values that overflow their column type become null.
    """
    column_types = tables.TEAM_FORM.columns
    box_stats = {
        name: ratio_half_away(*fraction, 3 if name in BOX_RATIOS else 1).try_cast(
            column_types[name]
        )
        for name, fraction in _box_fractions().items()
    }
    daily_stats = _compute_end_of_day_stats(
        _team_games_with_box_scores(raw_games, only), **_scoring_measures(), **box_stats
    )
    return select_form_columns(daily_stats, *box_stats)


def with_season_counters(team_games: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column for each of the :data:`SEASON_COUNTERS`."""
    return team_games.selectExpr(
        "*",
        *[
            f"bigint({condition}) AS {name}"
            for name, condition in SEASON_COUNTERS.items()
        ],
    )


def compact_groups(
    team_games: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Keep the latest ten games per group, numbered by ``age`` starting at 1 for the latest.

    The latest row holds the counter totals for the whole group and the others are zeroed. This
    preserves the sums, so the output can be compacted again in larger groups or with new games.
    """
    recency_window = Window.partitionBy(*group_cols).orderBy(*map(desc, GAME_ORDER))
    group_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {name: F.sum(name).over(group_window) for name in SEASON_COUNTERS}
    return (
        team_games.withColumns({"age": row_number().over(recency_window), **totals})
        .filter(f"age <= {ROLLING_GAMES}")
        .withColumns(
            {name: expr(f"if(age = 1, {name}, 0)") for name in SEASON_COUNTERS}
        )
    )


def compact_team_days(team_games: DataFrame) -> DataFrame:
    """Apply :func:`compact_groups` per team and day in two stages, salting the first to limit skew."""
    team_day_key = [*TEAM_SEASON, "game_date"]
    salt = expr(f"pmod(hash(game_id), {DAY_SALT_BUCKETS})")
    return compact_groups(
        compact_groups(with_season_counters(team_games), [*team_day_key, salt]),
        team_day_key,
    ).drop("age")


def select_form_columns(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the published form columns from the season counters and rolling sums."""
    with_record = totals.selectExpr(
        "*",
        "home_wins + away_wins AS wins",
        "home_losses + away_losses AS losses",
        "wins + losses AS played",
    )
    points = col("rolling_points")
    opp_points = col("rolling_opp_points")
    rolling_games = expr(f"least(played, {ROLLING_GAMES})")
    recent_losses = expr(f"least(played, {RECENT_GAMES}) - recent_wins")
    return with_record.select(
        "team_id",
        "stat_date",
        "season",
        "league_id",
        col("played").alias("games_played"),
        "wins",
        "losses",
        ratio_half_away(col("wins"), col("played"), 3).alias("win_pct"),
        ratio_half_away(points, rolling_games, 1).alias("avg_points"),
        ratio_half_away(opp_points, rolling_games, 1).alias("avg_opp_points"),
        ratio_half_away(points - opp_points, rolling_games, 1).alias("point_diff"),
        format_record("home_wins", "home_losses").alias("home_record"),
        format_record("away_wins", "away_losses").alias("away_record"),
        format_record("recent_wins", recent_losses).alias("last_5_record"),
        *extra_cols,
    )


def summarize_form_by_season(form: DataFrame) -> DataFrame:
    """Aggregate the form table by league season.

    Both means are taken over all daily rows, so ``avg_games_per_team`` averages a cumulative count
    and ``league_avg_points`` averages rolling means.
    """
    team_totals = form.groupBy("league_id", "season", "team_id").agg(
        expr("count(*) AS records"),
        expr("sum(games_played) AS games"),
        expr("sum(rint(avg_points * 10)) AS tenths"),
    )
    return team_totals.groupBy("league_id", "season").agg(
        expr("count(*) AS teams"),
        expr("sum(records) AS total_records"),
        expr("sum(games) / sum(records) AS avg_games_per_team"),
        expr("sum(tenths) / (10 * sum(records)) AS league_avg_points"),
    )


def get_latest_form(
    form: DataFrame, teams: DataFrame, limit: int = 10, team_id: int | None = None
) -> DataFrame:
    """Return the latest ``limit`` rows for each team in ``teams``, optionally filtered by ``team_id``.

    ``newest_overall`` flags the latest ``limit`` rows across all returned teams.
    """
    if team_id is not None:
        form = form.filter(col("team_id") == team_id)
    recency_window = Window.partitionBy("team_id").orderBy(desc("stat_date"))
    latest_per_team = form.withColumn(
        "recency", row_number().over(recency_window)
    ).filter(col("recency") <= limit)
    latest_per_team = materialize(
        join_team_attributes(
            latest_per_team, teams, "team_id", "inner", team_name="team_name"
        )
    )
    latest_overall = (
        latest_per_team.orderBy(desc("stat_date"), "team_id")
        .limit(limit)
        .selectExpr("team_id", "stat_date", "true AS is_newest")
    )
    return latest_per_team.join(
        latest_overall, ["team_id", "stat_date"], "left"
    ).selectExpr(
        "team_id",
        "stat_date",
        "team_name",
        "recency",
        "is_newest IS NOT NULL AS newest_overall",
        "games_played",
        "wins",
        "losses",
        "win_pct",
        "avg_points",
        "avg_opp_points",
        "point_diff",
        "last_5_record",
    )


def _prepare_team_games(
    games: DataFrame, only: str | None, *extra_cols: str
) -> DataFrame:
    """Explode games into per-team rows with season counters, compacting the rows of skewed teams."""
    if only is None:
        team_games = explode_team_games(games, *extra_cols)
    else:
        team_games = (
            explode_team_games(games, only, *extra_cols)
            .filter(col("team_id") == col(only))
            .drop(only)
        )
    non_skewed, skewed = split_skewed_groups(team_games, ["team_id"])
    with_counters = with_season_counters(non_skewed)
    return (
        with_counters
        if skewed is None
        else with_counters.unionByName(compact_team_days(skewed))
    )


def _team_games_with_box_scores(
    raw_games: DataFrame, only: str | None = None
) -> DataFrame:
    games = get_finished_games(raw_games, "raw_data", *filter(None, [only]))
    return (
        _prepare_team_games(
            games.withColumn("boxes", parse_source_rows()), only, "boxes"
        )
        .selectExpr("* EXCEPT (boxes)", "boxes[concat('team_', team_id)] AS box")
        .select("*", json_tuple("box", *_BOX_SCORE_FIELDS).alias(*_BOX_SCORE_FIELDS))
        .withColumns(
            {field: as_whole(col(field), "int") for field in _BOX_SCORE_FIELDS}
        )
    )


def _scoring_measures() -> dict[str, Column]:
    window = _rolling_window(ROLLING_GAMES)
    return {
        "rolling_points": F.sum("points").over(window),
        "rolling_opp_points": F.sum("opp_points").over(window),
        "recent_wins": count_if("won").over(_rolling_window(RECENT_GAMES)),
    }


def _box_fractions() -> dict[str, tuple[Column, Column]]:
    """Return the integer numerator and denominator of each rolling box score stat."""
    window = _rolling_window(ROLLING_GAMES)

    def sum_if_paired(field: str, paired_field: str) -> Column:
        return expr(f"sum(if({paired_field} IS NULL, NULL, {field}))").over(window)

    ratios = {
        name: (sum_if_paired(made, attempted), sum_if_paired(attempted, made))
        for name, (made, attempted) in BOX_RATIOS.items()
    }
    means = {
        name: (F.sum(field).over(window), count(field).over(window))
        for name, field in BOX_MEANS.items()
    }
    return ratios | means


def _season_window() -> WindowSpec:
    return Window.partitionBy(*TEAM_SEASON).orderBy(*GAME_ORDER)


def _rolling_window(num_games: int) -> WindowSpec:
    return _season_window().rowsBetween(1 - num_games, Window.currentRow)


def _compute_end_of_day_stats(team_games: DataFrame, **measures: Column) -> DataFrame:
    """Compute cumulative season counters and windowed ``measures`` at each team's last game of a day.

    If mislabeled games put a date in several seasons, the season with the most games to date is
    kept.
    """
    cumulative_window = _season_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dedup_window = Window.partitionBy("team_id", "game_date").orderBy(
        expr(" + ".join(SEASON_COUNTERS)).desc(), desc("season")
    )
    return (
        team_games.repartition("team_id")
        .withColumns(
            {
                **measures,
                **{
                    name: F.sum(name).over(cumulative_window)
                    for name in SEASON_COUNTERS
                },
                "next_date": lead("game_date").over(_season_window()),
            }
        )
        .filter("next_date IS DISTINCT FROM game_date")
        .withColumn("choice", row_number().over(dedup_window))
        .filter("choice = 1")
        .withColumnRenamed("game_date", "stat_date")
    )
