"""Derive playoff series and the outcome for each conference's top seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hoopmill.functions.text import format_record
from hoopmill.operators.ordering import accumulate, with_run_number
from hoopmill.sources.scratch import materialize

# Teams per conference in the bracket. The top seed plays the lowest seed in the first round.
BRACKET_SIZE = 8

# Identifies one team's playoff run in one season.
TEAM_SEASON_KEY = ["season", "team_id"]
_GAME_ORDER = ["game_date", "game_id"]


def playoff_rounds(games: DataFrame) -> DataFrame:
    """Aggregate playoff games to one row per team and series.

    Each change of opponent, including to or from null, starts a new round. Any result other than
    ``W`` counts as a loss, and a series is won if it has more wins than losses.
    """
    return (
        _with_round_number(games)
        .groupBy(*TEAM_SEASON_KEY, "round_no", "opponent_team_id")
        .agg(
            expr("count_if(win_loss = 'W') AS wins"),
            expr("count_if(win_loss IS DISTINCT FROM 'W') AS losses"),
            expr("min(game_date) AS first_game"),
            expr("max(game_date) AS last_game"),
        )
        .selectExpr("*", "wins > losses AS won")
    )


def series_comebacks(games: DataFrame, min_deficit: int = 2) -> DataFrame:
    """Return the series that were won after trailing by at least ``min_deficit`` games.

    Series are defined as in :func:`playoff_rounds`.
    """
    deltas = _with_round_number(games).selectExpr(
        "*", "if(win_loss = 'W', -1L, 1L) AS behind"
    )
    return (
        accumulate(
            deltas, [*TEAM_SEASON_KEY, "round_no"], _GAME_ORDER, {"behind": F.sum}
        )
        .groupBy(*TEAM_SEASON_KEY, "round_no", "opponent_team_id")
        .agg(
            expr("count_if(win_loss = 'W') AS wins"),
            expr("count_if(win_loss IS DISTINCT FROM 'W') AS losses"),
            expr("greatest(max(behind), 0) AS largest_deficit"),
        )
        .filter(expr("wins > losses") & (col("largest_deficit") >= min_deficit))
    )


def get_top_seeds(standings: DataFrame) -> DataFrame:
    """Filter the standings to teams ranked first in their conference."""
    return standings.filter("conference_rank = 1")


def get_top_seed_games(standings: DataFrame, games: DataFrame) -> DataFrame:
    """Filter playoff games to those of the top seeds."""
    return games.join(get_top_seeds(standings), TEAM_SEASON_KEY, "left_semi")


def build_top_seed_runs(standings: DataFrame, games: DataFrame) -> DataFrame:
    """Return every top seed with its ``games_logged`` and its ``deciding`` series, if any.

    The deciding series determines whether the seed reached the conference finals: the first round
    if the seed lost it, otherwise the second round.
    """
    playoff_runs = (
        playoff_rounds(get_top_seed_games(standings, games))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("sum(wins + losses) AS games_logged"),
            expr(
                """min(struct(round_no, opponent_team_id, wins, losses, won))
                   FILTER (WHERE round_no = 1 AND NOT won OR round_no = 2) AS deciding"""
            ),
        )
    )
    seeds = get_top_seeds(standings).selectExpr(
        *TEAM_SEASON_KEY, "league_id", "conference"
    )
    return seeds.join(playoff_runs, TEAM_SEASON_KEY, "left")


def compute_top_seed_outcomes(standings: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the playoff outcome of each top seed that has a deciding series."""
    return compute_playoff_run_outcomes(
        build_top_seed_runs(standings, games), standings
    )


def compute_playoff_run_outcomes(
    playoff_runs: DataFrame, standings: DataFrame, bracket_size: int = BRACKET_SIZE
) -> DataFrame:
    """Compute the round, opponent, result and upset margin of each run with a deciding series.

    The first-round opponent is always ranked ``bracket_size``, because the standings do not reflect
    the play-in games that determine the lowest seeds.
    """
    resolved = playoff_runs.filter("deciding IS NOT NULL")
    return (
        _with_opponent_rank(
            resolved.selectExpr(*TEAM_SEASON_KEY, "league_id", "deciding.*"), standings
        )
        .withColumn("series_result", format_record("wins", "losses"))
        .selectExpr(
            "season",
            "team_id AS higher_seed_team_id",
            "league_id",
            "if(won, 'Conference Finals', concat('Round ', round_no)) AS round",
            "1 AS higher_seed_rank",
            "opponent_team_id AS lower_seed_team_id",
            f"if(round_no = 1, {bracket_size:d}, opponent_rank) AS lower_seed_rank",
            "series_result",
            "if(NOT won AND lower_seed_rank <> 0, lower_seed_rank - 1, 0) AS upset_margin",
        )
    )


def find_unresolved_playoff_runs(playoff_runs: DataFrame) -> DataFrame:
    """Return the top seeds that have no deciding series, with a reason code."""
    return playoff_runs.filter("deciding IS NULL").selectExpr(
        *TEAM_SEASON_KEY,
        "league_id",
        "conference",
        "if(games_logged IS NULL, 'no_games', 'no_round_2') AS reason",
        "coalesce(games_logged, 0) AS games_logged",
    )


def find_irregular_pairings(
    standings: DataFrame, games: DataFrame, bracket_size: int = BRACKET_SIZE
) -> DataFrame:
    """Return first-round pairings whose standings ranks do not match standard bracket seeding."""
    first_game_expr = "min_by(struct(league_id, opponent_team_id), struct(game_date, game_id)) AS first"
    first_games = (
        games.groupBy(*TEAM_SEASON_KEY)
        .agg(expr(first_game_expr))
        .selectExpr(*TEAM_SEASON_KEY, "first.*")
    )
    ranks = standings.selectExpr(*TEAM_SEASON_KEY, "conference_rank AS team_rank")
    return (
        _with_opponent_rank(first_games.join(ranks, TEAM_SEASON_KEY), standings)
        .selectExpr(
            *TEAM_SEASON_KEY,
            "league_id",
            "opponent_team_id",
            "team_rank",
            "opponent_rank",
            f"{bracket_size + 1:d} - team_rank AS expected_opponent_rank",
        )
        .filter("opponent_rank <> expected_opponent_rank")
    )


def build_elimination_chains(rounds: DataFrame) -> DataFrame:
    """Follow each team's ``eliminated_by`` links to the surviving team, using pointer jumping.

    Each iteration moves a team's pointer to its target's target, so a chain of n links takes about
    log2(n) joins, and only unfinished chains are updated. If an iteration finishes no chains, all
    remaining ones lead into a cycle and get a null ``survivor_id``.
    """
    eliminated_by_expr = (
        "max_by(if(losses > wins, opponent_team_id, NULL), round_no) AS eliminated_by"
    )
    chains = materialize(
        rounds.groupBy(*TEAM_SEASON_KEY)
        .agg(expr(eliminated_by_expr))
        .selectExpr(
            "*",
            "coalesce(eliminated_by, team_id) AS target",
            "bigint(eliminated_by IS NOT NULL) AS links",
            "eliminated_by IS NULL AS finished",
        )
    )
    prev_num_unfinished = None
    while (num_unfinished := chains.filter("NOT finished").count()) not in (
        0,
        prev_num_unfinished,
    ):
        chains = materialize(_jump_pointers(chains))
        prev_num_unfinished = num_unfinished
    return chains.selectExpr(
        *TEAM_SEASON_KEY,
        "eliminated_by",
        "if(finished, target, NULL) AS survivor_id",
        "int(if(finished, links, NULL)) AS chain_length",
    )


def _with_round_number(games: DataFrame) -> DataFrame:
    results = games.select(
        *TEAM_SEASON_KEY, *_GAME_ORDER, "opponent_team_id", "win_loss"
    )
    numbered = with_run_number(
        results, TEAM_SEASON_KEY, _GAME_ORDER, "opponent_team_id", "round_no"
    )
    return numbered.withColumn("round_no", expr("int(round_no)"))


def _jump_pointers(chains: DataFrame) -> DataFrame:
    next_hops = chains.selectExpr(
        "season", "team_id AS target", "struct(target, links, finished) AS onward"
    )
    advanced = (
        chains.filter("NOT finished")
        .join(next_hops, ["season", "target"], "left")
        .selectExpr(
            *TEAM_SEASON_KEY,
            "eliminated_by",
            "coalesce(onward.target, target) AS target",
            "links + coalesce(onward.links, 0) AS links",
            "coalesce(onward.finished, true) AS finished",
        )
    )
    return chains.filter("finished").unionByName(advanced)


def _with_opponent_rank(series: DataFrame, standings: DataFrame) -> DataFrame:
    ranks = standings.selectExpr(
        "season", "team_id AS opponent_team_id", "conference_rank AS opponent_rank"
    )
    return series.join(ranks, ["season", "opponent_team_id"], "left")
