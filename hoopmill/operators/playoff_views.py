"""Dashboard views of the top seeds' playoff outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from hoopmill.functions.rounding import percent, round_binary
from hoopmill.functions.text import parse_record
from hoopmill.operators.ordering import with_row_number
from hoopmill.operators.teams import join_team_attributes
from hoopmill.sources.scratch import materialize

SERIES_LENGTH = 7


def upset_board(outcomes: DataFrame, teams: DataFrame) -> DataFrame:
    """Return outcomes where both teams are in ``teams``, with an upset flag and result description.

    An upset requires a positive margin, so a loss to an unranked opponent is not flagged as one.
    """
    return _build_board(outcomes, teams, "inner").drop("opponent_rank")


def find_misreported_seeds(outcomes: DataFrame, teams: DataFrame) -> DataFrame:
    """Return eliminated top seeds that :func:`upset_board` does not show as upsets, with a reason.

    ``shown_result`` is the board's result description, or null if the board omits the seed.
    """
    board = _build_board(
        outcomes.filter("round IN ('Round 1', 'Round 2')"), teams, "left"
    )
    is_shown = "seed_team IS NOT NULL AND opponent IS NOT NULL"
    return board.filter(f"NOT ({is_shown} AND upset)").selectExpr(
        "season",
        "seed_team_id",
        "league_id",
        "round",
        "opponent_team_id",
        "opponent_rank",
        "series_result",
        f"if({is_shown}, result, NULL) AS shown_result",
        """CASE WHEN seed_team IS NULL THEN 'seed_unlisted'
                WHEN opponent IS NULL THEN 'opponent_unknown'
                WHEN coalesce(opponent_rank, 0) = 0 THEN 'opponent_unranked'
                ELSE 'opponent_not_lower' END AS reason""",
    )


def upset_summary(board: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute top-seed upset counts and rates per league, with zeros if it has no outcomes."""
    counts = (
        teams.select("league_id")
        .distinct()
        .join(_count_upsets(board), "league_id", "left")
        .fillna(0, ["seeds", "upsets"])
    )
    return counts.withColumn(
        "upset_rate", round_binary(expr("upsets / greatest(seeds, 1) * 100"), 1)
    )


def upset_rates(board: DataFrame, by: str) -> DataFrame:
    """Compute the upset rate per league and non-null value of the board column ``by``."""
    counts = _count_upsets(board.filter(col(by).isNotNull()), by)
    return counts.withColumn("upset_rate", percent(expr("upsets / seeds")))


def upsetting_teams(board: DataFrame) -> DataFrame:
    """Return the teams that eliminated a top seed, ranked within each league by upset count."""
    counts = materialize(
        board.filter("upset")
        .groupBy("league_id", "opponent_team_id", "opponent")
        .agg(expr("count(*) AS upsets"))
    )
    order_by = [desc("upsets"), "opponent", "opponent_team_id"]
    return with_row_number(counts, ["league_id"], order_by, "list_position")


def _build_board(outcomes: DataFrame, teams: DataFrame, how: str) -> DataFrame:
    wins, losses = parse_record("series_result")
    board = outcomes.withColumns({"wins": wins, "losses": losses})
    board = join_team_attributes(
        board,
        teams,
        "higher_seed_team_id",
        how,
        seed_team="team_abbr",
        conference="conference",
    )
    board = join_team_attributes(
        board, teams, "lower_seed_team_id", how, opponent="team_abbr"
    )
    return board.selectExpr(
        "season",
        "higher_seed_team_id AS seed_team_id",
        "league_id",
        "conference",
        "seed_team",
        "lower_seed_team_id AS opponent_team_id",
        "opponent",
        "round",
        "series_result",
        "upset_margin",
        "upset_margin > 0 AS upset",
        f"wins + losses = {SERIES_LENGTH} AS went_the_distance",
        """if(upset,
              format_string('Eliminated in %s, %d-%d', round, losses, wins),
              format_string('Reached Conference Finals (%d-%d)', wins, losses)) AS result""",
        "lower_seed_rank AS opponent_rank",
    )


def _count_upsets(board: DataFrame, *by: str) -> DataFrame:
    return board.groupBy("league_id", *by).agg(
        expr("count(*) AS seeds"), expr("count_if(upset) AS upsets")
    )
