"""Database-style integrity constraints and additional plausibility checks.

Parquet does not enforce constraints, so violations are reported as rows instead of failing a load.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, when

from hoopmill.functions.cells import as_date, as_whole
from hoopmill.operators import landing, records
from hoopmill.operators.games import IS_FINISHED, parse_source_rows
from hoopmill.operators.teams import join_team_attributes

# Maximum value length that can be stored for each header, in code points.
MAX_LENGTHS = {
    "GAME_ID": 50,
    "MATCHUP": 20,
    "WL": 1,
    "Conference": 10,
    "PLAYER_NAME": 100,
}

# The header of the team or player id in each flat endpoint's key.
ID_HEADERS = {
    landing.GAME_SIDES: "TEAM_ID",
    landing.PLAYOFF_LOGS: "TEAM_ID",
    landing.STANDINGS: "TeamID",
    landing.TEAM_SEASONS: "TEAM_ID",
    landing.PLAYER_SEASONS: "PLAYER_ID",
}

PLAUSIBLE_SCORES = (30, 200)
# A season labelled 2023-24 spans twelve months, starting in this month of 2023.
FIRST_SEASON_MONTH = 8


def constraint_violations(responses: DataFrame) -> DataFrame:
    """Return each landed row's ``not_null``, ``duplicate_key`` and ``too_long`` violations."""
    header_indexes = _checked_header_indexes()
    indexed = responses.withColumns(
        {f"{name}_place": index for name, index in header_indexes.items()}
    )
    extracted = landing.explode_response_rows(indexed).selectExpr(
        *landing.ENVELOPE_COLUMNS,
        "row_position",
        *[f"get(cells, {name}_place) AS {name}" for name in header_indexes],
    )
    is_game = col("endpoint").isin(landing.GAME_SIDES, landing.PLAYOFF_LOGS)
    keyed = extracted.withColumns(
        {
            "own_key": as_whole(col("ID")),
            "game_key": when(is_game, col("GAME_ID")).otherwise(""),
            "lacks_date": is_game & as_date(col("GAME_DATE")).isNull(),
            "too_long": expr(
                " OR ".join(
                    f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()
                )
            ),
        }
    )
    key_window = Window.partitionBy(
        "own_key", "game_key", *landing.ENVELOPE_COLUMNS
    ).orderBy("row_position")
    has_key = "(own_key IS NOT NULL AND game_key IS NOT NULL)"
    rules = {
        "not_null": f"NOT {has_key} OR lacks_date",
        "duplicate_key": f"{has_key} AND occurrence > 1",
        "too_long": "too_long",
    }
    return _explode_violations(
        keyed.withColumn("occurrence", row_number().over(key_window)), rules
    ).select("payload_id", "row_position", "rule", "endpoint", "league_id", "season")


def summarize_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting all rows, null keys and duplicate keys."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns)
    return (
        df.groupBy(*key_columns)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            f"coalesce(sum(count) FILTER (WHERE {has_null_key}), 0) AS null_keys",
            f"coalesce(sum(count - 1) FILTER (WHERE NOT ({has_null_key})), 0) AS repeated_keys",
        )
    )


def find_orphaned_team_ids(
    foreign_keys: Mapping[str, tuple[DataFrame, Sequence[str]]], teams: DataFrame
) -> DataFrame:
    """Return the team ids missing from ``teams``, with row counts per table and column.

    ``foreign_keys`` maps each table name to its DataFrame and team id columns.
    """
    references = [
        df.unpivot([], list(id_columns), "column_name", "team_id").withColumn(
            "table_name", lit(name)
        )
        for name, (df, id_columns) in foreign_keys.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, references)
        .filter("team_id IS NOT NULL")
        .groupBy("table_name", "column_name", "team_id")
        .agg(expr("count(*) AS row_count"))
    )
    return (
        join_team_attributes(counts, teams, "team_id", listed_id="team_id")
        .filter("listed_id IS NULL")
        .select(*counts.columns)
    )


def implausible_games(
    raw_games: DataFrame, plausible_scores: tuple[int, int] = PLAUSIBLE_SCORES
) -> DataFrame:
    """Flag raw games that look wrong or will be excluded from the finished games, one row per rule.

    ``score_differs_from_source`` compares each team's score with its source row in ``raw_data``. It
    also catches a refetch that swapped home and away, since a load never updates the team ids.
    """
    min_score, max_score = plausible_scores
    with_source_scores = raw_games.withColumn("sides", parse_source_rows()).selectExpr(
        "*",
        "get_json_object(sides[concat('team_', home_team_id)], '$.PTS') AS home_pts",
        "get_json_object(sides[concat('team_', away_team_id)], '$.PTS') AS away_pts",
    )
    games = with_source_scores.withColumns(
        {name: as_whole(col(name)) for name in ("home_pts", "away_pts")}
    )
    rules = {
        "unknown_status": "coalesce(game_status, '') NOT IN ('final', 'scheduled')",
        "final_without_score": f"game_status = 'final' AND NOT ({IS_FINISHED})",
        "tied": f"{IS_FINISHED} AND home_team_score = away_team_score",
        "score_out_of_range": f"""{IS_FINISHED}
            AND (least(home_team_score, away_team_score) < {min_score:d}
                 OR greatest(home_team_score, away_team_score) > {max_score:d})""",
        "score_differs_from_source": "home_pts <> home_team_score OR away_pts <> away_team_score",
        "plays_itself": "home_team_id = away_team_id",
        "wrong_season": f"""left(season, 4)
            <> string(year(add_months(game_date, {1 - FIRST_SEASON_MONTH})))""",
    }
    return _explode_violations(games, rules).select(
        "game_id", "rule", "league_id", "season", "game_date"
    )


def playoff_log_conflicts(playoff_games: DataFrame) -> DataFrame:
    """Flag playoff games whose two team rows are inconsistent, one row per violated rule.

    Each team's series results are aggregated from its own rows only, so such a game can give the
    two teams different results for the same series.
    """
    games = playoff_games.groupBy("game_id").agg(
        expr("min(league_id) AS league_id"),
        expr("min(season) AS season"),
        expr("count(*) AS sides"),
        expr("count_if(win_loss = 'W') AS winners"),
        expr("max(pts) FILTER (WHERE win_loss = 'W') < max(pts) AS winner_outscored"),
        expr("""min_by(opponent_team_id, team_id) <=> max(team_id)
               AND max_by(opponent_team_id, team_id) <=> min(team_id) AS mutual"""),
    )
    rules = {
        "not_two_sides": "sides <> 2",
        "opponents_differ": "sides = 2 AND NOT mutual",
        "not_one_winner": "sides = 2 AND winners <> 1",
        "winner_outscored": "sides = 2 AND winners = 1 AND winner_outscored",
    }
    return _explode_violations(games, rules).select(
        "game_id", "rule", "league_id", "season"
    )


def _checked_header_indexes() -> dict[str, Column]:
    """Map each validated header, plus the team or player ``ID``, to its index in a response row."""
    endpoint = col("endpoint")
    is_positional = endpoint == landing.SHOT_LOCATIONS
    indexes = {
        header: landing.header_index(header) for header in (*MAX_LENGTHS, "GAME_DATE")
    }
    name_index = when(is_positional, records.PLAYER_NAME_PLACE).otherwise(
        indexes["PLAYER_NAME"]
    )
    id_index = when(is_positional, records.PLAYER_ID_PLACE)
    for endpoint_name, header in ID_HEADERS.items():
        id_index = id_index.when(
            endpoint == endpoint_name, landing.header_index(header)
        )
    return {**indexes, "PLAYER_NAME": name_index, "ID": id_index}


def _explode_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Emit each input row once per ``rule`` whose SQL condition it matches."""
    rule_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return df.selectExpr("*", f"explode(array({rule_exprs})) AS rule").filter(
        "rule IS NOT NULL"
    )
