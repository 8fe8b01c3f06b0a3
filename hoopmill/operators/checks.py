"""Data quality checks on the three analytics tables, evaluated per league.

Checks run in two steps. Rows are first aggregated into *counts* per league and season, stored as
``measure`` and ``value`` pairs. The counts are then summed per league and evaluated. Each season's
counts are independent, so incremental runs can reuse those of unchanged seasons.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from hoopmill.functions.rounding import share
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.playoffs import get_top_seeds
from hoopmill.sources import tables
from hoopmill.sources.tables import Table

ROW_COUNT_CHECK = "row_count_matches_expected"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that every row must satisfy. Rows where it evaluates to null pass."""

    name: str
    condition: str


@dataclass(frozen=True)
class CheckSuite:
    """A group of checks that apply to the same dataset.

    Attributes:
        table_name: The table name that the results are logged under.
        subject: The name of the row count measure. ``<subject>.<rule>`` counts a rule's violations.
        expected: The name of an optional measure that the row count must equal.
    """

    table_name: str
    subject: str
    rules: Sequence[Rule]
    expected: str | None = None


def in_range(column: str, low: float = 0, high: float = 1) -> Rule:
    """Build a rule that requires the column to be null or within the inclusive bounds."""
    return Rule(f"{column}_in_range", f"{column} BETWEEN {low} AND {high}")


def not_null(name: str, *columns: str) -> Rule:
    """Build a rule that requires all the given columns to be non-null."""
    return Rule(name, " AND ".join(f"{column} IS NOT NULL" for column in columns))


_ZONES, _UPSETS, _PROFILES = (
    table.name
    for table in (tables.SHOOTING_ZONES, tables.PLAYOFF_UPSETS, tables.MVP_PROFILES)
)
SUITES = (
    CheckSuite(
        _ZONES,
        _ZONES,
        [
            in_range("fg_pct"),
            not_null("key_columns_not_null", "player_id", "season", "zone"),
        ],
    ),
    CheckSuite(
        _UPSETS,
        _UPSETS,
        [not_null("opponent_resolved", "lower_seed_team_id")],
        "top_seeds",
    ),
    CheckSuite(
        _UPSETS, "conferences", [Rule("one_top_seed_per_conference", "top_seeds = 1")]
    ),
    CheckSuite(
        _PROFILES,
        _PROFILES,
        [
            in_range("ts_pct"),
            not_null("key_columns_not_null", "season", "player_id", "points_per_game"),
        ],
        tables.MVP_WINNERS.name,
    ),
)

# Maps each analytics table to the tables whose counts its checks depend on.
CHECK_INPUTS = {
    tables.SHOOTING_ZONES: (tables.SHOOTING_ZONES,),
    tables.PLAYOFF_UPSETS: (tables.PLAYOFF_UPSETS, tables.RAW_STANDINGS),
    tables.MVP_PROFILES: (tables.MVP_PROFILES, tables.MVP_WINNERS),
}


def count_rows_and_violations(
    subject: str, df: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Count the rows and each rule's violations per league season in a single pass."""
    violation_counts = {
        f"{subject}.{rule.name}": count_if(~expr(rule.condition)) for rule in rules
    }
    counts = [
        struct(lit(name).alias("measure"), value.alias("value"))
        for name, value in {subject: count("*"), **violation_counts}.items()
    ]
    per_season = df.groupBy(*LEAGUE_SEASON).agg(array(*counts).alias("counts"))
    return per_season.selectExpr(*LEAGUE_SEASON, "inline(counts)")


def compute_table_counts(table: Table, df: DataFrame) -> DataFrame:
    """Compute a table's row count, named after the table, and the other counts its checks need."""
    subjects = {table.name: df}
    if table is tables.RAW_STANDINGS:
        subjects["top_seeds"] = top_seeds = get_top_seeds(df)
        subjects["conferences"] = top_seeds.groupBy(*LEAGUE_SEASON, "conference").agg(
            expr("count(*) AS top_seeds")
        )
    rules = {suite.subject: suite.rules for suite in SUITES}
    counts = [
        count_rows_and_violations(name, subject_df, rules.get(name, ()))
        for name, subject_df in subjects.items()
    ]
    return reduce(DataFrame.union, counts)


def evaluate_checks(
    counts: DataFrame, suites: Sequence[CheckSuite], leagues: DataFrame | None = None
) -> DataFrame:
    """Return one result per league and check, in the check log schema.

    Args:
        leagues: The leagues to report on, including any without rows. If omitted, each suite is
            evaluated for the leagues that have, or are expected to have, rows for it.
    """
    flagged_counts = counts.selectExpr(
        "league_id", "measure", "value", "false AS listed"
    )
    if leagues is not None:
        requested_leagues = leagues.selectExpr("league_id", "true AS listed")
        flagged_counts = flagged_counts.unionByName(
            requested_leagues, allowMissingColumns=True
        )
    check_aggs = array(*[agg for suite in suites for agg in _suite_aggregates(suite)])
    results = (
        flagged_counts.groupBy("league_id")
        .agg(expr("bool_or(listed) AS listed"), check_aggs.alias("outcomes"))
        .selectExpr("league_id", "listed", "inline(outcomes)")
    )
    return _format_check_results(
        results.filter("has_rows" if leagues is None else "listed")
    )


def get_suites(*target_tables: Table) -> list[CheckSuite]:
    """Return the suites that are logged under the given analytics tables."""
    return [
        suite
        for suite in SUITES
        if suite.table_name in {table.name for table in target_tables}
    ]


def run_checks(
    table_name: str,
    df: DataFrame,
    rules: Sequence[Rule],
    expected_df: DataFrame | None = None,
    leagues: DataFrame | None = None,
) -> DataFrame:
    """Run custom rules on any DataFrame with league and season columns via :func:`evaluate_checks`.

    Args:
        expected_df: If given, each league's row count in ``df`` must also match its row count here.
    """
    counts = count_rows_and_violations("rows", df, rules)
    if expected_df is not None:
        counts = counts.union(count_rows_and_violations("expected", expected_df))
    suite = CheckSuite(
        table_name, "rows", rules, None if expected_df is None else "expected"
    )
    return evaluate_checks(counts, [suite], leagues)


def check_shooting_zones(
    zones: DataFrame, leagues: DataFrame | None = None
) -> DataFrame:
    """Check that ``fg_pct`` is between 0 and 1 and the key columns are not null."""
    return _check_tables({tables.SHOOTING_ZONES: zones}, leagues)


def check_playoff_upsets(
    outcomes: DataFrame, standings: DataFrame, leagues: DataFrame | None = None
) -> DataFrame:
    """Check that each top seed has an outcome with a known opponent and is unique per conference."""
    return _check_tables(
        {tables.PLAYOFF_UPSETS: outcomes, tables.RAW_STANDINGS: standings}, leagues
    )


def check_mvp_profiles(
    profiles: DataFrame, winners: DataFrame, leagues: DataFrame | None = None
) -> DataFrame:
    """Check that each winner has a profile with non-null points and ``ts_pct`` between 0 and 1."""
    return _check_tables(
        {tables.MVP_PROFILES: profiles, tables.MVP_WINNERS: winners}, leagues
    )


def _check_tables(
    table_dfs: Mapping[Table, DataFrame], leagues: DataFrame | None
) -> DataFrame:
    counts = [compute_table_counts(table, df) for table, df in table_dfs.items()]
    return evaluate_checks(
        reduce(DataFrame.union, counts), get_suites(*table_dfs), leagues
    )


def _suite_aggregates(suite: CheckSuite) -> list[Column]:
    """Build one aggregate expression over a league's counts for each check in the suite."""
    row_count = _sum_measure(suite.subject)
    expected_count = (
        row_count if suite.expected is None else _sum_measure(suite.expected)
    )
    checks = [
        (rule.name, lit(rule.condition), _sum_measure(f"{suite.subject}.{rule.name}"))
        for rule in suite.rules
    ]
    if suite.expected is not None:
        condition = format_string("count(*) = %d", expected_count)
        checks.append((ROW_COUNT_CHECK, condition, F.abs(row_count - expected_count)))
    return [
        struct(
            lit(suite.table_name).alias("table_name"),
            lit(name).alias("check_name"),
            condition.alias("rule"),
            row_count.alias("records_checked"),
            failed_count.alias("records_failed"),
            (row_count + expected_count > 0).alias("has_rows"),
        )
        for name, condition, failed_count in checks
    ]


def _sum_measure(measure: str) -> Column:
    return F.sum(when(col("measure") == measure, col("value")).otherwise(0))


def _format_check_results(counts: DataFrame) -> DataFrame:
    """Convert per-rule counts to the check log schema."""
    failure_rate = coalesce(
        share(col("records_failed"), col("records_checked")), lit(0.0)
    )
    return counts.withColumn("failure_rate", failure_rate).selectExpr(
        "league_id",
        "table_name",
        "check_name",
        "records_failed = 0 AS passed",
        "records_checked",
        "records_failed",
        "failure_rate",
        "to_json(struct(rule)) AS check_details",
        """if(passed, NULL, format_string('%s is off for %d of %d records',
                                          rule, records_failed, records_checked)
           ) AS error_message""",
    )
