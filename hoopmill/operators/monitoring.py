"""Monitoring over the check and run logs: the quality gate, run records and reconciliation."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from hoopmill.operators.ordering import accumulate
from hoopmill.sources import tables

GATE_FAILURE_PREFIX = "Data quality checks failed: "

# Tie-break order for events with equal timestamps, making a run's start and end both inclusive.
_RUN_START, _CHECK, _RUN_END = -1, 0, 1


def to_utc_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert a datetime to the UTC ``timestamp_ntz`` used in tables. Naive input is UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def evaluate_quality_gate(
    checks: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return each league's gate result and failed checks, at or after ``since`` if given.

    A later pass does not clear an earlier failure. Identical failures are shuffled as one row with
    a count and are only expanded when the message is built.
    """
    is_failure = ~col("passed")
    if since is not None:
        is_failure &= col("check_date") >= to_utc_timestamp_ntz(since)
    failure_message = expr(
        """concat(table_name, '.', check_name, ': ', coalesce(string(records_failed), 'None'),
                  ' failed of ', coalesce(string(records_checked), 'None'))"""
    )
    league_failures = (
        checks.groupBy("league_id", when(is_failure, failure_message).alias("entry"))
        .count()
        .groupBy("league_id")
        .agg(
            expr("sum(if(entry IS NULL, 0, count)) AS failures"),
            expr(
                "collect_list(struct(entry, count)) FILTER (WHERE entry IS NOT NULL) AS found"
            ),
        )
    )
    messages = "flatten(transform(sort_array(found), it -> array_repeat(it.entry, int(it.count))))"
    return league_failures.selectExpr(
        "league_id",
        "failures",
        "failures = 0 AS gate_passed",
        f"if(gate_passed, NULL, '{GATE_FAILURE_PREFIX}' || array_join({messages}, '; ')) AS message",
    )


def build_run_records(runs: DataFrame) -> DataFrame:
    """Project runs onto the run log schema, adding their duration in whole seconds."""
    duration = "bigint(end_time - start_time) AS duration_seconds"
    return runs.selectExpr("*", duration).selectExpr(*tables.RUN_LOG.columns)


def count_daily_failures(checks: DataFrame) -> DataFrame:
    """Count executions and failures per day, table and check. Also supports streaming input."""
    return checks.groupBy(
        expr("date(check_date) AS check_day"), "table_name", "check_name"
    ).agg(
        expr("count(*) AS checks"),
        expr("count_if(NOT passed) AS failed_checks"),
        expr("coalesce(sum(records_checked), 0) AS records_checked"),
        expr("coalesce(sum(records_failed), 0) AS records_failed"),
        expr("max(if(passed, NULL, check_date)) AS last_failure"),
    )


def match_checks_to_runs(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Count the league's checks during each run, and flag runs that succeeded despite a failure.

    A range join would compare every run with every check in a league. Instead, run start and end
    events are unioned with the checks and accumulated in reverse time order: a run's count is the
    running total at its start minus the running total at its end.
    """
    run_events = runs.filter("start_time <= end_time").selectExpr(
        "league_id",
        "run_id AS id",
        f"stack(2, start_time, {_RUN_START}, end_time, {_RUN_END}) AS (moment, event)",
    )
    check_events = checks.selectExpr(
        "league_id",
        "check_id AS id",
        "check_date AS moment",
        f"{_CHECK} AS event",
        "1L AS checks",
        "bigint(NOT passed) AS failed",
        "if(passed, NULL, check_date) AS next_failure",
    )
    timeline = accumulate(
        check_events.unionByName(run_events, allowMissingColumns=True),
        ["league_id"],
        [desc("moment"), desc("event"), "id"],
        {"checks": F.sum, "failed": F.sum, "next_failure": F.min},
    )
    run_totals = (
        timeline.filter(f"event <> {_CHECK}")
        .groupBy(expr("id AS run_id"))
        .agg(
            expr(f"sum(if(event = {_RUN_START}, checks, -checks)) AS checks"),
            expr(f"sum(if(event = {_RUN_START}, failed, -failed)) AS failed"),
            expr("min(next_failure) AS next_failure"),
        )
    )
    return runs.join(run_totals, "run_id", "left").selectExpr(
        "run_id",
        "league_id",
        "status",
        "coalesce(checks, 0) AS checks",
        "coalesce(failed, 0) AS failed_checks",
        "if(failed_checks > 0, next_failure, NULL) AS first_failure",
        "status <=> 'success' AND failed_checks > 0 AS gate_missed",
    )
