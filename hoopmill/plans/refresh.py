"""Scheduler-agnostic refresh job: load, rebuild, evaluate the quality gate and log the run."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmill.concurrency import run_concurrently
from hoopmill.operators.monitoring import evaluate_quality_gate
from hoopmill.plans import loads
from hoopmill.plans.analytics import build_analytics
from hoopmill.plans.gate import enforce_gate
from hoopmill.plans.run_log import recorded_run
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse

JOB_NAME = "weekly_refresh"

# Map each row count column in the report to its raw or analytics table.
_RAW_TABLES_BY_METRIC = {
    "standings_rows": tables.RAW_STANDINGS,
    "playoff_rows": tables.RAW_PLAYOFF_GAMES,
    "player_rows": tables.RAW_PLAYER_SEASONS,
    "split_rows": tables.RAW_SHOT_ZONES,
}
_ANALYTICS_TABLES_BY_METRIC = {
    "zones_built": tables.SHOOTING_ZONES,
    "upsets_built": tables.PLAYOFF_UPSETS,
    "profiles_built": tables.MVP_PROFILES,
}


def refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    seasons: Collection[str] | None = None,
    scheduled_at: datetime | None = None,
) -> DataFrame:
    """Run the refresh and return each league's row counts and quality gate status.

    Tables are written even if checks fail, and only this run's checks affect the status. The run
    log gets one row per league, or a single row with a null league if the run raises. Every stage
    is idempotent, so an interrupted run can be retried.

    Args:
        seasons: The seasons to load; defaults to all. A table is rebuilt only for seasons whose
            inputs were written since the last build, by this run or any other job.
        scheduled_at: The scheduled run time; defaults to the start time.
    """
    with recorded_run(warehouse, JOB_NAME, scheduled_at) as run:
        report = materialize(_load_build_and_validate(warehouse, payloads, seasons))
        rows_built = expr(" + ".join(_ANALYTICS_TABLES_BY_METRIC)).try_cast("int")
        run.outcomes = report.withColumn("records_processed", rows_built)
    return report


def enforce_quality_gate(warehouse: Warehouse, report: DataFrame) -> None:
    """Raise ``QualityGateError`` if any league failed in the report from :func:`refresh`."""
    gate_results = report.selectExpr(
        "league_id",
        "failed_checks AS failures",
        "failed_checks = 0 AS gate_passed",
        "error_message AS message",
    )
    enforce_gate(warehouse, gate_results)


def load_all(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None = None
) -> set[str] | None:
    """Run the four loads concurrently and return the seasons written, or None for all."""
    loaders = (
        loads.store_playoff_games,
        loads.load_standings,
        loads.load_player_seasons,
        loads.load_shot_zones,
    )
    playoff_seasons, *_ = run_concurrently(
        warehouse.spark,
        *[partial(loader, warehouse, payloads, seasons) for loader in loaders],
    )
    return (
        None
        if seasons is None or playoff_seasons is None
        else {*seasons, *playoff_seasons}
    )


def _load_build_and_validate(
    warehouse: Warehouse, payloads: DataFrame, seasons: Collection[str] | None
) -> DataFrame:
    teams = warehouse.read(tables.TEAMS)
    changed_seasons = load_all(warehouse, payloads, seasons)
    build = build_analytics(
        warehouse,
        seasons=changed_seasons,
        leagues=teams,
        counted=_RAW_TABLES_BY_METRIC.values(),
        changed_only=True,
    )

    tables_by_metric = _RAW_TABLES_BY_METRIC | _ANALYTICS_TABLES_BY_METRIC
    row_counts = build.counts.groupBy("league_id").agg(
        *[
            expr(f"sum(if(measure = '{table.name}', value, 0)) AS {column}")
            for column, table in tables_by_metric.items()
        ]
    )
    return (
        evaluate_quality_gate(build.checks)
        .join(row_counts, "league_id", "left")
        .selectExpr(
            "league_id",
            *[f"coalesce({column}, 0) AS {column}" for column in tables_by_metric],
            "failures AS failed_checks",
            "if(gate_passed, 'success', 'failed') AS status",
            "message AS error_message",
        )
    )
