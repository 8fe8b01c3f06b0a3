"""Audit log of job runs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopmill.operators.monitoring import to_utc_timestamp_ntz, build_run_records
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class RunContext:
    """Results that a job can report to the run log.

    Attributes:
        outcomes: One row per league, with ``league_id``, ``status``, ``error_message`` and
            ``records_processed``. If set, these are logged instead of the default single row.
    """

    outcomes: DataFrame | None = None


@contextmanager
def recorded_run(
    warehouse: Warehouse, job: str, due: datetime | None = None
) -> Iterator[RunContext]:
    """Append the timing and status of the enclosed block to the run log, even if it raises.

    Args:
        due: The scheduled run time; defaults to the start time.
    """
    start_time = datetime.now(UTC)

    def log_outcomes(outcomes: DataFrame) -> None:
        audit_columns = {
            "run_id": lit(round(start_time.timestamp() * 1_000_000)),
            "dag_name": lit(job),
            "execution_date": to_utc_timestamp_ntz(due or start_time),
            "start_time": to_utc_timestamp_ntz(start_time),
            "end_time": to_utc_timestamp_ntz(datetime.now(UTC)),
        }
        record_runs(warehouse, outcomes.withColumns(audit_columns))

    run = RunContext()
    try:
        yield run
    except Exception as error:
        try:
            log_outcomes(
                _build_single_outcome(
                    warehouse, "failed", f"{type(error).__name__}: {error}"
                )
            )
        except Exception:
            log.exception("the failure of %s could not be recorded", job)
        raise
    log_outcomes(
        _build_single_outcome(warehouse, "success")
        if run.outcomes is None
        else run.outcomes
    )


def record_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Append runs to the run log, with their durations, and return the appended rows."""
    return warehouse.append(tables.RUN_LOG, build_run_records(runs))


def _build_single_outcome(
    warehouse: Warehouse, status: str, message: str | None = None
) -> DataFrame:
    return warehouse.spark.range(1, numPartitions=1).select(
        lit(None).alias("league_id"),
        lit(status).alias("status"),
        lit(message).alias("error_message"),
        lit(None).alias("records_processed"),
    )
