"""Quality gate that records failed data-quality checks and fails the run."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from hoopmill.operators.monitoring import GATE_FAILURE_PREFIX, to_utc_timestamp_ntz
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse


class QualityGateError(Exception):
    """Raised when at least one league fails a data-quality check.

    Attributes:
        failures: Each failed league with its full message, as read back from ``gate_failures``.
    """

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


def enforce_gate(warehouse: Warehouse, gate_results: DataFrame) -> None:
    """If any league failed, append the failure messages to ``gate_failures`` and raise.

    The messages are unbounded in number and length, so the error points to the table instead.
    """
    failures = gate_results.filter("NOT gate_passed")
    if failure_count := failures.count():
        table = tables.GATE_FAILURES
        stored = warehouse.append(
            table,
            failures.withColumn("gated_at", to_utc_timestamp_ntz(datetime.now(UTC))),
        )
        location = f"the table {table.name} of the warehouse {warehouse.root}"
        raise QualityGateError(
            f"{GATE_FAILURE_PREFIX}{failure_count} league(s), listed in {location}",
            stored,
        )
