"""Streaming aggregation of the data quality check log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmill.operators.monitoring import count_daily_failures
from hoopmill.plans.common import upsert_into
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse
from hoopmill.streaming.runner import start

DAILY_FAILURES = Table(
    "daily_check_failures",
    {
        "check_day": "date",
        "table_name": "string",
        "check_name": "string",
        "checks": "bigint",
        "failed_checks": "bigint",
        "records_checked": "bigint",
        "records_failed": "bigint",
        "last_failure": "timestamp_ntz",
    },
    key=("check_day", "table_name", "check_name"),
)


def stream_check_failures(
    warehouse: Warehouse,
    checks: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_check_failures`` from a stream of check results.

    The state store holds one row per day and check, so it grows with the number of days rather than
    leagues, and late data never has to be dropped.
    """

    def process_batch(updated_counts: DataFrame, _batch_id: int) -> None:
        upsert_into(warehouse, DAILY_FAILURES, updated_counts)

    return start(count_daily_failures(checks), process_batch, checkpoint, interval)
