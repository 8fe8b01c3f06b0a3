"""Start streaming jobs that read a landing folder or replay a stored table.

No job uses a watermark, because corrections can arrive weeks late and must still be applied.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopmill.sources.filesystem import Folder
from hoopmill.sources.inputs import (
    BYTES_PER_BATCH,
    find_input,
    read_files,
    stream_files,
)
from hoopmill.sources.scratch import new_scratch_path
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import read_table

REPLAY_BATCHES = 3


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval``, or ``availableNow`` if None.

    Restarting from the same ``checkpoint`` reprocesses the interrupted batch, so
    ``process_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def get_batch_token(batch: DataFrame, batch_id: int) -> str:
    """Return the batch's idempotency token, shared only by its retries from the same checkpoint."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}#{batch_id}"


def replay(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    num_batches: int = REPLAY_BATCHES,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches to backfill a new job.

    An input folder with at least ``num_batches`` files is read in place. Any other source is first
    split into enough files in shared scratch space. A table larger than ``bytes_per_batch`` is read
    in as many batches of that size as needed.
    """
    df = read_table(spark, data_dir, table)
    path, file_format = find_input(spark, data_dir, table) or (None, None)
    if path is None or len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        file_format = "parquet"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = read_files(spark, path, table)
    if Folder(spark, path).size() > bytes_per_batch:
        return stream_files(
            spark, path, table, file_format, bytes_per_batch=bytes_per_batch
        )
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return stream_files(spark, path, table, file_format, files_per_batch)
