"""Persist intermediate data to shared scratch storage so that it survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open Parquet file uses a few MB of task memory on top of its buffered rows.
MAX_OPEN_FILES = 32

_setup_lock = threading.Lock()
# Per (session, setting): the number of writes using the override, and the value to restore.
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_temp_dir(spark)
            )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under :func:`get_scratch_root`."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the scratch directory and read it back.

    Prefer this for large results: unlike a checkpoint, the table is compressed and supports column
    pruning. Spark cleans up the query's shuffle files as soon as the write completes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    with _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage_bucketed(rows: DataFrame, purpose: str, join_key: str) -> DataFrame:
    """Like :func:`stage`, but bucketed so that a join on ``join_key`` shuffles only the other side.

    Each task writes one file per bucket it touches, so a task should hold few distinct keys.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    table_name = f"staged_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = rows.write.bucketBy(
        min(int(spark.conf.get(setting)) for setting in limit_settings), join_key
    )
    with _override_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ), concurrent_output_writers(spark):
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so this drops only the catalog entry. The DataFrame keeps its files
        # and bucketing metadata.
        spark.sql(f"DROP TABLE {table_name}")


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task write several files concurrently instead of sorting and spilling by file.

    A task that exceeds :data:`MAX_OPEN_FILES` files falls back to sorting its remaining rows.
    """
    return _override_setting(spark, _MAX_WRITERS_SETTING, str(MAX_OPEN_FILES))


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last thread using the override is done."""
    override_key = spark, name
    with _setup_lock:
        if override_key not in _override_ref_counts:
            _original_settings[override_key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _setup_lock:
            _override_ref_counts[override_key] -= 1
            if _override_ref_counts[override_key] == 0:
                del _override_ref_counts[override_key]
                spark.conf.set(name, _original_settings.pop(override_key))


def _get_local_temp_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="hoopmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
