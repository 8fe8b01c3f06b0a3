"""Read input files with their declared schemas."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hoopmill.sources.filesystem import Folder
from hoopmill.sources.tables import Table

# Spark data source and reader options for each input format. Fail fast on malformed records, which
# would otherwise become all-null rows, including the key columns.
FORMATS = {
    "parquet": ("parquet", {}),
    "jsonl": ("json", {"mode": "FAILFAST"}),
    "json": ("json", {"mode": "FAILFAST", "multiLine": "true"}),
    "csv": (
        "csv",
        {"mode": "FAILFAST", "header": "true", "enforceSchema": "false", "escape": '"'},
    ),
}

BYTES_PER_BATCH = 16 << 30


def find_input(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[str, str] | None:
    """Return the path and format of the input for ``table`` in ``data_dir``, or None if missing.

    An input is a file or directory named ``<table name>.<format>``; Parquet is preferred.
    """
    existing_names = Folder(spark, data_dir).names(f"{table.name}.*")
    for file_format in FORMATS:
        if (name := f"{table.name}.{file_format}") in existing_names:
            return f"{data_dir}/{name}", file_format
    return None


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory using the schema of ``table``.

    ``jsonl`` has one record per line, ``json`` has one record or an array of records per file, and
    ``csv`` has a header row with the declared columns.
    """
    source, options = FORMATS[file_format]
    required_columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in table.optional
    }
    rows = spark.read.load(
        path, source, replace(table, columns=required_columns).schema, **options
    )
    null_columns = [
        f"CAST(NULL AS {table.columns[name]}) AS {name}" for name in table.optional
    ]
    return rows.selectExpr("*", *null_columns) if null_columns else rows


def stream_files(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the files that arrive in ``input_dir`` using the schema of ``table``.

    Each micro-batch reads up to ``files_per_batch`` files if set, otherwise as many as fit in
    ``bytes_per_batch`` (at least one). Remaining files are deferred to later batches.
    """
    source, options = FORMATS[file_format]
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {**options, "maxFileAge": "36500d"}
    if files_per_batch is None:
        options["maxBytesPerTrigger"] = str(bytes_per_batch)
    else:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.load(
        input_dir, format=source, schema=table.schema, **options
    )
