"""Compare a Spark result with a reference query run in DuckDB: column names, types and rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal schemas and rows, ignoring row order and float error from summation order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(data_type, data_type))
            for name, data_type in zip(relation.columns, types, strict=True)
        ]
        expected = sorted(relation.fetchall(), key=_sort_key)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    actual = sorted(map(tuple, result_df.collect()), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted
