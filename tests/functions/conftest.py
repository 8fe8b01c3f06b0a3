"""Fixture for evaluating a column function on lists of values."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col


@pytest.fixture
def apply(spark) -> Callable[..., list]:
    def evaluate(function: Callable[..., Column], *arguments: Sequence) -> list:
        columns = {f"argument_{i}": list(values) for i, values in enumerate(arguments)}
        df = spark.createDataFrame(pa.table(columns)).select(
            function(*map(col, columns))
        )
        return [row[0] for row in df.collect()]

    return evaluate
