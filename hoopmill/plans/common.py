"""Helpers shared by several jobs."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopmill.operators import landing
from hoopmill.operators.merge import upsert
from hoopmill.sources.increments import filter_seasons
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse


def parse_season_responses(
    payloads: DataFrame, seasons: Collection[str] | None = None
) -> DataFrame:
    """Parse the responses for the given seasons, or for all seasons by default."""
    return landing.parse_responses(filter_seasons(payloads, seasons))


def upsert_into(
    warehouse: Warehouse, table: Table, incoming: DataFrame, overwrite_if: str = "true"
) -> DataFrame:
    """Upsert rows with unique keys into a warehouse table and return the updated table."""
    warehouse.update(
        table, incoming, partial(upsert, table=table, overwrite_if=overwrite_if)
    )
    return warehouse.read(table)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as a leading label column."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_rows_by_table(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return one row per DataFrame with its ``row_count``, which is 0 if it is empty."""
    counts = {name: df.selectExpr("count(*) AS row_count") for name, df in dfs.items()}
    return union_with_label(counts, label_column)
