"""Skew-safe window functions for ordered groups of any size.

A window sorts each group in a single task, so only groups within a size limit use one directly.
Larger groups are range-partitioned into consecutive chunks. Each chunk is prefixed with a carry-in
row that summarizes the preceding chunks, and is then windowed independently with the same result.

``order`` must define a total order within each group, and group columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by

from hoopmill.operators.skew import split_skewed_groups
from hoopmill.sources.scratch import materialize

Order = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]


def accumulate(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each named column with its running sum, minimum or maximum within the group."""
    return _apply_skew_safe_window(
        df, group, order, lambda subset, ops: ops.accumulate(subset, aggregates)
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return accumulate(df.selectExpr("*", f"1L AS {name}"), group, order, {name: F.sum})


def with_lag(
    df: DataFrame, group: Sequence[str], order: Order, column: str, name: str
) -> DataFrame:
    """Add the previous row's value of ``column`` within each group, or null for the first row."""
    return _apply_skew_safe_window(
        df, group, order, lambda subset, ops: ops.lag(subset, column, name)
    )


def with_run_number(
    df: DataFrame, group: Sequence[str], order: Order, column: str, name: str
) -> DataFrame:
    """Add a 1-based number for each run of consecutive equal values in ``column`` (null-safe)."""

    def number_runs(subset: DataFrame, ops: _WindowOps) -> DataFrame:
        # Wrap in a struct to distinguish a null value from the null that lag gives the first row.
        wrapped = subset.selectExpr("*", f"struct({column}) AS _value")
        run_starts = ops.lag(wrapped, "_value", "_previous").selectExpr(
            *subset.columns, f"bigint(_value IS DISTINCT FROM _previous) AS {name}"
        )
        return ops.accumulate(run_starts, {name: F.sum})

    return _apply_skew_safe_window(df, group, order, number_runs)


def compute_percent_ranks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return a lookup table of ``percent_rank`` per group and distinct non-null ``value``.

    Only the counts per value are sorted, so the work per group is bounded by the number of values
    that the column's type can hold, not by the number of rows.
    """
    value_window = Window.partitionBy(*group).orderBy(value)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_count = F.sum("count").over(value_window) - col("count")
    other_count = F.sum("count").over(group_window) - 1
    return (
        df.filter(col(value).isNotNull())
        .groupBy(*group, value)
        .count()
        .select(
            *group,
            value,
            (lower_count / greatest(other_count, lit(1))).alias("percent_rank"),
        )
    )


@dataclass(frozen=True)
class _WindowOps:
    """Window operations for groups that fit in a single task."""

    window: WindowSpec

    def lag(self, df: DataFrame, column: str, name: str) -> DataFrame:
        return df.withColumn(name, F.lag(column).over(self.window))

    def accumulate(
        self, df: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: agg_fn(name).over(running_window)
            for name, agg_fn in aggregates.items()
        }
        return df.withColumns(totals)


@dataclass(frozen=True)
class _ChunkedWindowOps(_WindowOps):
    """Window operations for chunked groups. Carry-in rows have null ``_serial`` and sort first."""

    group: Sequence[str]
    piece_count: int

    def lag(self, df: DataFrame, column: str, name: str) -> DataFrame:
        carry_in = F.lag(max_by(column, "_serial")).over(self._pieces()).alias(column)
        return (
            super().lag(self._open(df, carry_in), column, name).dropna(subset="_serial")
        )

    def accumulate(
        self, df: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        preceding_chunks = self._pieces().rowsBetween(Window.unboundedPreceding, -1)
        carry_in = [
            agg_fn(agg_fn(name)).over(preceding_chunks).alias(name)
            for name, agg_fn in aggregates.items()
        ]
        return (
            super()
            .accumulate(self._open(df, *carry_in), aggregates)
            .dropna(subset="_serial")
        )

    def _pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_piece")

    def _open(self, df: DataFrame, *carry_in: Column) -> DataFrame:
        carry_in_rows = df.groupBy(*self.group, "_piece").agg(*carry_in)
        with_carry_in = df.unionByName(carry_in_rows, allowMissingColumns=True)
        # Hash partitioning would assign several chunks to some tasks and none to others.
        return with_carry_in.repartitionById(self.piece_count, "_piece")


def _apply_skew_safe_window(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    compute: Callable[[DataFrame, _WindowOps], DataFrame],
) -> DataFrame:
    regular_df, skewed_df = split_skewed_groups(df, group)
    result = compute(
        regular_df.select(*df.columns),
        _WindowOps(Window.partitionBy(*group).orderBy(*order)),
    )
    if skewed_df is None:
        return result
    # Checkpoint so that every downstream consumer sees the same sampled range boundaries.
    chunks = materialize(
        skewed_df.orderBy(*group, *order).selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _serial",
        )
    )
    chunk_window = Window.partitionBy(*group, "_piece").orderBy("_serial")
    ops = _ChunkedWindowOps(chunk_window, group, chunks.rdd.getNumPartitions())
    return result.unionByName(compute(chunks, ops).drop("_piece", "_serial"))
