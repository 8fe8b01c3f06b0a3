"""Rank rows with a distributed least-significant-digit (LSD) radix sort.

The sort keys are range-compressed, concatenated into one unsigned integer and split into digits.
Each pass is a stable counting sort on one digit, least significant first. Rows are partitioned into
blocks by their current position, and each block builds a digit histogram. A row's new position is
the number of rows with a smaller digit, plus those with the same digit in earlier blocks, plus
those with the same digit earlier in its own block. After the last pass the positions are the ranks.

No sampling is needed, and blocks are ranges of positions rather than values. No task sorts more
than one block of equal keys, however skewed the keys are.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from hoopmill.llm.arrays import lengths_to_offsets
from hoopmill.sources.scratch import stage

# Bounds the histogram collected to the driver, which has one count per digit value.
MAX_DIGIT_BITS = 16


def rank_by_radix_sort(
    df: DataFrame,
    keys: Sequence[Column],
    digit_bits: int = MAX_DIGIT_BITS,
    block_rows: int = 1 << 22,
) -> DataFrame:
    """Return each row as a ``row`` struct with its 1-based ``rank`` by ascending ``keys``.

    Keys are integers of up to 64 bits, most significant first, and nulls sort last. The sort is
    stable: ties keep their input order. Empty input produces empty output.
    """
    if not 1 <= digit_bits <= MAX_DIGIT_BITS:
        raise ValueError(f"digit_bits must be from 1 to {MAX_DIGIT_BITS}")
    key_parts = [part for key in keys for part in (key.isNull(), coalesce(key, lit(0)))]
    fields = {f"field_{i}": part.cast("long") for i, part in enumerate(key_parts)}
    keyed = df.select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("position"),
        *[value.alias(name) for name, value in fields.items()],
    )
    staged = stage(keyed, "unsorted")

    num_rows, *bounds = staged.agg(
        count("*"), *[array(F.min(name), F.max(name)) for name in fields]
    ).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(block_rows, num_rows // num_partitions + 1)
    unsigned_keys = [
        _to_unsigned_key(name, low or 0, high or 0)
        for name, (low, high) in zip(fields, bounds)
    ]
    *lower_digits, highest_digit = _split_into_digits(unsigned_keys, digit_bits)
    for digit in lower_digits:
        staged = stage(counting_sort_pass(staged, digit, block_rows), "sorted")
    return counting_sort_pass(staged, highest_digit, block_rows).selectExpr(
        "row", "position + 1 AS rank"
    )


def counting_sort_pass(df: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Replace each row's ``position`` with its 0-based index in a stable sort by ``digit``.

    Positions must be unique but may have gaps. The input is scanned three times.
    """
    bucketed = df.withColumns(
        {"digit": digit, "block": expr(f"position DIV {block_rows:d}")}
    )
    histogram = bucketed.groupBy("digit").count().toArrow().sort_by("digit")
    starts = lengths_to_offsets(histogram["count"].to_numpy())[:-1]
    digit_offsets = pa.table({"digit": histogram["digit"], "lower": starts})

    prior_count = F.sum("count").over(
        Window.partitionBy("digit").orderBy("block")
    ) - col("count")
    offsets = (
        bucketed.groupBy("block", "digit")
        .count()
        .join(broadcast(df.sparkSession.createDataFrame(digit_offsets)), "digit")
        .select("block", "digit", (col("lower") + prior_count).alias("offset"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("block", "digit").orderBy("position")) - 1
    )
    return (
        bucketed.withColumn("before", local_rank)
        .join(offsets, ["block", "digit"])
        .withColumn("position", col("offset") + col("before"))
        .select(df.columns)
    )


def _to_unsigned_key(name: str, low: int, high: int) -> tuple[Column, int]:
    """Return an order-preserving unsigned encoding of a column, and its bit width."""
    if high - low >= 2**63:
        return col(name).bitwiseXOR(-(2**63)), 64
    return col(name) - low, (high - low).bit_length()


def _split_into_digits(
    fields: Sequence[tuple[Column, int]], digit_bits: int
) -> list[Column]:
    """Split the concatenated fields into the fewest equal-width digits, least significant first."""
    total_bits = sum(bits for _, bits in fields)
    num_passes = max(1, -(-total_bits // digit_bits))
    width = -(-total_bits // num_passes)

    def extract_digit(first_bit: int) -> Column:
        parts, shift = [lit(0).cast("long")], -first_bit
        for value, bits in reversed(fields):
            if 0 <= shift < width and bits:
                parts.append(shiftleft(value, shift))
            elif 0 < -shift < bits:
                parts.append(shiftrightunsigned(value, -shift))
            shift += bits
        return reduce(lambda left, right: left.bitwiseOR(right), parts).bitwiseAND(
            2**width - 1
        )

    return [extract_digit(i * width) for i in range(num_passes)]
