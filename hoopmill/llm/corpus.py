"""Shared helpers for reading a document table as ids and texts, regardless of its other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

_REPARTITION_BYTES_PER_CORE = 8 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_tag() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish texts whose id is null or duplicated."""
    return xxhash64("doc_id", "text")


def row_key() -> Column:
    """Combine ``doc_id`` and ``tag`` into a null-safe struct join key named ``key``."""
    return struct("doc_id", "tag").alias("key")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one full ``row`` struct per ``key``. The key must identify both id and text.

    Duplicates are combined before the shuffle. If all ids are unique, no text is shuffled.
    """
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    if select_texts(docs).groupBy("doc_id").count().filter("count > 1").count() == 0:
        return keyed_df
    tie_breaker = to_json(col("row").dropFields("text"))
    return keyed_df.groupBy("key").agg(min_by("row", tie_breaker).alias("row"))


def in_fold(modulus: int, remainder: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % modulus == remainder``. Null ids always match."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % modulus == remainder, lit(True))


def estimate_shard_count(df: DataFrame, size: Column, per_shard: int) -> int:
    """Return :func:`shard_count_for_total` for the sum of ``size`` over ``df``."""
    return shard_count_for_total(
        df.sparkSession, df.agg(F.sum(size)).first()[0] or 0, per_shard
    )


def shard_count_for_total(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return enough shards to keep the mean shard size within ``per_shard`` and use all cores."""
    return max(-(-total // per_shard), spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is small and has fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if (
        size_bytes <= num_cores * _REPARTITION_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
