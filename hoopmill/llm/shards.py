"""Shard a corpus without skew from frequent texts, sources, ids or duplicate rows.

Rows are hash-partitioned on id and text, so only rows that match on both could skew a shard. Two
copies are enough to detect that a text repeats; the rest are excluded and reuse the same result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from hoopmill.llm.corpus import row_key, row_tag, shard_count_for_total, select_texts
from hoopmill.sources.scratch import stage

_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus whose ``rows`` hold at most two copies of any duplicate row.

    ``rows`` has ``doc_id``, ``text``, ``tag`` and ``shard``. ``piles`` has the ``key`` of each row
    that occurs more than twice in ``corpus``, or is None if there are no such hot keys.
    """

    rows: DataFrame
    count: int
    corpus: DataFrame
    piles: DataFrame | None

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand results for the sharded rows to every corpus row, by ``doc_id`` and ``tag``."""
        if self.piles is None:
            return results
        keyed = stage(results, "results").withColumn("key", row_key())
        hot_results = keyed.join(self.piles, "key", "left_semi").distinct()
        expanded = self.corpus.select(row_key()).join(hot_results, "key")
        return (
            keyed.join(self.piles, "key", "left_anti").unionByName(expanded).drop("key")
        )


def shard_documents(docs: DataFrame, shard_bytes: int) -> ShardedCorpus:
    """Hash-partition documents into shards of about ``shard_bytes``, after one counting pass."""
    corpus = select_texts(docs).withColumn("tag", row_tag())
    key_stats = corpus.groupBy(row_key()).agg(
        F.count("*").alias("copies"),
        (F.max(octet_length("text")) + _ROW_OVERHEAD_BYTES).alias("size"),
    )
    total_bytes, max_copies = key_stats.agg(
        expr("sum(least(copies, 2) * size)"), F.max("copies")
    ).first()

    rows, hot_keys = corpus, None
    if (max_copies or 0) > 2:
        hot_keys = stage(key_stats.filter("copies > 2").select("key"), "piles")
        key_matches = row_key() == col("key")
        hot_rows = stage(
            corpus.join(hot_keys, key_matches, "left_semi").distinct(), "repeated"
        )
        rows = (
            corpus.join(hot_keys, key_matches, "left_anti")
            .union(hot_rows)
            .union(hot_rows)
        )

    num_shards = shard_count_for_total(docs.sparkSession, total_bytes or 0, shard_bytes)
    shard = pmod(xxhash64("tag", "doc_id"), lit(num_shards))
    return ShardedCorpus(rows.withColumn("shard", shard), num_shards, corpus, hot_keys)
