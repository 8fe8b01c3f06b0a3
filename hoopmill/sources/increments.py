"""Merge an incremental batch into a large table while minimizing scans and shuffles."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from hoopmill.sources.key_filter import KeyFilter
from hoopmill.sources.scratch import stage
from hoopmill.sources.tables import Table

BUCKETS_SETTING = "spark.hoopmill.buckets"
_SHUFFLE_PARTITIONS_PER_BUCKET = 64

# A key has at most three ids or short labels, so a broadcast of this many stays under 100 MB.
MAX_BROADCAST_KEYS = 500_000
# Below this row count, the extra passes in ``merge_contested`` cost more than the shuffle saved.
MIN_SIFTED_ROWS = 100_000

Merge = Callable[[DataFrame, DataFrame], DataFrame]
# A (season, bucket) pair.
Partition = tuple[str, int]


@dataclass(frozen=True)
class LastWriteWins:
    """Declares that a merge fully replaces an older row with the key's latest incoming row.

    Attributes:
        order: Incoming columns that determine the latest row. The first becomes ``ingested_at``.
        agreeing: Columns that must be equal across all rows of a key for the rule to apply.
        together: Key columns to repartition by, co-locating similar rows for better compression.
    """

    order: Sequence[str]
    agreeing: Sequence[str] = ()
    together: Sequence[str] = ()


class KeyLookup:
    """Looks up keys in a larger table while keeping its non-matching rows out of the shuffle.

    Small key sets are broadcast directly, and larger ones as a Bloom filter. The table must have
    every key column with the same type. The keys are read several times, so they should be cheap
    to compute.
    """

    def __init__(self, keys: DataFrame, key_count: int | None = None):
        self._keys = keys
        self._digest = xxhash64(*keys.columns)
        self._are_few = (
            keys.count() if key_count is None else key_count
        ) <= MAX_BROADCAST_KEYS

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, plus possible false positives, without a shuffle."""
        return (
            self.matches(rows)
            if self._are_few
            else self._filter.candidates(rows, self._digest)
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded from :meth:`candidates`, without a shuffle."""
        if self._are_few:
            return self._join(rows, "broadcast", "left_anti")
        return self._filter.strangers(rows, self._digest)

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, with no false positives."""
        if self._are_few:
            return self._join(rows, "broadcast", "left_semi")
        return self._join(self.candidates(rows), "merge", "left_semi")

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter.of(self._keys, self._digest, checkpoint=True)

    def _join(self, rows: DataFrame, strategy: str, how: str) -> DataFrame:
        return rows.join(self._keys.hint(strategy), self._keys.columns, how).select(
            rows.columns
        )


class Increment:
    """A batch of incoming rows to match against a partitioned table on ``key``.

    The rows are counted eagerly and read again later, so they should be cheap to compute.

    Attributes:
        partitions: The partitions that the incoming rows belong to.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], table: Table, buckets: int):
        self._rows = rows
        self._key = list(key)
        self._table = table
        self._partition = ["season", bucket_column(table, buckets)]
        stats = rows.groupBy(*self._partition).agg(
            count("*"), F.min(key[0]), F.max(key[0])
        )
        stats = stats.collect()
        self.partitions = {(season, bucket) for season, bucket, *_ in stats}
        self._seasons = {season for season, _ in self.partitions}
        self._buckets = {bucket for _, bucket in self.partitions}
        self._count = sum(row[2] for row in stats)
        self._keys = KeyLookup(rows.select(_cast_columns(table, key)), self._count)
        # A range predicate lets Parquet min/max statistics skip files outside the batch's id range.
        bounds = [bound for row in stats for bound in row[3:] if bound is not None] or [
            None
        ]
        self._in_range = col(key[0]).between(min(bounds), max(bounds))

    def may_match(self, partition: Partition) -> bool:
        """Return whether a stored partition could contain one of the incoming keys."""
        season, bucket = partition
        return (season in self._seasons or "season" not in self._key) and (
            bucket in self._buckets or self._table.bucket_by not in self._key
        )

    def matches(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that match an incoming key."""
        return self._keys.matches(stored.filter(self._in_range))

    def matched_partitions(self, stored: DataFrame) -> set[Partition]:
        """Return the partitions that contain the rows from :meth:`matches`."""
        return set(
            map(
                tuple,
                self.matches(stored).select(*self._partition).distinct().collect(),
            )
        )

    def merge_into(
        self, stored: DataFrame, merge: Merge, rule: LastWriteWins | None = None
    ) -> DataFrame:
        """Compute ``merge(stored, rows)``, shuffling only the stored rows that may match."""
        if rule is not None and self._count >= MIN_SIFTED_ROWS:
            merge = partial(merge_contested, table=self._table, merge=merge, rule=rule)
        merged = merge(self._keys.candidates(stored), self._rows).select(stored.columns)
        return merged.unionByName(self._keys.others(stored))


def merge_into_source_copy(
    source: DataFrame, rows: DataFrame, table: Table, merge: Merge
) -> DataFrame:
    """Compute ``merge(source, rows)`` for a table being imported, which may have duplicate keys.

    Source rows whose key is unique across both inputs bypass the merge's shuffle.
    """
    digest = xxhash64(*_cast_columns(table, table.key))
    conflict_filter = KeyFilter.of(
        _find_duplicate_keys(source, digest).union(rows.select(digest)), "digest"
    )
    merged = merge(conflict_filter.candidates(source, digest), rows).select(
        source.columns
    )
    return merged.unionByName(conflict_filter.strangers(source, digest))


def merge_contested(
    stored: DataFrame, rows: DataFrame, table: Table, merge: Merge, rule: LastWriteWins
) -> DataFrame:
    """Compute ``merge(stored, rows)``, shuffling full rows only for keys ``rule`` cannot resolve.

    For all other keys, the latest row is identified from the key and ordering columns, then
    selected at scan time with a Bloom filter. A false positive appears as a duplicate of its key's
    latest row, which routes that key through ``merge`` too. Both inputs are read several times.
    """
    key_columns = _cast_columns(table, table.key)
    digest = xxhash64(*key_columns)
    version_digest = xxhash64(*key_columns, *rule.order)
    filter_digest = (
        when(col("is_settled"), version_digest).otherwise(digest).alias("digest")
    )
    resolutions = stage(
        _resolve_latest_per_key(stored, rows, table, rule).select(
            "is_settled", filter_digest
        ),
        "verdicts",
    )
    latest_rows = KeyFilter.of(resolutions.filter("is_settled"), "digest").candidates(
        rows, version_digest
    )
    unresolved_keys = resolutions.filter("NOT is_settled").select("digest")
    conflict_filter = KeyFilter.of(
        unresolved_keys.union(_find_duplicate_keys(latest_rows, digest)), "digest"
    )
    merged = merge(
        conflict_filter.candidates(stored, digest),
        conflict_filter.candidates(rows, digest),
    )
    resolved = conflict_filter.strangers(latest_rows, digest).withColumn(
        "ingested_at", col(rule.order[0])
    )
    return merged.select(stored.columns).unionByName(resolved.select(stored.columns))


def get_bucket_count(spark: SparkSession, table: Table) -> int:
    """Return the buckets per season for a full table write, fixed until the next full write."""
    if table.bucket_by is None:
        return 1
    default = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _SHUFFLE_PARTITIONS_PER_BUCKET
    )
    return max(1, int(spark.conf.get(BUCKETS_SETTING, str(default))))


def bucket_column(table: Table, buckets: int) -> Column:
    """Return an expression that assigns each row to its hash bucket."""
    if buckets == 1:
        return lit(0).alias("bucket")
    return expr(f"pmod(xxhash64(bigint({table.bucket_by})), {buckets:d}) AS bucket")


def is_in_seasons(seasons: Collection[str]) -> Column:
    """Return a predicate that matches rows in any of the given seasons."""
    if isinstance(seasons, str):
        raise TypeError(f"seasons is a list of labels, such as [{seasons!r}]")
    return col("season").isin(list(seasons))


def filter_seasons(rows: DataFrame, seasons: Collection[str] | None) -> DataFrame:
    """Filter rows to the given seasons, or return all rows if ``seasons`` is None."""
    return rows if seasons is None else rows.filter(is_in_seasons(seasons))


def list_seasons(rows: DataFrame) -> list[str]:
    """Return the sorted distinct season labels. There is only one per year to collect."""
    return sorted(row.season for row in rows.select("season").distinct().collect())


def _resolve_latest_per_key(
    stored: DataFrame, rows: DataFrame, table: Table, rule: LastWriteWins
) -> DataFrame:
    """Return each key's latest incoming order values, with ``is_settled`` if ``rule`` applies."""
    compare_columns = _cast_columns(table, (*table.key, *rule.agreeing))
    versions = stored.select(
        *compare_columns, col("ingested_at").alias("stored_at")
    ).unionByName(
        rows.select(*compare_columns, struct(*rule.order).alias("new")),
        allowMissingColumns=True,
    )
    if rule.together:
        versions = versions.repartition(*rule.together)
    stored_count = "count_if(new IS NULL)"
    stored_is_older = f"max(stored_at) < max(new).{rule.order[0]}"
    conditions = [f"({stored_count} = 0 OR {stored_count} = 1 AND {stored_is_older})"]
    conditions += [f"{name} IS NOT NULL" for name in table.key]
    if rule.agreeing:
        invariant_struct = f"struct({', '.join(rule.agreeing)})"
        conditions.append(f"min({invariant_struct}) = max({invariant_struct})")
    is_settled = expr(f"({' AND '.join(conditions)}) IS TRUE AS is_settled")
    resolutions = versions.groupBy(*table.key).agg(
        expr("max(new) AS latest"), is_settled
    )
    return resolutions.select(*table.key, "latest.*", "is_settled")


def _find_duplicate_keys(rows: DataFrame, digest: Column) -> DataFrame:
    counts = rows.groupBy(digest.alias("digest")).count()
    return stage(counts.filter("count > 1").drop("count"), "repeated")


def _cast_columns(table: Table, names: Sequence[str]) -> list[Column]:
    return [col(name).cast(table.columns[name]) for name in names]
