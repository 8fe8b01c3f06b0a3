"""Exact deduplication by looking documents up in a perfect-hash index of a historical corpus.

The index has one row per shard of a few thousand distinct SHA-256 digests. Each row holds a minimal
perfect hash and, per slot, the full digest and the id of the canonical document (the ``winner``).
The index is an ordinary table, so it can be built once, stored, and reused for later batches.

A lookup matches only if the slot holds the document's digest and the canonical document's text is
byte-identical. Unmatched documents are not in the history and are deduplicated among themselves.
Only duplicate and canonical texts are shuffled; a Bloom filter drops the others at the scan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from hoopmill.llm.arrays import unpack_binary_array
from hoopmill.llm.corpus import (
    deduplicate_by_key,
    row_key,
    row_tag,
    estimate_shard_count,
    select_texts,
    sanitize_text,
)
from hoopmill.llm.key_filter import KeyFilter
from hoopmill.llm.perfect_hash import PerfectHash, build_perfect_hash
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import stage

_INDEX_SCHEMA = (
    "shard long, level_sizes array<long>, bits binary, digests binary, winners binary"
)
_LOOKUP_SCHEMA = "doc_id long, tag long, digest binary, winner long"


def build_index(history: DataFrame, keys_per_shard: int = 8192) -> DataFrame:
    """Build a digest index that maps each distinct text to its largest id, skipping null ids."""
    return _build_digest_index(_compute_digests(history), keys_per_shard)


def find_duplicates(
    docs: DataFrame,
    history: DataFrame | None = None,
    index: DataFrame | None = None,
    keys_per_shard: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` per row.

    A text that occurs in ``history`` resolves to its canonical document there; for other duplicate
    texts, the row with the largest id is kept. ``index`` is the stored :func:`build_index` output
    for that history. Without a history, all rows are looked up against the documents in the upper
    half of the id range, which take precedence over the rest. ``group_size`` is the number of rows
    in ``docs`` with the same text.

    Null text is treated as empty. A row with a null id is kept only if no row with the same text
    has an id. Duplicate rows are all returned and counted, and get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    if index is not None and history is None:
        raise ValueError("an index needs its history, which holds the winners' texts")
    # Materialize so that the generated row numbers are stable across tasks that re-read them.
    digests = stage(
        _compute_digests(docs).withColumn("number", monotonically_increasing_id()),
        "digests",
    )
    if history is None:
        min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        in_upper_half = col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2
        history = select_texts(docs).filter(in_upper_half)
        index = _build_digest_index(digests.filter(in_upper_half), keys_per_shard)
    elif index is None:
        index = build_index(history, keys_per_shard)

    lookups = stage(_look_up_winners(digests, index, keys_per_shard), "lookups")
    false_matches = _find_false_matches(lookups, docs, history).withColumn(
        "refuted", lit(True)
    )
    groups = aggregate_with_separate_shuffle(
        lookups,
        ["digest"],
        count("*").alias("group_size"),
        F.max("doc_id").alias("largest"),
    ).join(false_matches, "digest", "left")
    keep_id = coalesce(when(col("refuted").isNull(), col("winner")), "largest")
    return lookups.join(stage(groups, "groups"), "digest").select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def drop_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicates = find_duplicates(docs, history, index).filter("NOT kept")
    duplicate_keys = stage(
        duplicates.select(struct("doc_id", "digest").alias("key")).distinct(), "copies"
    )
    key = struct(col("doc_id").cast("long").alias("doc_id"), _digest(sanitize_text()))
    rows = deduplicate_by_key(docs, key)
    id_filter = KeyFilter.of(duplicate_keys, "key.doc_id")
    retained_candidates = id_filter.candidates(rows, "row.doc_id").join(
        duplicate_keys, "key", "left_anti"
    )
    return (
        id_filter.strangers(rows, "row.doc_id")
        .unionByName(retained_candidates)
        .select("row.*")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", row_tag().alias("tag"), _digest(col("text"))
    )


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_shards))


def _keys(rows: pa.Table) -> np.ndarray:
    return unpack_binary_array(rows["digest"])[0].view("<u8").reshape(-1, 4)


def _build_digest_index(digests: DataFrame, keys_per_shard: int) -> DataFrame:
    def build_shard_index(rows: pa.Table) -> pa.Table:
        keys = _keys(rows)
        perfect_hash = build_perfect_hash(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits],
                "digests": [keys[slot_order].tobytes()],
                "winners": [
                    rows["winner"].to_numpy()[slot_order].astype("<i8").tobytes()
                ],
            }
        )

    digests_with_id = digests.filter("doc_id IS NOT NULL")
    num_shards = estimate_shard_count(digests_with_id, lit(1), keys_per_shard)
    winners = digests_with_id.groupBy("digest").agg(F.max("doc_id").alias("winner"))
    by_shard = winners.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
    index = by_shard.applyInArrow(build_shard_index, _INDEX_SCHEMA).withColumn(
        "shards", lit(num_shards)
    )
    return stage(index, "index")


def _look_up_winners(
    digests: DataFrame, index: DataFrame, rows_per_group: int
) -> DataFrame:
    """Add the ``winner`` id for each row's digest, or null if the digest is not in the index.

    To handle skew, such as from a heavily duplicated text, lookups are salted and hot index shards
    are replicated across several tasks.
    """

    def probe(rows: pa.Table, shard: pa.Table) -> pa.Table:
        keys = _keys(rows)
        winners = pa.nulls(len(rows), pa.int64())
        for entry in shard.to_pylist():
            slots = PerfectHash(entry["level_sizes"], entry["bits"]).slots(keys)
            stored_keys = np.frombuffer(entry["digests"], "<u8").reshape(-1, 4)[slots]
            is_miss = (stored_keys != keys).any(axis=1)
            winners = pa.array(
                np.frombuffer(entry["winners"], "<i8")[slots], mask=is_miss
            )
        return rows.select(["doc_id", "tag", "digest"]).append_column("winner", winners)

    rows = digests.withColumn(
        "shard", _shard_id(index.agg(F.max("shards")).first()[0] or 1)
    )
    salt_counts = aggregate_with_separate_shuffle(
        rows, ["shard"], ceil(count("*") / rows_per_group).alias("parts")
    )
    salted_rows = rows.join(salt_counts, "shard").withColumn(
        "part", pmod(xxhash64("number"), "parts")
    )
    replicated_index = index.join(salt_counts, "shard").withColumn(
        "part", explode(sequence(lit(0).cast("long"), col("parts") - 1))
    )
    cogrouped = salted_rows.groupBy("shard", "part").cogroup(
        replicated_index.drop("parts").groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(probe, _LOOKUP_SCHEMA)


def _find_false_matches(
    lookups: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the digests whose canonical text differs from that of a row it would replace.

    Duplicate and canonical texts are compared in an aggregation, so each task shuffles a given text
    only once.
    """
    matches = lookups.filter("winner IS NOT NULL AND winner IS DISTINCT FROM doc_id")
    matches = stage(matches.select(row_key(), "winner").distinct(), "claims")
    id_filter = KeyFilter.of(
        matches.selectExpr("explode(array(key.doc_id, winner)) AS doc_id"), "doc_id"
    )
    candidates = id_filter.candidates(select_texts(docs), "doc_id")
    candidates = candidates.withColumn("tag", row_tag()).select(row_key(), "text")
    duplicate_texts = candidates.join(matches, "key").select(
        "winner", "text", lit(False).alias("stored")
    )
    canonical_texts = (
        id_filter.candidates(select_texts(history), "doc_id")
        .withColumnRenamed("doc_id", "winner")
        .join(matches.select("winner").distinct(), "winner", "left_semi")
        .withColumn("stored", lit(True))
    )
    grouped = duplicate_texts.unionByName(canonical_texts).groupBy("winner", "text")
    unmatched = grouped.agg(F.max("stored").alias("stored")).filter("NOT stored")
    return unmatched.select(_digest(col("text"))).distinct()
