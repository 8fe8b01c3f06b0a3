"""Importance resampling to select documents that resemble a target corpus.

Word n-grams are hashed into a fixed number of buckets. Bucket counts in the corpus and the target
give each bucket a log-probability ratio of target to corpus, in thousandths of a nat. Tasks look up
a whole batch of features in that array, and a document's weight is its mean log ratio. Adding
Gumbel noise and taking the top scores (Gumbel top-k) then gives a weighted sample without
replacement. The noise is derived from a hash of the id, so the sample is reproducible.

Texts are scanned twice and never shuffled. Only their scores go through the radix sort.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    sha2,
    struct,
    when,
    xxhash64,
)

from hoopmill.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    small_batches,
)
from hoopmill.llm.corpus import deduplicate_by_key, sanitize_text
from hoopmill.llm.key_filter import KeyFilter
from hoopmill.llm.radix_sort import rank_by_radix_sort
from hoopmill.llm.words import split_terms
from hoopmill.sources.scratch import stage

# Capped because the log ratios are sent to every task, at four bytes per bucket.
MAX_BUCKETS = 1 << 22

_WORD_CHARACTERS = string.ascii_lowercase + string.digits
_UNITS_PER_NAT = 1000
_SLICE_BYTES = 1 << 20
_LONG_FEATURE_BYTES = 48
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([n])) ^ zlib.crc32(b"\0") for n in range(256)], np.uint32
)
_WEIGHTS_SCHEMA = (
    "key struct<doc_id: long, tag: long>, n_words long, n_features long, weight long"
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed by CRC-32 modulo ``buckets``.

    A word is a sequence of digits, letters and non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"longest must be positive, and buckets from 1 to {MAX_BUCKETS}"
            )

    def of(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket ids of all n-grams and the per-text offsets, for each n-gram length."""
        words, offsets = split_terms(strings, _WORD_CHARACTERS)
        yield compute_crc32(words) % self.buckets, offsets
        for length in range(2, self.longest + 1):
            counts = (np.diff(offsets) - length + 1).clip(0)
            starts = concat_ranges(offsets[:-1], counts)
            parts = [words.take(starts + position) for position in range(length)]
            ngrams = pc.binary_join_element_wise(*parts, " ")
            yield compute_crc32(ngrams) % self.buckets, lengths_to_offsets(counts)


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` of the documents with at least ``min_words`` words.

    The sample size is rounded down. ``seed`` seeds the Gumbel noise.
    """

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank`` per row.

    ``target`` needs only a ``text`` column. Ranks start at 1 and are ordered by descending score,
    then ascending id. Null or empty text has no features and weight 0. A null id is hashed as an
    empty string for the noise and sorts last in ties. Duplicate rows are each counted and get
    consecutive ranks. An empty target favours rare buckets. Other columns are ignored, and empty
    input produces empty output.
    """
    ranked = _score_and_rank(docs, target, config, features)
    return ranked.select("key.doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the rows that :func:`rank_documents` samples, with all their columns.

    Rows with the same id and text are deduplicated to a single row. A Bloom filter on the sampled
    ids keeps nearly all other texts out of the join.
    """
    ranked = _score_and_rank(docs, target, config, features)
    sampled_keys = stage(ranked.filter("rank IS NOT NULL").select("key"), "drawn")
    candidates = KeyFilter.of(sampled_keys, "key.doc_id").candidates(docs, "doc_id")
    return (
        deduplicate_by_key(candidates, _key()).join(sampled_keys, "key").select("row.*")
    )


def compute_bucket_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, with add-one smoothing."""
    target_counts, corpus_counts = (
        _count_buckets(df, features) + 1 for df in (target, docs)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int32)


def kl_divergence_from_target(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) over the buckets, in nats.

    The reduction from the full corpus to a sample measures the sample's quality without training a
    model. The distributions use add-one smoothing, so only compare datasets with many features per
    bucket. Null texts and other columns are ignored, duplicate rows are each counted, and empty
    input is treated as a uniform distribution.
    """
    target_freqs, corpus_freqs = (
        _count_buckets(df, features) + 1 for df in (target, docs)
    )
    target_freqs = target_freqs / target_freqs.sum()
    corpus_freqs = corpus_freqs / corpus_freqs.sum()
    return float(target_freqs @ np.log(target_freqs / corpus_freqs))


def compute_crc32(strings: pa.Array) -> np.ndarray:
    """Compute each string's CRC-32, vectorized over short strings one byte position at a time."""
    data, offsets = unpack_binary_array(strings)
    lengths = np.diff(offsets).clip(max=_LONG_FEATURE_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    *cumulative_counts, _ = np.bincount(
        lengths, minlength=_LONG_FEATURE_BYTES + 1
    ).cumsum()
    short_rows, long_rows = np.split(order, cumulative_counts[-1:])

    starts = offsets.take(short_rows)
    states = np.full(len(short_rows), ~np.uint32(0))
    for position, first_active in enumerate(cumulative_counts):
        low_bytes = states[first_active:].astype(np.uint8) ^ data[position:].take(
            starts[first_active:]
        )
        states[first_active:] = _CRC_TABLE.take(low_bytes) ^ (
            states[first_active:] >> 8
        )
    checksums = np.empty(len(lengths), np.uint32)
    checksums[short_rows] = ~states
    checksums[long_rows] = [
        zlib.crc32(data[offsets[row] : offsets[row + 1]]) for row in long_rows
    ]
    return checksums


def _score_and_rank(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig,
    features: HashedNgramFeatures,
) -> DataFrame:
    weights = _weights(
        docs, compute_bucket_log_ratios(docs, target, features), features
    )
    scored = stage(
        weights.withColumn("score", col("weight") + _gumbel_noise(config.seed)),
        "scores",
    )
    is_eligible = col("n_words") >= config.min_words
    eligible = scored.filter(is_eligible)
    is_sampled = col("rank") <= eligible.count() * config.percent // 100
    return (
        rank_by_radix_sort(eligible, [-col("score"), col("key.doc_id")])
        .select("row.*", when(is_sampled, col("rank")).alias("rank"))
        .unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    )


def _count_buckets(df: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in small_batches(batches, "text", _SLICE_BYTES):
            for buckets, _ in features.of(batch["text"]):
                totals += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = df.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def _weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgramFeatures
) -> DataFrame:
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _SLICE_BYTES):
            ngrams = list(features.of(batch["text"]))
            counts = [np.diff(offsets) for _, offsets in ngrams]
            log_ratio_sums = sum(
                row_sums(log_ratios.take(buckets), offsets)
                for buckets, offsets in ngrams
            )
            columns = {
                "key": batch["key"],
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": log_ratio_sums // sum(counts).clip(1),
            }
            yield pa.record_batch(columns)

    return docs.select(_key().alias("key"), sanitize_text().alias("text")).mapInArrow(
        compute_weights, _WEIGHTS_SCHEMA
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    hash_input = concat_ws("", lit(f"{seed}:"), col("key.doc_id").cast("string"))
    uniform = (
        conv(sha2(hash_input, 256).substr(1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))


def _key() -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64(sanitize_text()).alias("tag"))
