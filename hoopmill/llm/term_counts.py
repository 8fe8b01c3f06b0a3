"""Count terms by language and source, using digests in place of strings until they are needed.

Tasks pre-aggregate one slice of texts at a time and emit fixed-width digests. The term strings are
shuffled separately, once per slice instead of once per source, and only the minimum and maximum are
kept for each digest. If those differ, the digest has a hash collision: only its terms are recounted
by string and assigned ids outside the digest range. The counts are therefore exact for any hash.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from hoopmill.llm.arrays import (
    LOW_32_MASK,
    distinct,
    offsets_to_row_indices,
    run_offsets,
    small_batches,
)
from hoopmill.llm.corpus import sanitize_text
from hoopmill.llm.words import hash_words, split_terms
from hoopmill.sources.scratch import stage

GROUP_KEYS = ["lang", "source"]

# Digests are non-negative, which reserves negative values as surrogate ids for colliding terms.
DIGEST_BITS = 63

_SLICE_BYTES = 16 << 20
_PARTIAL_COUNTS_SCHEMA = "lang string, source string, digest long, n int, documents int"


@dataclass(frozen=True)
class TermCounts:
    """Terms that meet their language's minimum document frequency, keyed by a unique ``digest``.

    Attributes:
        counts: Occurrences of each term per ``lang`` and ``source`` (``n``) and in the whole
            language (``lang_n``). ``is_first`` marks one row per term and language.
        spellings: Lookup table from ``digest`` to ``term``.
    """

    counts: DataFrame
    spellings: DataFrame


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    labels = [
        sanitize_text(col(name).cast("string")).alias(name) for name in GROUP_KEYS
    ]
    return docs.select(*labels, sanitize_text().alias("text"))


def count_terms(
    texts: DataFrame, min_documents: int, digest_bits: int = DIGEST_BITS
) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` rows of their language.

    ``texts`` is the output of :func:`select_labelled_texts`. A term is a run of letters and
    non-ASCII characters, with A to Z lowercased. Lowering ``digest_bits`` causes more collisions
    but does not change the counts.
    """
    if not 1 <= digest_bits <= DIGEST_BITS:
        raise ValueError(f"digest_bits must be from 1 to {DIGEST_BITS}")
    counts = stage(
        _aggregate_frequent_terms(
            _compute_partial_counts(texts, digest_bits), min_documents
        ),
        "counts",
    )
    digest_terms = stage(_resolve_digest_terms(texts, digest_bits), "spellings")
    term_lookup = digest_terms.filter("NOT collided").select("digest", "term")
    collisions = digest_terms.filter("collided").select("digest")
    if collisions.count() == 0:
        return TermCounts(counts, term_lookup)

    # Collisions only inflate document counts, so a digest below the threshold has no frequent term.
    collisions = stage(
        collisions.join(counts.filter("is_first"), "digest", "left_semi"), "collided"
    )
    colliding_counts = _compute_partial_counts(texts, digest_bits, spelled=True).join(
        collisions, "digest", "left_semi"
    )
    colliding_counts = stage(colliding_counts.drop("digest"), "tangled")
    surrogate_id = (-1 - monotonically_increasing_id()).alias("digest")
    surrogates = stage(
        colliding_counts.select("term").distinct().select(surrogate_id, "term"), "split"
    )
    recounted = stage(
        _aggregate_frequent_terms(
            colliding_counts.join(surrogates, "term").drop("term"), min_documents
        ),
        "counts",
    )
    return TermCounts(
        counts.join(collisions, "digest", "left_anti").unionByName(recounted),
        term_lookup.unionByName(surrogates),
    )


def _aggregate_frequent_terms(
    partial_counts: DataFrame, min_documents: int
) -> DataFrame:
    """Sum the partial counts. Even a common term has only one input row per slice and source."""
    source_window = Window.partitionBy("digest", "lang").orderBy("source")
    lang_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "lang_n": F.sum("n").over(lang_window),
        "documents": F.sum("documents").over(lang_window),
        "is_first": row_number().over(source_window) == 1,
    }
    return (
        partial_counts.repartition("digest")
        .groupBy("digest", *GROUP_KEYS)
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumns(totals)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _compute_partial_counts(
    texts: DataFrame, digest_bits: int, spelled: bool = False
) -> DataFrame:
    """Count occurrences and documents by slice, group and term; include ``term`` if ``spelled``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _SLICE_BYTES):
            batch = batch.sort_by([(name, "ascending") for name in GROUP_KEYS])
            vocabulary, term_idx, row_idx, term_freq, doc_freq = _count_slice_terms(
                batch
            )
            columns = {
                **{name: batch[name].take(row_idx) for name in GROUP_KEYS},
                "digest": _hash_terms(vocabulary, digest_bits).take(term_idx),
                "n": term_freq.astype(np.int32),
                "documents": doc_freq.astype(np.int32),
            }
            yield pa.record_batch(
                columns | ({"term": vocabulary.take(term_idx)} if spelled else {})
            )

    return texts.mapInArrow(
        count_partition,
        f"{_PARTIAL_COUNTS_SCHEMA}, term string" if spelled else _PARTIAL_COUNTS_SCHEMA,
    )


def _count_slice_terms(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the terms in a batch of texts that is sorted by group.

    Returns the vocabulary and, for each term and group, the term index, the index of one row in the
    group, the occurrence count and the document count.
    """
    terms, offsets = split_terms(batch["text"], string.ascii_lowercase)
    vocabulary, postings = distinct(terms)
    postings <<= 32
    postings |= offsets_to_row_indices(offsets)
    postings.sort()
    posting_offsets = run_offsets(postings)
    postings = postings.take(posting_offsets[:-1])
    term_idx = postings >> 32
    row_idx = postings & int(LOW_32_MASK)

    group_idx = offsets_to_row_indices(
        run_offsets(*[distinct(batch[name])[1] for name in GROUP_KEYS])
    )
    runs = run_offsets(term_idx, group_idx.take(row_idx))
    return (
        vocabulary,
        term_idx[runs[:-1]],
        row_idx[runs[:-1]],
        np.diff(posting_offsets[runs]),
        np.diff(runs),
    )


def _resolve_digest_terms(texts: DataFrame, digest_bits: int) -> DataFrame:
    """Return each digest's minimum ``term``, with ``collided`` set if another term shares it."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _SLICE_BYTES):
            terms = split_terms(batch["text"], string.ascii_lowercase)[0].unique()
            yield pa.record_batch(
                {"digest": _hash_terms(terms, digest_bits), "term": terms}
            )

    return (
        texts.select("text")
        .mapInArrow(extract_terms, "digest long, term string")
        .repartition("digest")
        .groupBy("digest")
        .agg(F.min("term").alias("least"), F.max("term").alias("greatest"))
        .selectExpr("digest", "least AS term", "least <> greatest AS collided")
    )


def _hash_terms(terms: pa.Array, bits: int) -> np.ndarray:
    return (hash_words(terms) >> (64 - bits)).view(np.int64)
