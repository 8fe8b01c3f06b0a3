"""Score documents by their likelihood under a language model trained on the corpus.

A text is tokenized into its ASCII-lowercased words plus one end token. The model is a context mixer
over the bytes of those tokens; a unigram model of the same tokens serves as a baseline. Every word
and context in the training texts is counted exactly, in a table that grows with the corpus. Texts
are scored in bundles, and each bundle looks up its distinct words and rare contexts in that table
once. The most frequent contexts are broadcast instead.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from hoopmill.llm.arrays import (
    distinct,
    unpack_list_array,
    factorize_keys,
    row_sums,
    run_offsets,
    small_batches,
)
from hoopmill.llm.context_counts import FAN_OUT, SHARD_KEYS, CorpusCounts, count_corpus
from hoopmill.llm.context_mixing import (
    encode_byte_events,
    iter_grams_by_predictor,
    compute_text_bits,
)
from hoopmill.llm.corpus import select_texts
from hoopmill.llm.count_packets import (
    PACKET_SCHEMA,
    Counts,
    iter_rows,
    join_stream,
    split_stream,
)
from hoopmill.llm.mixer_fitting import fit_mixer
from hoopmill.sources.scratch import stage

_WAVE_BUNDLES_PER_CORE = 4
_BUNDLES_SCHEMA = (
    "doc_ids array<long>, n_tokens array<long>, n_bytes array<long>, stream binary"
)
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, bits double, n_bytes long"


@dataclass(frozen=True)
class CorpusModel:
    """A trained model: word and context counts, the most frequent n-grams, and mixer weights."""

    counts: CorpusCounts
    common_grams: Broadcast
    weights: np.ndarray


def train_model(
    docs: DataFrame,
    common_grams: int = 1 << 20,
    slice_bytes: int = 8 << 20,
    shard_keys: int = SHARD_KEYS,
    fan_out: int = FAN_OUT,
) -> CorpusModel:
    """Train a model on the full texts of ``docs``, fitting the mixer weights to every byte.

    Up to ``common_grams`` (context, byte) pairs, about 24 bytes each, are broadcast to executors.
    A task counts ``slice_bytes`` of text at a time and writes to at most ``fan_out`` shards, each
    of which ends up with about ``shard_keys`` counts. None of these four settings affects scores.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for batch in small_batches(batches, "text", slice_bytes):
            yield from _count_slices(batch["text"], slice_bytes)

    texts = select_texts(docs).select("text")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    counts = count_corpus(
        texts, count_batches, total_bytes // slice_bytes + 1, shard_keys, fan_out
    )
    grams_broadcast = docs.sparkSession.sparkContext.broadcast(
        counts.commonest(common_grams)
    )
    return CorpusModel(counts, grams_broadcast, fit_mixer(counts))


def score_documents(
    docs: DataFrame, model: CorpusModel, bundle_bytes: int = 4 << 20
) -> DataFrame:
    """Compute each row's ``score`` (log10 probability under the mixer) and ``bits_per_byte``.

    The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and ``base_score`` (log10 probability under an add-one smoothed unigram
    model). A score depends only on the row's full text and the model, not on other rows or on
    ``bundle_bytes``. A text longer than that gets its own bundle and is processed in full.

    The model memorizes its training texts, junk included, so their scores do not indicate quality.
    To filter a corpus, score each fold with a model trained on the other folds.

    A null or empty text consists of just the end token. Null and duplicate ids are passed through,
    other columns are ignored, and empty input gives empty output. For a model trained on no text,
    every token is unknown.
    """
    lookup = model.counts.lookup
    grams_broadcast = model.common_grams
    weights = model.weights

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", bundle_bytes):
            words, word_offsets = _tokens(batch["text"])
            stream, offsets = join_stream(words)
            doc_fields = (
                batch["doc_id"],
                np.diff(word_offsets),
                np.diff(offsets[word_offsets]),
            )
            columns = [
                pa.ListArray.from_arrays([0, len(batch)], values)
                for values in doc_fields
            ]
            columns.append(pa.array([zstandard.compress(stream, 1)]))
            yield pa.record_batch(
                columns, names=["doc_ids", "n_tokens", "n_bytes", "stream"]
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words, events, _ = _unpack_bundle(row)
            events.sort()
            unique_events = events.take(run_offsets(events)[:-1])
            yield lookup.questions(
                unique_events, words.unique(), row["sender"], grams_broadcast.value
            )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        (row,) = bundle.to_pylist()
        words, events, text_offsets = _unpack_bundle(row)
        (words, word_codes), (events, event_codes) = distinct(words), factorize_keys(
            events
        )
        predictions = lookup.opinions(events, responses, grams_broadcast.value)
        word_counts = lookup.word_counts(words, responses)
        word_offsets = np.cumsum([0, *row["n_tokens"]])
        columns = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": row["n_tokens"],
            "n_known": row_sums((word_counts > 0).take(word_codes), word_offsets),
            "log_counts": row_sums(
                np.log10(word_counts + 1).take(word_codes), word_offsets, np.float64
            ),
            "bits": compute_text_bits(predictions, weights, event_codes, text_offsets),
            "n_bytes": row["n_bytes"],
        }
        return pa.table(columns)

    def score_wave(wave: DataFrame) -> DataFrame:
        responses = model.counts.answer(
            wave.mapInArrow(build_requests, PACKET_SCHEMA), wave.count()
        )
        cogrouped = wave.groupBy("sender").cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(score_bundle, _SCORES_SCHEMA)

    bundles = select_texts(docs).mapInArrow(pack_bundles, _BUNDLES_SCHEMA)
    bundles = stage(
        bundles.withColumn("sender", monotonically_increasing_id()), "bundles"
    )
    scored = _score_in_waves(bundles, score_wave)
    log_total = math.log10(model.counts.tokens + model.counts.vocabulary + 1)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(model.counts.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _score_in_waves(
    bundles: DataFrame, score_wave: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score the bundles in two sequential halves if each half can saturate the cluster.

    Lookup requests and responses take more disk space than the texts, and that space is freed once
    a half has been scored.
    """
    cores = bundles.sparkSession.sparkContext.defaultParallelism
    if bundles.count() < 2 * _WAVE_BUNDLES_PER_CORE * cores:
        return score_wave(bundles)
    in_first_wave = xxhash64("sender") < 0
    first_scores = stage(score_wave(bundles.filter(in_first_wave)), "scores")
    return first_scores.union(score_wave(bundles.filter(~in_first_wave)))


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end token is the empty string."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return unpack_list_array(
        pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    )


def _unpack_bundle(row: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a bundle's tokens, the encoded event for each byte, and per-text byte offsets."""
    stream = zstandard.decompress(row["stream"])
    text_offsets = np.cumsum([0, *row["n_bytes"]])
    events = encode_byte_events(
        np.frombuffer(stream, np.uint8), text_offsets, 0, len(stream)
    )
    return split_stream(stream), events, text_offsets


def _count_slices(texts: pa.Array, slice_bytes: int) -> Iterator[Counts]:
    """Yield n-gram and word counts. Only a single text over twice ``slice_bytes`` is split up."""
    tokens, token_offsets = _tokens(texts)
    data, offsets = join_stream(tokens)
    for start in range(0, len(data), 2 * slice_bytes):
        stop = start + 2 * slice_bytes
        events = encode_byte_events(data, offsets[token_offsets], start, stop)
        events.sort()
        runs = run_offsets(events)
        grams, spans = zip(
            *iter_grams_by_predictor(events.take(runs[:-1])), strict=True
        )
        gram_counts = np.concatenate([np.diff(runs.take(span)) for span in spans])
        token_start, token_stop = np.searchsorted(offsets, [start, stop])
        words, word_counts = tokens[token_start:token_stop].value_counts().flatten()
        yield Counts(np.concatenate(grams), words, gram_counts, word_counts.to_numpy())
