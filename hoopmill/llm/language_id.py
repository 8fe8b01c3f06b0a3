"""Language identification for mixed-language documents.

Training counts the hashed byte n-grams of each language. A word's likelihood in a language is
computed from its n-grams, and each document is modelled as a mixture of languages over its words.
Expectation-maximisation (EM) estimates the proportions. Languages are then added in descending
order of share, the proportions are refitted for each set, and the set with the best penalised
likelihood is reported. A background component accounts for words that match no trained language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from hoopmill.llm.arrays import (
    unpack_binary_array,
    byte_windows,
    distinct,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    iter_text_slices,
)
from hoopmill.llm.corpus import select_texts, sanitize_text
from hoopmill.llm.words import split_words
from hoopmill.sources.scratch import stage

UNDETERMINED = "und"

MODEL_BYTES_SETTING = "spark.hoopmill.maxLanguageModelBytes"
DEFAULT_MODEL_BYTES = 256 << 20

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_MASS = 0.1
# Any word may be a proper noun or a loanword, so no single word should rule out a language.
_MIN_LIKELIHOOD_RATIO = 1e-3
# EM stops once the log-likelihood cannot improve by more than this many nats per word.
_TOLERANCE = 1e-4
_BYTES_PER_NGRAM = 8
_LANGUAGE_BATCH_SIZE = 64
_SLICE_BYTES = 2 << 20
_PREDICTION_SCHEMA = (
    "lang string, score double, languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse n-gram statistics for each language, most frequent language first.

    ``offsets`` delimits each language's n-gram ``buckets`` and their ``log_odds`` against the
    background.
    """

    languages: list[str]
    offsets: np.ndarray
    buckets: np.ndarray
    log_odds: np.ndarray

    def tables(self) -> Iterator[np.ndarray]:
        """Yield each language's dense log-odds table, with 0 for the trailing sentinel bucket.

        The same array is reused for every language.
        """
        table = np.append(np.full(_BUCKETS, np.log(_UNSEEN_MASS)), 0).astype(np.float32)
        for language_slice in map(slice, self.offsets, self.offsets[1:]):
            table[self.buckets[language_slice]] = self.log_odds[language_slice]
            yield table
            table[self.buckets[language_slice]] = np.log(_UNSEEN_MASS)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Any number of labels is supported; labels whose texts contain no letters are skipped. The model
    takes eight bytes per n-gram per label, so at most a megabyte per label, and is sent to every
    executor. Its size is checked before it is collected, and ``ValueError`` is raised if it exceeds
    ``spark.hoopmill.maxLanguageModelBytes``.
    """
    training_rows = labelled.select(
        col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    training_rows = training_rows.filter("lang IS NOT NULL")
    ngram_counts = training_rows.mapInArrow(
        _count_ngrams, "lang string, bucket int, n long"
    )
    ngram_counts = stage(
        ngram_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "ngrams"
    )
    max_bytes = int(
        labelled.sparkSession.conf.get(MODEL_BYTES_SETTING, str(DEFAULT_MODEL_BYTES))
    )
    if (size := ngram_counts.count() * _BYTES_PER_NGRAM) > max_bytes:
        raise ValueError(
            f"the model takes {size} bytes, more than {MODEL_BYTES_SETTING} allows"
        )

    language_counts = (
        ngram_counts.groupBy("lang")
        .agg(
            F.sum("n").alias("total"),
            collect_list(struct("bucket", "n")).alias("ngrams"),
        )
        .toArrow()
        .sort_by([("total", "descending"), ("lang", "ascending")])
    )
    ngrams, offsets = unpack_list_array(language_counts["ngrams"])
    buckets, bucket_counts = (field.to_numpy() for field in ngrams.flatten())
    frequencies = bucket_counts / np.repeat(
        language_counts["total"].to_numpy(), np.diff(offsets)
    )
    log_odds = np.log(
        (1 - _UNSEEN_MASS) * _BUCKETS * frequencies + _UNSEEN_MASS
    ).astype(np.float32)
    return LanguageModel(
        language_counts["lang"].to_pylist(), offsets, buckets, log_odds
    )


def language_mixture(
    text: Column | str,
    model: LanguageModel,
    max_mixed: int | None = None,
    penalty: float = 3.0,
) -> Column:
    """Return a struct of the primary ``lang``, its share of words as ``score``, and ``languages``.

    Each mixture component is penalised by ``penalty * log(1 + words)``. The number of components is
    unlimited unless ``max_mixed`` is set.

    ``languages`` lists the detected languages in descending order of share. A text with no letters,
    or any text if the model is empty, is ``und`` with score 0. A text assigned entirely to the
    background gets the closest language with score 0. Ties are broken in favour of the language
    with more training text, then by name.
    """
    slice_bytes = min(_SLICE_BYTES, 8 * _SLICE_BYTES // (len(model.languages) + 1))

    @arrow_udf(_PREDICTION_SCHEMA)
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for row_slice in iter_text_slices(strings, slice_bytes):
                yield predict(strings[row_slice], model, max_mixed, penalty)

    # Mark as nondeterministic so Spark does not run the UDF for a filter and again for a projection.
    return infer.asNondeterministic()(sanitize_text(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``languages`` using :func:`language_mixture`.

    Each row is classified independently from its full text, without a shuffle. Null and duplicate
    ids are passed through, and null text is ``und``. Other columns are ignored, and empty input
    produces empty output.
    """
    predictions = select_texts(docs).select(
        "doc_id", language_mixture("text", model).alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "found.lang AS lang_pred", "found.score", "found.languages"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.3
) -> DataFrame:
    """Return the rows where a trained language's share exceeds ``min_share``, with all columns.

    Rows with null text or no letters are dropped. Duplicate rows are evaluated independently.
    """
    return docs.filter(language_mixture("text", model)["score"] > min_share)


def predict(
    strings: pa.Array, model: LanguageModel, max_mixed: int | None, penalty: float
) -> pa.Array:
    """Compute :func:`language_mixture` for a batch of strings."""
    words, offsets = split_words(strings)
    vocabulary, vocabulary_indices = distinct(words)
    normalized_words = _normalize_words(vocabulary)
    is_informative = (pc.binary_length(normalized_words).to_numpy() > 1).take(
        vocabulary_indices
    ) & bool(model.languages)
    word_counts = row_sums(is_informative, offsets)
    likelihoods = _word_likelihoods(normalized_words, model).take(
        vocabulary_indices[is_informative], axis=1
    )

    has_words = word_counts > 0
    shares = np.zeros((len(strings), len(model.languages)))
    primary_language = np.full(len(strings), len(model.languages))
    if has_words.any():
        best_mixture, full_mixture = _choose_mixtures(
            likelihoods, word_counts[has_words], max_mixed, penalty
        )
        shares[has_words] = best_mixture[:-1].T.astype(np.float64).round(4)
        primary_language[has_words] = np.where(
            best_mixture[:-1].any(axis=0), best_mixture[:-1], full_mixture[:-1]
        ).argmax(0)

    names = pa.array([*model.languages, UNDETERMINED])
    row, language = np.nonzero(shares)
    language = language[np.lexsort((-shares[row, language], row))]
    language_fields = [names.take(language), pa.array(shares[row, language])]
    languages = build_list_array(
        pa.StructArray.from_arrays(language_fields, ["lang", "share"]),
        lengths_to_offsets(np.count_nonzero(shares, axis=1)),
    )
    fields = [
        names.take(primary_language),
        pa.array(shares.max(axis=1, initial=0)),
        languages,
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "languages"])


def _choose_mixtures(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    max_mixed: int | None,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's proportions over its best component set, and over all components."""
    uniform_weights = np.ones((len(likelihoods), len(word_counts)), np.float32)
    full_mixture, _, upper_bounds = _fit_proportions(
        likelihoods, word_counts, uniform_weights
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    component_penalty = penalty * np.log1p(word_counts)
    starts = lengths_to_offsets(word_counts)[:-1]

    best_mixture, best_scores, _ = _fit_proportions(
        likelihoods, word_counts, uniform_weights * (ranks == 0)
    )
    for num_extra in range(len(likelihoods))[1:max_mixed]:
        active = np.flatnonzero(
            upper_bounds - num_extra * component_penalty > best_scores
        )
        if len(active) == 0:
            break
        active_likelihoods = likelihoods.take(
            concat_ranges(starts[active], word_counts[active]), axis=1
        )
        initial_weights = (
            (full_mixture + np.float32(_TOLERANCE)) * (ranks <= num_extra)
        )[:, active]
        proportions, scores, _ = _fit_proportions(
            active_likelihoods, word_counts[active], initial_weights
        )
        scores -= num_extra * component_penalty[active]
        improved = scores > best_scores[active]
        best_mixture[:, active[improved]] = proportions[:, improved]
        best_scores[active[improved]] = scores[improved]
    return best_mixture, full_mixture


def _fit_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit mixture proportions by EM over the components that are nonzero in ``initial_weights``.

    Returns the proportions, their log-likelihood, and an upper bound on it. The log-likelihood is
    concave in the proportions, so its largest partial derivative bounds the optimum. Each document
    is iterated until it is within the tolerance of that bound.
    """
    proportions = initial_weights / initial_weights.sum(axis=0)
    active = np.arange(len(word_counts))
    log_likelihoods, upper_bounds = np.zeros((2, len(word_counts)))
    while len(active):
        offsets, current = lengths_to_offsets(word_counts), proportions[:, active]
        mixture_likelihoods = sum(
            np.repeat(share, word_counts) * row
            for share, row in zip(current, likelihoods)
        )
        gradients = (
            row_sums(likelihoods / mixture_likelihoods, offsets, np.float32)
            / word_counts
        )
        gaps = np.log((gradients * (current > 0)).max(axis=0))
        unconverged = gaps > _TOLERANCE
        proportions[:, active[unconverged]] = (current * gradients)[:, unconverged]
        if not unconverged.all():
            log_likelihoods[active] = row_sums(
                np.log(mixture_likelihoods), offsets, np.float64
            )
            upper_bounds[active] = log_likelihoods[active] + word_counts * gaps
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active, word_counts = active[unconverged], word_counts[unconverged]
    return proportions, log_likelihoods, upper_bounds


def _word_likelihoods(normalized_words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language, then the background, relative to its maximum."""
    buckets, offsets = _ngram_buckets(normalized_words)
    log_odds = np.zeros((len(model.languages) + 1, len(normalized_words)), np.float32)
    for language, table in enumerate(model.tables()):
        log_odds[language] = row_sums(
            sum(map(table.take, buckets)), offsets, np.float32
        )
    # The n-grams overlap, so a plain sum would count each byte's evidence several times.
    log_odds /= len(_NGRAM_LENGTHS)
    return np.exp(log_odds - log_odds.max(axis=0)) + np.float32(_MIN_LIKELIHOOD_RATIO)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word, pad it with spaces, and collapse runs of non-letters to one space."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    return pc.replace_substring_regex(padded, r"[^\pL\pM]\PL*", " ")


def _ngram_buckets(normalized_words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram at each byte for each n-gram length, and the word offsets.

    N-grams that run past the end of a word map to a sentinel bucket, as does the space unigram,
    which occurs in every word.
    """
    data, offsets = unpack_binary_array(normalized_words)
    windows = byte_windows(data, ">u4")[:-1].astype(np.uint32)
    buckets = []
    for length in _NGRAM_LENGTHS:
        hashes = (windows >> 8 * (4 - length)) * np.uint32(0x9E3779B1) >> (
            32 - _BUCKET_BITS
        )
        for bytes_from_end in range(1, length):
            hashes[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])] = _BUCKETS
        buckets.append(hashes.astype(np.int64))
    buckets[0][data == ord(" ")] = _BUCKETS
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS + 1))
    for batch in batches:
        for language in batch["lang"].unique():
            strings = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_text_slices(strings, 2 * _SLICE_BYTES):
                vocabulary, word_counts = pc.value_counts(
                    split_words(strings[row_slice])[0]
                ).flatten()
                buckets, offsets = _ngram_buckets(_normalize_words(vocabulary))
                weights = np.repeat(
                    word_counts.to_numpy().astype(np.float64), np.diff(offsets)
                )
                for bucket_ids in buckets:
                    totals[language.as_py()] += np.bincount(
                        bucket_ids, weights, _BUCKETS + 1
                    )
            if len(totals) >= _LANGUAGE_BATCH_SIZE:
                yield from _flush_counts(totals)
    yield from _flush_counts(totals)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        language, counts = totals.popitem()
        nonzero_buckets = np.flatnonzero(counts[:_BUCKETS]).astype(np.int32)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "n"])
