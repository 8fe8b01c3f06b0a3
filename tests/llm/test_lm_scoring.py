"""Tests for the context-mixing language model and its unigram baseline scores."""

import math
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hoopmill.llm import context_counts, context_mixing, lm_scoring
from hoopmill.llm.arrays import lengths_to_offsets, factorize_keys
from hoopmill.llm.count_packets import Counts
from tests.builders import values
from tests.llm import corpora, plain
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows, random_text

SENTENCES = [
    "the cat sat on a mat",
    "a dog ran to the park",
    "my bird sang in its cage",
]


def generate_story(seed, num_sentences=30):
    return " ".join(random.Random(seed).choices(SENTENCES, k=num_sentences))


TRAINING_DOCS = [
    *EDGE_CASE_DOCS[:9],
    *((n, generate_story(n)) for n in range(100, 300)),
]


def events_of(text):
    return context_mixing.encode_byte_events(
        np.frombuffer(text, np.uint8), np.array([0]), 0, len(text)
    )


def to_byte_stream(text):
    return "".join(f"{token} " for token in (*plain.lowercase_words(text), "")).encode()


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.train_model(
        corpora.documents(spark, TRAINING_DOCS), common_grams=16
    )


def get_context_predictions(model, events):
    counts = model.counts
    requests = counts.lookup.questions(events, pa.array([], pa.string()), asker=0)
    requests = counts.table.sparkSession.createDataFrame(pa.table(requests))
    return counts.lookup.opinions(
        events, counts.answer(requests, askers=10_000).toArrow()
    )


def bits_of(model, *texts):
    events, event_indices = factorize_keys(np.concatenate(list(map(events_of, texts))))
    offsets = np.cumsum([0, *map(len, texts)])
    return context_mixing.compute_text_bits(
        get_context_predictions(model, events), model.weights, event_indices, offsets
    )


def decisions(code, stream):
    """Yield each byte's binary decisions as (per-predictor (context, node) pairs, bit)."""
    padded = b" " * 6 + stream
    for pos in range(6, len(padded)):
        leaf = 256 * code.trees[256 * padded[pos - 1] + padded[pos - 2]] + padded[pos]
        path = slice(code.starts[leaf], code.starts[leaf] + code.lengths[leaf])
        yield [
            ([(padded[pos - order : pos], node) for order in (2, 3, 4, 6)], bit)
            for node, bit in zip(code.nodes[path].tolist(), code.bits[path].tolist())
        ]


def reference_bits(code, training_counts, initial_weights, stream):
    """Return the stream's cost in bits, using a reference mixer that predicts P(1) bit by bit."""
    weights = initial_weights.tolist()
    corrections = defaultdict(float)
    pending_updates = []
    bits = 0
    for bytes_read, byte_decisions in enumerate(decisions(code, stream), start=1):
        for contexts, bit in byte_decisions:
            counts = [
                (training_counts[context, 0], training_counts[context, 1])
                for context in contexts
            ]
            logits = [math.log((ones + 0.4) / (zeros + 0.4)) for zeros, ones in counts]
            logits = [round(512 * min(12, max(-12, logit))) / 512 for logit in logits]
            confidence = [
                sum(sum(bit_counts) >= threshold for threshold in (1, 4, 32))
                for bit_counts in counts
            ]
            gate = 4 * confidence[3] + confidence[2]
            mixed_logit = min(
                12, max(-12, sum(w * x for w, x in zip(weights[gate], logits)))
            )
            probability = 1 / (
                1 + math.exp(-mixed_logit - corrections[round(mixed_logit)])
            )
            bits -= math.log2(probability if bit else 1 - probability)
            pending_updates.append(
                (gate, logits, round(mixed_logit), bit - probability)
            )
        while pending_updates and bytes_read % context_mixing.BLOCK_BYTES == 0:
            gate, logits, logit_bin, error = pending_updates.pop()
            step = context_mixing.LEARNING_RATE * error
            weights[gate] = [w + step * x for w, x in zip(weights[gate], logits)]
            corrections[logit_bin] += context_mixing.MAP_RATE * error
            corrections[-logit_bin] -= context_mixing.MAP_RATE * error
    return bits


def test_scores_match_reference_mixer_for_short_and_long_texts(documents, model):
    code = model.counts.lookup.code
    training_counts = Counter(
        (context, bit)
        for _, text in TRAINING_DOCS
        for byte_decisions in decisions(code, to_byte_stream(text))
        for contexts, bit in byte_decisions
        for context in contexts
    )
    rows = list(
        enumerate(
            [
                *(text for _, text in EDGE_CASE_DOCS[:6]),
                f"{random_text(8, 900)} {generate_story(8, 1500)}",
            ]
        )
    )
    assert len(rows[-1][1]) > 1 << 15
    result = lm_scoring.score_documents(documents(rows), model, bundle_bytes=500)
    expected = [
        reference_bits(code, training_counts, model.weights, to_byte_stream(text))
        for _, text in rows
    ]
    scores = np.array([score for _, score in values(result, "doc_id", "score")])
    assert scores / -math.log10(2) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    "before", [b"t", generate_story(1, 60).encode()], ids=["fresh", "adapted"]
)
def test_next_byte_probabilities_sum_to_one(model, before):
    costs = bits_of(model, before, *(before + bytes([byte]) for byte in range(256)))
    assert np.exp2(costs[0] - costs[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_model_adapts_to_text_during_scoring(model):
    text = b"the mat sang to my dog " * 100
    single_bits, repeated_bits = bits_of(model, text, text * 2)
    assert repeated_bits - single_bits < 0.9 * single_bits


def test_adaptive_probability_map_learns_from_start_of_block(monkeypatch):
    # Within the first block, only the first half has contexts with training counts.
    code = context_mixing.build_huffman_code(
        context_mixing.choose_trees(), np.zeros(256 * 256)
    )
    text = b"ab" * 64 + b"z" * 128 + b"ab" * 64
    events, event_indices = factorize_keys(events_of(text))
    training_grams = context_mixing.distinct_grams(np.unique(events_of(text[:12])))
    grams = context_mixing.distinct_grams(events)
    entries = context_mixing.Predictors(
        code, training_grams, np.full(len(training_grams), 4)
    ).entries(grams)
    predictions = context_mixing.Predictions(
        code, events, entries, lengths_to_offsets(code.decisions(grams))
    )
    args = (
        predictions,
        context_mixing.uniform_weights(),
        event_indices,
        np.array([0, len(text)]),
    )
    calibrated_bits = context_mixing.compute_text_bits(*args)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0)
    assert calibrated_bits < context_mixing.compute_text_bits(*args) - 0.1


def test_contexts_are_independent_of_slice_start():
    data = np.frombuffer(b"a longwordhere bc  xy  averyverylongword  ", np.uint8)
    offsets = np.array([0, 19, 23, len(data)])
    all_events = context_mixing.encode_byte_events(data, offsets, 0, len(data)).tolist()
    assert all_events[19:23] == events_of(b"xy  ").tolist()
    for start in range(len(data)):
        assert (
            context_mixing.encode_byte_events(data, offsets, start, len(data)).tolist()
            == all_events[start:]
        )


def test_per_task_counts_sum_to_training_corpus_counts(model):
    expected = Counter()
    for _, text in TRAINING_DOCS:
        for grams, run_offsets in context_mixing.iter_grams_by_predictor(
            np.sort(events_of(to_byte_stream(text)))
        ):
            expected.update(np.repeat(grams, np.diff(run_offsets)).tolist())
    shards = map(Counts.unpack, model.counts.table.toArrow().to_pylist())
    actual = [
        pair
        for shard in shards
        for pair in zip(shard.grams.tolist(), shard.gram_counts.tolist())
    ]
    assert sorted(actual) == sorted(expected.items())


def test_unseen_contexts_have_no_counts(model):
    events = np.unique(
        events_of(bytes(random.Random(0).choices(b"QXZJKV", k=2000)))[2:]
    )
    assert not get_context_predictions(model, events).table.any()


def test_scores_are_independent_of_broadcast_slice_shard_and_bundle_sizes(
    documents, model
):
    partitioned_docs = documents(TRAINING_DOCS, 5)
    broadcast_model = lm_scoring.train_model(
        partitioned_docs, slice_bytes=150, shard_keys=200, fan_out=2
    )
    assert (
        len(model.common_grams.value.grams)
        <= 16
        < len(broadcast_model.common_grams.value.grams)
    )
    assert broadcast_model.counts.lookup.shards > model.counts.lookup.shards
    docs = documents(
        [
            *EDGE_CASE_DOCS,
            *((n, generate_story(n)) for n in range(10, 10 + 9 * os.cpu_count())),
        ]
    )
    join_scores, broadcast_scores = (
        values(
            lm_scoring.score_documents(docs, scoring_model, bundle_bytes),
            "score",
            "base_score",
        )
        for scoring_model, bundle_bytes in ((model, 1 << 20), (broadcast_model, 100))
    )
    assert np.array(join_scores) == pytest.approx(np.array(broadcast_scores), rel=1e-6)


def test_shard_split_has_bounded_fan_out():
    grams = np.unique(
        np.random.default_rng(0).integers(2**56, size=600_000, dtype=np.uint64)
    )
    counts = Counts(grams, pa.array([], pa.string()))
    parent_packet = counts.packets(context_counts.FAN_OUT, 0).slice(7, 1)
    child_packets = Counts.unpack(*parent_packet.to_pylist()).packets(
        context_counts.FAN_OUT**2 - 3, 0
    )
    assert len(child_packets) <= context_counts.FAN_OUT + 1


def test_mixer_weights_are_fitted_on_long_documents(documents):
    rows = [(n, f"{generate_story(n, 500)} {random_text(n, 200)}") for n in range(16)]
    assert min(len(text) for _, text in rows) > 8192
    trained_model = lm_scoring.train_model(documents(rows))
    uniform_model = replace(
        trained_model, weights=np.full_like(trained_model.weights, 1 / 4)
    )
    unseen_text = f"{generate_story('unseen', 10)} {random_text('unseen', 4)} ".encode()
    assert len(np.unique(trained_model.weights, axis=0)) > 4
    assert bits_of(trained_model, unseen_text) < bits_of(uniform_model, unseen_text)


def test_base_scores_are_exact_for_common_rare_and_unknown_words(documents, model):
    counts = Counter(
        token
        for _, text in TRAINING_DOCS
        for token in (*plain.lowercase_words(text), None)
    )
    total, expected = counts.total(), []
    for doc_id, text in EDGE_CASE_DOCS:
        token_counts = [counts[token] for token in (*plain.lowercase_words(text), None)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    actual = values(lm_scoring.score_documents(documents(EDGE_CASE_DOCS), model))
    assert [row[:5] for row in actual] == [
        (*exact_fields, pytest.approx(base_score, rel=1e-9))
        for *exact_fields, base_score in sort_rows(expected)
    ]
    assert all(-math.inf < score < 0 < bits < 50 for *_, score, bits in actual)


def test_bits_per_byte_increases_from_fluent_to_shuffled_to_random_text(
    documents, model
):
    fluent = generate_story("unseen")
    shuffled = " ".join(random.Random(1).sample(fluent.split(), len(fluent.split())))
    rows = [
        (1, fluent),
        (2, fluent.upper().replace(" ", "\n ")),
        (3, shuffled),
        (4, random_text(9, 99)),
    ]
    single_partition_scores, multi_partition_scores = (
        values(
            lm_scoring.score_documents(documents(rows, num_partitions), model),
            "doc_id",
            "bits_per_byte",
        )
        for num_partitions in (1, 4)
    )
    assert dict(single_partition_scores) == pytest.approx(
        dict(multi_partition_scores), rel=1e-5
    )
    fluent_bpb, uppercase_bpb, shuffled_bpb, random_bpb = dict(
        single_partition_scores
    ).values()
    assert fluent_bpb == pytest.approx(uppercase_bpb)
    assert 2 * fluent_bpb < shuffled_bpb < random_bpb


def test_context_extends_beyond_last_letter_of_previous_word(documents):
    pairs = ["red fox", "old hen"]
    rows = [(n, " ".join(random.Random(n).choices(pairs, k=30))) for n in range(40)]
    trained_model = lm_scoring.train_model(documents(rows))
    docs = documents([(1, "red fox old hen"), (2, "old fox red hen")])
    scores = dict(
        values(lm_scoring.score_documents(docs, trained_model), "doc_id", "score")
    )
    assert scores[1] > scores[2] + 2


def test_empty_model_treats_all_tokens_as_unknown(documents):
    empty_model = lm_scoring.train_model(documents([]), common_grams=8)
    (row,) = lm_scoring.score_documents(
        documents([(1, "two words")]), empty_model
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)
