"""Fit the mixer's per-gate weights to every byte of the training text, using Spark.

Identical events are deduplicated and weighted by their count. Each is predicted from leave-one-out
counts, since otherwise the longest context would always appear correct. Tasks sum the loss and its
derivatives, and Newton's method iterates until every gate has converged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmill.llm.arrays import factorize_keys
from hoopmill.llm.context_counts import CorpusCounts
from hoopmill.llm.context_mixing import uniform_weights, select_gates, get_log_odds
from hoopmill.llm.count_packets import (
    PACKET_SCHEMA,
    Counts,
    iter_rows,
    pack_numbers,
    unpack_numbers,
)
from hoopmill.sources.scratch import stage

# Regularize towards uniform weights, so that they stay finite for a gate that is never wrong.
_L2_PENALTY = 16.0
# A gate has converged when a step's expected improvement is below this fraction of its loss.
_TOLERANCE = 1e-5
_EXAMPLES_SCHEMA = "gate long, opinions binary, counts binary"


def fit_mixer(counts: CorpusCounts) -> np.ndarray:
    """Fit and return each gate's weights from the counts of the training text."""
    examples = stage(_build_training_examples(counts), "lessons")
    weights = uniform_weights()
    steps = np.zeros_like(weights)
    best_loss = np.full(len(weights), np.inf)
    expected_gain = np.zeros(len(weights))
    active = np.ones(len(weights), bool)
    while active.any():
        active_examples = examples.filter(
            examples["gate"].isin(np.flatnonzero(active).tolist())
        )
        losses, gradients, hessians = _compute_loss_and_derivatives(
            active_examples, weights + steps
        )
        for gate in np.flatnonzero(active):
            if losses[gate] < best_loss[gate]:
                weights[gate] += steps[gate]
                steps[gate] = np.linalg.solve(hessians[gate], -gradients[gate])
                best_loss[gate], expected_gain[gate] = (
                    losses[gate],
                    -gradients[gate] @ steps[gate],
                )
            else:
                steps[gate] /= 2
                expected_gain[gate] /= 2
        active = expected_gain > _TOLERANCE * best_loss
    return (weights + steps).astype(np.float32)


def _build_training_examples(counts: CorpusCounts) -> DataFrame:
    """Return the distinct prediction vectors (``opinions``) and ``counts`` per shard and gate."""
    lookup = counts.lookup

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packet in iter_rows(batches):
            shard_counts = Counts.unpack(packet)
            yield lookup.questions(
                shard_counts.events()[0], shard_counts.words[:0], packet["shard"]
            )

    def aggregate_examples(shard: pa.Table, responses: pa.Table) -> pa.Table:
        events, event_counts = Counts.unpack(*shard.to_pylist()).events()
        predictions = lookup.opinions(events, responses)
        patterns, codes = factorize_keys(predictions.table.view(np.uint64))
        totals = np.bincount(
            codes, np.repeat(event_counts, np.diff(predictions.offsets))
        ).astype(np.int64)
        gates = select_gates(patterns).astype(np.uint8)
        used_gates = np.flatnonzero(np.bincount(gates))
        packed = {
            name: pa.array(
                [pack_numbers(values[gates == gate]) for gate in used_gates],
                pa.binary(),
            )
            for name, values in (("opinions", patterns), ("counts", totals))
        }
        return pa.table({"gate": used_gates, **packed})

    requests = counts.table.mapInArrow(build_requests, PACKET_SCHEMA)
    responses = counts.answer(requests, lookup.shards, leave_one_out=True)
    shards = counts.table.withColumn("sender", counts.table["shard"]).groupBy("sender")
    return shards.cogroup(responses.groupBy("sender")).applyInArrow(
        aggregate_examples, _EXAMPLES_SCHEMA
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each gate's L2-regularized loss, gradient and Hessian at ``weights``."""
    n_gates, n_inputs = weights.shape
    shape = n_gates, 1 + n_inputs + n_inputs**2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for row in iter_rows(batches):
            log_odds = get_log_odds(unpack_numbers(row["opinions"], np.int64))
            counts = unpack_numbers(row["counts"], np.int64)
            logits = np.einsum("p,pd->d", weights[row["gate"]], log_odds)
            log_loss = logits.clip(0) + np.log1p(np.exp(-np.abs(logits)))
            errors = np.exp(logits - log_loss)
            gradient = np.einsum("pd,d->p", log_odds, counts * errors)
            hessian = np.einsum(
                "pd,qd->pq", log_odds * (counts * errors * (1 - errors)), log_odds
            )
            sums[row["gate"]] += [
                (counts * log_loss).sum(),
                *gradient,
                *hessian.ravel(),
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "term": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "place long, term double")
    totals = np.zeros(shape)
    for index, total in partial_sums.groupBy("place").sum("term").collect():
        totals.flat[index] = total
    deviation = weights - uniform_weights()
    return (
        totals[:, 0] + _L2_PENALTY / 2 * (deviation**2).sum(axis=1),
        totals[:, 1 : 1 + n_inputs] + _L2_PENALTY * deviation,
        totals[:, 1 + n_inputs :].reshape(n_gates, n_inputs, n_inputs)
        + _L2_PENALTY * np.eye(n_inputs),
    )
