"""A byte-level context-mixing model in the style of the PAQ compressors.

Each byte is encoded as a few binary decisions, using a Huffman code conditioned on the preceding
bytes. For each decision, several predictors look up what followed the same context in the training
text. A mixer takes a weighted sum of their log-odds, with one weight set (a *gate*) per combination
of evidence levels. During scoring, the gate weights are updated online and an adaptive probability
map (APM) calibrates the mixer's output. A decision is always predicted before it is used for an
update, and the adapted state is kept until the end of the text.

An *event* is a byte and the six preceding bytes, packed into a 56-bit integer with the most recent
byte most significant. A *gram* is the part of an event that one predictor uses, tagged with that
predictor's order in the top byte. Sorted events therefore yield sorted grams.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hoopmill.llm.arrays import (
    byte_windows,
    concat_nonempty_ranges,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    factorize_keys,
    offsets_to_row_indices,
    run_offsets,
    iter_row_slices,
)

# Context length in bytes for each predictor. Contexts extend across word boundaries.
CONTEXT_ORDERS = (2, 3, 4, 6)
EVIDENCE_THRESHOLDS = (1, 4, 32)
PRIOR_COUNT = 0.4
LOG_ODDS_SCALE = 512
MAX_LOG_ODDS = 12
NUM_TREES = 512

# Online updates are applied once per block, after that block has been scored.
BLOCK_BYTES = 256
LEARNING_RATE = 0.0005
MAP_RATE = 0.001

_MAX_ORDER = CONTEXT_ORDERS[-1]
_NUM_GATES = (len(EVIDENCE_THRESHOLDS) + 1) ** 2
_NUM_APM_BINS = 2 * MAX_LOG_ODDS + 1
_SPACE_PADDING = np.uint64(int.from_bytes(b" " * (_MAX_ORDER + 1)))
_TEXT_BATCH_SIZE = 32


@dataclass(frozen=True)
class BitCode:
    """The path of each byte through each Huffman tree, as nodes and the bit taken at each node.

    ``trees`` maps every two-byte context to a tree index.
    """

    trees: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def decisions(self, grams: np.ndarray) -> np.ndarray:
        """Return the number of binary decisions (the code length) for each gram or event."""
        return self.lengths.take(get_leaf_indices(grams, self.trees))

    def steps(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each decision's index in ``nodes`` and ``bits``, and each gram's code length."""
        leaves = get_leaf_indices(grams, self.trees)
        lengths = self.lengths.take(leaves)
        return (
            concat_nonempty_ranges(
                self.starts.take(leaves), lengths_to_offsets(lengths)
            ),
            lengths,
        )


def get_leaf_indices(grams: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Return the leaf index, ``tree * 256 + byte``, of each gram or event."""
    return (
        trees.take(grams.view(np.uint16)[2::4]) * 256
        + grams.view(np.uint8)[_MAX_ORDER::8]
    )


def choose_trees(pair_counts: np.ndarray | None = None) -> np.ndarray:
    """Map each two-byte context to a tree, with one tree per preceding byte by default.

    If ``pair_counts`` (the leaf counts under the default mapping) is given, the most frequent byte
    pairs get dedicated trees.
    """
    trees = np.arange(256 * 256) // 256
    if pair_counts is not None:
        top_pairs = np.argsort(-pair_counts, kind="stable")[: NUM_TREES - 256]
        top_pairs = top_pairs[pair_counts[top_pairs] > 0]
        trees[top_pairs % 256 * 256 + top_pairs // 256] = 256 + np.arange(
            len(top_pairs)
        )
    return trees


def build_huffman_code(trees: np.ndarray, leaf_counts: np.ndarray) -> BitCode:
    """Build a code for all 256 bytes in each tree, from counts per :func:`get_leaf_indices`."""
    histograms, code_ids = np.unique(
        leaf_counts.reshape(-1, 256), axis=0, return_inverse=True
    )
    paths = [path for counts in histograms for path in _huffman_paths(counts)]
    nodes, bits = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, 2).T.copy()
    offsets = lengths_to_offsets([len(path) // 2 for path in paths])
    leaves = (256 * code_ids[:, None] + np.arange(256)).ravel()
    starts = offsets[leaves].astype(np.int32)
    lengths = np.diff(offsets)[leaves].astype(np.uint8)
    return BitCode(trees, nodes, bits, starts, lengths)


def _huffman_paths(counts: np.ndarray) -> list[bytes]:
    """Return each byte's Huffman path as interleaved nodes and bits.

    Nodes are numbered from the root, so frequently visited nodes are adjacent.
    """
    weights = counts + (counts.sum() + 256) / 2**14
    heap = [(weight, [byte]) for byte, weight in enumerate(weights.tolist())]
    heapq.heapify(heap)
    paths = [b""] * 256
    for node in reversed(range(255)):
        branches = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, symbols) in enumerate(branches):
            step = bytes([node, bit])
            for byte in symbols:
                paths[byte] = step + paths[byte]
        heapq.heappush(
            heap, (branches[0][0] + branches[1][0], branches[0][1] + branches[1][1])
        )
    return paths


def encode_byte_events(
    data: np.ndarray, text_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Encode each byte in ``data[start:stop]`` as an event.

    ``data`` holds space-terminated words, and ``text_offsets`` marks where each text begins.
    Context that would precede the start of a text is padded with spaces.
    """
    lookback = min(start, _MAX_ORDER)
    padded = np.concatenate(
        [np.full(7 - lookback, ord(" "), np.uint8), data[start - lookback : stop]]
    )
    events = byte_windows(padded, "<u8")[: len(padded) - 7] >> 8
    text_starts = (
        text_offsets[slice(*np.searchsorted(text_offsets, [start - lookback, stop]))]
        - start
    )
    for order in range(_MAX_ORDER):
        indices = text_starts + order
        indices = indices[(indices >= 0) & (indices < len(events))]
        events[indices] = events[indices] & _context_mask(
            order
        ) | _SPACE_PADDING & ~_context_mask(order)
    return events


def iter_grams_by_predictor(
    events: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each predictor's distinct grams and their run offsets in the sorted ``events``."""
    for order in CONTEXT_ORDERS:
        grams = events & _context_mask(order) | np.uint64(order << 56)
        runs = run_offsets(grams)
        yield grams.take(runs[:-1]), runs


def distinct_grams(events: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct grams needed to predict the sorted ``events``."""
    return np.concatenate([grams for grams, _ in iter_grams_by_predictor(events)])


def extract_events(grams: np.ndarray) -> np.ndarray:
    """Return the events of the highest-order grams, which come last in the sorted ``grams``."""
    return grams[np.searchsorted(grams, np.uint64(_MAX_ORDER << 56)) :] & _context_mask(
        _MAX_ORDER
    )


def _context_mask(order: int) -> np.uint64:
    return np.uint64((1 << 56) - (1 << 8 * (_MAX_ORDER - order)))


class Predictors:
    """Per-decision predictions estimated from the ``counts`` of sorted ``grams``.

    An *entry* is a 16-bit value: the log-odds against the observed bit in the upper bits, and the
    evidence level in the lowest two. With ``leave_one_out``, each gram is predicted with its own
    count reduced by one.
    """

    def __init__(
        self,
        code: BitCode,
        grams: np.ndarray,
        counts: np.ndarray,
        leave_one_out: bool = False,
    ) -> None:
        self._code = code
        self._grams = grams
        self._own = int(leave_one_out)
        nodes, bits, lengths = self._decisions(grams)
        self._starts = lengths_to_offsets(lengths)
        self._nodes, slots = factorize_keys(nodes)
        counter_ids = 2 * slots.astype(np.int64) + bits
        weights = np.repeat(counts, lengths)
        # The last two counters stay at zero and are used for decisions not seen in training.
        self._counters = np.bincount(counter_ids, weights, 2 * len(self._nodes) + 2)
        self._entries = self._predict(counter_ids)

    def entries(self, grams: np.ndarray) -> np.ndarray:
        """Return the entry for each decision of ``grams``, including grams not seen in training."""
        indices, is_seen = find_sorted(self._grams, grams)
        offsets = lengths_to_offsets(self._code.decisions(grams))
        entries = np.zeros(offsets[-1], np.int16)
        if is_seen.any():
            self._entries.take(
                concat_nonempty_ranges(self._starts[indices], offsets),
                None,
                entries,
                "clip",
            )
        nodes, bits, lengths = self._decisions(grams[~is_seen])
        slots, has_counts = find_sorted(self._nodes, nodes)
        unseen = concat_ranges(offsets[:-1][~is_seen], lengths)
        entries[unseen] = self._predict(
            2 * np.where(has_counts, slots, len(self._nodes)) + bits
        )
        return entries

    def _decisions(
        self, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each decision's packed (context, node) key and bit, and each gram's code length."""
        steps, lengths = self._code.steps(grams)
        nodes = np.repeat(
            grams << 16 | grams >> 56 << 8, lengths
        ) | self._code.nodes.take(steps)
        return nodes, self._code.bits.take(steps), lengths

    def _predict(self, counter_ids: np.ndarray) -> np.ndarray:
        entries = np.empty(len(counter_ids), np.int16)
        for start in range(0, len(counter_ids), 1 << 15):
            batch = counter_ids[start : start + (1 << 15)]
            n_observed, n_opposite = (self._counters[batch] - self._own).clip(
                0
            ), self._counters[batch ^ 1]
            log_odds = np.log(
                (n_opposite + PRIOR_COUNT) / (n_observed + PRIOR_COUNT)
            ).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
            evidence = sum(
                (n_observed + n_opposite >= threshold).view(np.int8)
                for threshold in EVIDENCE_THRESHOLDS
            )
            entries[start : start + len(batch)] = (
                np.rint(log_odds * LOG_ODDS_SCALE) * 4 + evidence
            )
        return entries


class Predictions:
    """Lookup table of all predictors' entries for every decision of sorted, distinct events.

    ``starts`` gives the start offset in ``entries`` for each of the events' :func:`distinct_grams`.

    Attributes:
        table: The four entries of each decision, packed into one 64-bit integer.
        offsets: The offsets of each event's decisions in ``table``.
    """

    def __init__(
        self, code: BitCode, events: np.ndarray, entries: np.ndarray, starts: np.ndarray
    ) -> None:
        self.offsets = lengths_to_offsets(code.decisions(events))
        shifts = []
        for grams, runs in iter_grams_by_predictor(events):
            shifts.append(
                np.repeat(starts[: len(grams)], np.diff(runs)) - self.offsets[:-1]
            )
            starts = starts[len(grams) :]
        columns = np.empty((self.offsets[-1], len(CONTEXT_ORDERS)), np.int16)
        for batch in iter_row_slices(self.offsets, 1 << 15):
            offsets = self.offsets[batch.start : batch.stop + 1]
            event_idx = offsets_to_row_indices(offsets)
            decision_idx = np.arange(offsets[0], offsets[-1])
            for column, shift in zip(
                columns[offsets[0] : offsets[-1]].T, shifts, strict=True
            ):
                column[:] = entries.take(shift[batch].take(event_idx) + decision_idx)
        self.table = columns.view(np.int64).ravel()
        self._spans = np.column_stack(
            [self.offsets[:-1], np.diff(self.offsets)]
        ).astype(np.uint32)

    def on(self, event_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``table`` rows for the given events, and each event's offsets into them."""
        starts, lengths = self._spans.take(event_indices, axis=0).T
        offsets = lengths_to_offsets(lengths)
        return self.table.take(concat_nonempty_ranges(starts, offsets)), offsets


def select_gates(predictions: np.ndarray) -> np.ndarray:
    """Return each decision's gate index, from the evidence levels of the two longest contexts."""
    return predictions >> 46 & 12 | predictions >> 32 & 3


def get_log_odds(predictions: np.ndarray) -> np.ndarray:
    """Return each predictor's log-odds against the observed bit of each decision."""
    return (
        predictions.view(np.int16).reshape(-1, len(CONTEXT_ORDERS)).T.copy() >> 2
    ) / LOG_ODDS_SCALE


def uniform_weights() -> np.ndarray:
    """Return the initial gate weights, which weight all predictors equally."""
    return np.full((_NUM_GATES, len(CONTEXT_ORDERS)), 1 / len(CONTEXT_ORDERS))


def compute_text_bits(
    predictions: Predictions,
    weights: np.ndarray,
    event_indices: np.ndarray,
    text_offsets: np.ndarray,
) -> np.ndarray:
    """Return each text's code length in bits, given each byte's event index in ``predictions``.

    Each text starts from the fitted ``weights``. Texts of similar length are batched together.
    """
    lengths = np.diff(text_offsets)
    nats = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths)
    for start in range(0, len(lengths), _TEXT_BATCH_SIZE):
        batch = longest_first[start : start + _TEXT_BATCH_SIZE]
        mixers = _Mixers(weights, len(batch))
        for position in range(0, lengths[batch[0]], BLOCK_BYTES):
            batch = batch[lengths[batch] > position]
            block_offsets = lengths_to_offsets(
                np.minimum(lengths[batch] - position, BLOCK_BYTES)
            )
            decisions, offsets = predictions.on(
                event_indices.take(
                    concat_nonempty_ranges(
                        text_offsets[batch] + position, block_offsets
                    )
                )
            )
            nats[batch] += mixers.score_and_learn(
                decisions, offsets.take(block_offsets)
            )
    return nats / np.log(2)


class _Mixers:
    """Per-text gate weights and adaptive probability maps for a batch of texts.

    Predictors are packed in pairs into complex numbers, which halves the lookups and updates.
    """

    def __init__(self, weights: np.ndarray, texts: int) -> None:
        self._weights = np.zeros(
            (len(CONTEXT_ORDERS) // 2, texts, _NUM_APM_BINS), np.complex64
        )
        weight_pairs = (weights / LOG_ODDS_SCALE).astype(np.float32).view(np.complex64)
        self._weights[..., :_NUM_GATES] = weight_pairs.T[:, None]
        self._corrections = np.zeros((texts, _NUM_APM_BINS), np.float32)

    def score_and_learn(
        self, predictions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Score one block per text, update the mixers, and return each block's loss in nats.

        The blocks belong to the first ``len(offsets) - 1`` texts of the batch.
        """
        entries = (
            predictions.view(np.int32)
            .reshape(len(predictions), -1)
            .T.copy()
            .view(np.int16)
        )
        inputs = (entries >> 2).astype(np.float32).view(np.complex64)
        indices = np.repeat(
            np.arange(len(offsets) - 1) * _NUM_APM_BINS, np.diff(offsets)
        )
        gates = indices + select_gates(predictions)
        weights = self._weights.reshape(len(inputs), -1)

        low, high = (
            pair_weights.take(gates) * log_odds
            for pair_weights, log_odds in zip(weights.conj(), inputs)
        )
        logits = (low.real + high.real).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        indices += (np.rint(logits) + MAX_LOG_ODDS).astype(np.int32)
        logits += self._corrections.take(indices)
        odds_against = np.exp(logits, out=logits)
        normalizer = odds_against + 1
        errors = np.divide(odds_against, normalizer, out=odds_against)

        steps = (errors * np.float32(-LEARNING_RATE / LOG_ODDS_SCALE**2)).astype(
            np.complex64
        )
        for pair_weights, log_odds in zip(weights, inputs):
            np.add.at(pair_weights, gates, np.multiply(log_odds, steps, out=log_odds))
        # The odds are against the observed bit, so the APM must treat both bits symmetrically.
        gradients = np.zeros_like(self._corrections)
        np.add.at(gradients.ravel(), indices, errors)
        self._corrections -= MAP_RATE * (gradients - gradients[:, ::-1])
        return np.add.reduceat(np.log(normalizer, out=normalizer), offsets[:-1])
