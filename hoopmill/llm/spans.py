"""Merge half-open spans of words or bytes and remove them from texts."""

import numpy as np
import pyarrow as pa

from hoopmill.llm.arrays import build_list_array, lengths_to_offsets, row_sums

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


class SpanRemoval:
    """Merged spans to remove from the rows defined by ``offsets``. Bounds are row-relative."""

    def __init__(
        self,
        offsets: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        # Pad each row by one so that spans in adjacent rows are never merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = np.sort(padded_offsets[rows] + starts)
        stops = np.sort(padded_offsets[rows] + stops)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        starts = starts[is_gap[:-1]]
        stops = stops[is_gap[1:]]
        self._offsets = offsets
        self._rows = np.searchsorted(padded_offsets, starts, "right") - 1
        self._span_offsets = np.searchsorted(starts, padded_offsets)
        self._bounds = np.stack([starts, stops]) - padded_offsets[self._rows]
        self.removed = row_sums(stops - starts, self._span_offsets)

    def spans(self) -> pa.Array:
        """Return each row's merged spans in ascending order."""
        spans = pa.StructArray.from_arrays(list(self._bounds), ["start", "stop"])
        return build_list_array(spans, self._span_offsets)

    def kept(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the flat values outside all spans, and row offsets after filtering."""
        edges = (self._bounds + self._offsets[self._rows]).T.ravel()
        lengths = np.diff(edges, prepend=0, append=self._offsets[-1])
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return keep_mask, lengths_to_offsets(np.diff(self._offsets) - self.removed)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
