"""Word shingle sets and parity sketches that bound their Jaccard similarity.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash. Shared
shingles cancel out, so the Hamming distance between two sketches (the number of differing cells)
is at most the size of the sets' symmetric difference. Sketches with 64-bit cells provide one join
key per cell. Sketches with one-bit cells filter candidate pairs before exact verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from hoopmill.llm.words import hash_words, split_words

# A set belongs to the lowest size band b for which it has at most 2**b shingles.
_MIN_BAND = 6
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, start: int, stop: int) -> "ShingleSets":
        """Return the sets from ``start`` up to, but not including, ``stop``."""
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit integers per set. Equal sets have equal digests."""
        lanes = np.stack([self.hashes, mix(self.hashes)])
        return row_sums(lanes, self.offsets, np.uint64).T

    def overlap(self, left: int, right: int) -> int:
        """Return the size of the intersection of two sets."""
        pair = (
            self.hashes[self.offsets[row] : self.offsets[row + 1]]
            for row in (left, right)
        )
        return len(np.intersect1d(*pair, assume_unique=True))


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> ShingleSets:
    """Hash each ASCII-lowercased text into shingles of ``shingle_size`` consecutive words.

    A text with fewer words gives a single shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    starts = word_offsets + (shingle_size - 1) * np.arange(len(word_offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_words(words)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = mix(
        rolling_hashes(padded, shingle_size)[concat_ranges(starts[:-1], counts)]
    )

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    duplicates = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets)
    return ShingleSets(
        np.delete(hashes, duplicates), offsets - np.searchsorted(duplicates, offsets)
    )


def max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return, for each set size, the largest symmetric difference that can meet ``threshold``."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def cell_signatures(
    sets: ShingleSets, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield signatures for each set's own size band, then for each higher band it can match in.

    Each item holds the row indices, one signature per non-empty cell, and each row's offsets into
    the signatures. By the pigeonhole principle, two similar sets share a signature, and in any
    fixed order the first shared one is among the first ``max_symmetric_difference + 1`` of both.
    """
    sizes = sets.sizes
    max_diffs = max_symmetric_difference(sizes, threshold)
    min_bands = _size_band(sizes)
    max_bands = _size_band(sizes + max_diffs)
    for band_offset in count():
        rows = np.flatnonzero((sizes > 0) & (min_bands + band_offset <= max_bands))
        if not len(rows):
            return
        bands = min_bands[rows] + band_offset
        widths = np.maximum(2 * max_symmetric_difference(1 << bands, threshold) + 2, 32)
        hashes = sets.hashes[concat_ranges(sets.offsets[rows], sizes[rows])]
        cells = (hashes >> 32).view(np.int64) * np.repeat(widths, sizes[rows]) >> 32
        cells += np.repeat(lengths_to_offsets(widths)[:-1], sizes[rows])
        runs = run_offsets(cells)
        prefix_xor = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)]
        )[runs]
        offsets = np.searchsorted(runs, lengths_to_offsets(sizes[rows]))

        # Sparse sketches might match only on empty cells, so add a shared empty-cell signature.
        is_sparse = np.diff(offsets) <= max_diffs[rows]
        parities = np.insert(
            prefix_xor[1:] ^ prefix_xor[:-1], offsets[1:][is_sparse], 0
        )
        offsets += lengths_to_offsets(is_sparse)
        salts = np.repeat(bands.view(np.uint64) * GOLDEN_RATIO_64, np.diff(offsets))
        yield rows, mix(parities + salts), offsets


class SimilarityVerifier:
    """Finds similar sets by filtering on bit sketches, then checking exact Jaccard similarity."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._sets, self._sizes = sets, sets.sizes
        self._share = threshold.numerator
        self._whole = threshold.numerator + threshold.denominator
        width = 64 * math.ceil(_BITS_PER_SHINGLE * self._sizes.max() / 64)
        bit_indices = (sets.hashes >> 32).view(np.int64) * width >> 32
        bit_indices += width * offsets_to_row_indices(sets.offsets)
        flips = np.bincount(bit_indices, minlength=width * len(self._sizes)).astype(
            np.uint8
        )
        self._sketches = (
            np.packbits(flips & 1).view(np.uint64).reshape(len(self._sizes), -1)
        )

    def candidates(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the ``others`` within the Hamming distance bound of ``row``, nearest first."""
        popcounts = np.bitwise_count(self._sketches[others] ^ self._sketches[row])
        distances = popcounts.sum(axis=1, dtype=np.int64)
        total_sizes = self._sizes[others] + self._sizes[row]
        within_bound = (
            self._whole * distances <= (self._whole - 2 * self._share) * total_sizes
        )
        return others[within_bound][np.argsort(distances[within_bound], kind="stable")]

    def are_similar(self, left: int, right: int) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        total_size = self._sizes[left] + self._sizes[right]
        return self._whole * self._sets.overlap(left, right) >= self._share * total_size

    def spanning_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph, as pairs of rows.

        Rows with equal ``labels`` start out connected. Pairs that are already connected are
        skipped, so near-duplicates cost about one set intersection each.
        """
        labels = labels.copy()
        for row in range(1, len(labels)):
            candidates = self.candidates(
                row, np.flatnonzero(labels[:row] != labels[row])
            )
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self.are_similar(row, candidate):
                    yield row, candidate
                    labels[labels == labels[row]] = labels[candidate]
                    candidates = candidates[labels[candidates] != labels[row]]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)
