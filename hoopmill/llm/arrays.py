"""NumPy and Arrow helpers shared by the operators' tasks.

Ragged arrays are flat values plus *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive integers evenly.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is a bijection."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0."""
    nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros((*values.shape[:-1], len(nonempty)), dtype)
    sums[..., nonempty] = np.add.reduceat(
        values, offsets[:-1][nonempty], axis=-1, dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def concat_nonempty_ranges(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Faster variant of :func:`concat_ranges` that takes offsets and requires non-empty rows."""
    steps = np.ones(offsets[-1], np.int64)
    shifts = starts - offsets[:-1]
    steps[offsets[1:-1]] += shifts[1:] - shifts[:-1]
    steps[:1] = starts[:1]
    return np.cumsum(steps, out=steps)


def find_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in ``sorted_keys`` and a mask of the keys present."""
    indices = np.searchsorted(sorted_keys, keys)
    return indices, (
        sorted_keys.take(indices, mode="clip") == keys
        if len(sorted_keys)
        else indices > 0
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct uint64 keys and the index of each input key among them."""
    uniques = np.sort(keys)
    uniques = uniques.take(run_offsets(uniques)[:-1])
    return uniques, _lookup_key_indices(uniques, keys)


def _lookup_key_indices(uniques: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up key indices in a hash table, resolving collisions recursively in a smaller table."""
    bits = (3 * len(uniques) + 1).bit_length()

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)

    table = np.empty(1 << bits, np.int32)
    slots = hash_to_slots(uniques)
    table[slots] = codes = np.arange(len(uniques), dtype=np.int32)
    table[slots[table.take(slots) != codes]] = -1
    chunks = np.array_split(keys, len(keys) // (1 << 15) + 1)
    indices = np.concatenate([table.take(hash_to_slots(chunk)) for chunk in chunks])
    if len(unresolved := np.flatnonzero(indices < 0)):
        collisions = np.flatnonzero(table.take(slots) < 0)
        indices[unresolved] = collisions.take(
            _lookup_key_indices(mix(uniques[collisions]), mix(keys[unresolved]))
        )
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of the ``width`` values at each position, zero-padding the end."""
    padded = np.concatenate([values, np.zeros(width - 1, values.dtype)]).astype(
        np.uint64, copy=False
    )
    hashes, span = padded, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(int(GOLDEN_RATIO_64), span, 2**64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[span:]
            span += 1
    return hashes


def sliding_argmin(priorities: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of the ``width`` values at each position, by their upper 32 bits."""
    minima = (priorities & ~LOW_32_MASK) | np.arange(len(priorities), dtype=np.uint64)
    minima = np.concatenate([minima, np.full(width - 1, ~np.uint64(0))])
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & LOW_32_MASK).view(np.int64)


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset from 0 to ``len(data)``, zero-padded."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_binary_array(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must have no nulls."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = combine_chunks(strings).cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row of a ragged numeric array."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list column, which must have no nulls."""
    lists = combine_chunks(lists)
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance and each input's index among them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def iter_text_slices(texts: pa.Array | pa.ChunkedArray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes each. An oversized text gets its own slice."""
    return iter_row_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), limit
    )


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``limit`` bytes in ``column``, or one oversized row."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``key_columns`` into tables of complete groups, with group offsets.

    This avoids the overhead of one Arrow stream per group when a task has many small groups.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        offsets = run_offsets(*(table[name].to_numpy() for name in key_columns))
        if len(offsets) > 2:
            yield table[: offsets[-2]], offsets[:-1]
            table = table[offsets[-2] :]
        pending = table
    if pending:
        yield pending, np.array([0, len(pending)])
