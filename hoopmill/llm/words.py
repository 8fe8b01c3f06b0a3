"""Split, join and hash words, defined as runs of characters delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    build_binary_array,
    unpack_binary_array,
    byte_windows,
    build_list_array,
    unpack_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat string array, and each text's offsets into it."""
    parts, part_offsets = unpack_list_array(pc.ascii_split_whitespace(texts))
    data, byte_offsets = unpack_binary_array(parts)
    empty_idx = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    words = build_binary_array(data, np.delete(byte_offsets, empty_idx)).view(
        pa.string()
    )
    return words, part_offsets - np.searchsorted(empty_idx, part_offsets)


def split_terms(
    texts: pa.Array | pa.ChunkedArray, alphabet: str
) -> tuple[pa.Array, np.ndarray]:
    """Like :func:`split_words`, but lowercase A to Z and split on all ASCII not in ``alphabet``."""
    lowered = bytes(range(256)).lower()
    table = bytes(
        byte if byte > 127 or chr(byte) in alphabet else ord(" ") for byte in lowered
    )
    data, byte_offsets = unpack_binary_array(texts)
    normalized = np.frombuffer(data.tobytes().translate(table), np.uint8)
    return split_words(build_binary_array(normalized, byte_offsets).view(pa.string()))


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each row's words with single spaces."""
    return pc.binary_join(build_list_array(words, offsets), " ")


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in eight-byte chunks."""
    data, byte_offsets = unpack_binary_array(words)
    windows = byte_windows(data, "<u8")
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    hashes = mix(windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long_idx = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, num_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = windows[starts[word_idx] + chunk_offsets]
    chunks &= _BYTE_PREFIX_MASKS.take(lengths[word_idx] - chunk_offsets, mode="clip")
    chunk_hashes = mix(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_idx] += row_sums(
        chunk_hashes, lengths_to_offsets(num_extra_chunks), np.uint64
    )
    return mix(hashes)
