"""Vectorized pre-tokenization of text batches for byte-level BPE."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from hoopmill.llm.arrays import build_binary_array, unpack_binary_array, byte_windows

# The regex that the byte-level vocabularies were trained with. `split_pretokens` reproduces it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

LETTER, NUMBER, SYMBOL, SPACE = range(4)

Classifier = Callable[[str], list[int]]


def split_pretokens(
    texts: pa.Array, classify: Classifier
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened ``SPLIT_PATTERN`` matches of all texts and the per-text offsets.

    ``classify`` maps each character of a string to one of the four character classes. Tokenizer
    libraries follow different Unicode versions, so each vocabulary uses its own library for this.
    """
    data, offsets = unpack_binary_array(texts)
    char_classes = _classify_bytes(data, classify)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it joins the next token.
    is_space = char_classes == SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1])
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := (data[last_space] & 0xC0) == 0x80).any():
        last_space -= is_continuation_byte
    is_boundary[last_space] = True

    quotes = np.flatnonzero(data == ord("'"))
    quotes = quotes[is_boundary[quotes]]
    bytes_left = offsets[np.searchsorted(offsets, quotes, "right")] - quotes
    lookahead = byte_windows(data, "S3")[quotes]
    for contraction in CONTRACTIONS:
        matches = quotes[
            np.char.startswith(lookahead, contraction)
            & (bytes_left >= len(contraction))
        ]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(contraction)] = True

    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _classify_bytes(data: np.ndarray, classify: Classifier) -> np.ndarray:
    """Return the class of the character that each byte belongs to. ``data`` must be valid UTF-8."""
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    table = np.array(
        classify("".join(map(chr, [*range(0x80), *unique_points.tolist()]))), np.uint8
    )
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:0x80].tobytes() * 2), np.uint8
    )
    char_classes[non_ascii] = np.repeat(
        table[0x80 + inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes
