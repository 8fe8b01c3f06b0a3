"""Batched serialization of gram and word counts, avoiding the overhead of one row per key.

A *packet* is a row holding all of one task's data for one shard, as compressed arrays. Grams are
hash-partitioned on their full context, which colocates grams with the same context and prevents
common suffixes from causing skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from hoopmill.llm.arrays import (
    unpack_binary_array,
    distinct,
    mix,
    lengths_to_offsets,
    factorize_keys,
)
from hoopmill.llm.context_mixing import extract_events
from hoopmill.llm.words import hash_words

_PACKET_FIELDS = {
    **dict.fromkeys(("shard", "sender", "keys"), pa.int64()),
    **dict.fromkeys(("grams", "gram_values", "words", "word_values"), pa.binary()),
}
PACKET_SCHEMA = ", ".join(
    f"{name} {'binary' if dtype == pa.binary() else 'long'}"
    for name, dtype in _PACKET_FIELDS.items()
)

_CONTEXT_MASK = ~np.uint64(0xFF << 48)


@dataclass(frozen=True)
class Counts:
    """Sorted distinct ``grams`` and distinct ``words``, with counts (omitted in lookup requests)."""

    grams: np.ndarray
    words: pa.Array
    gram_counts: np.ndarray | None = None
    word_counts: np.ndarray | None = None

    @classmethod
    def unpack(cls, packet: dict) -> "Counts":
        """Deserialize a row produced by :meth:`packets`."""
        packed_counts = [packet[name] for name in ("gram_values", "word_values")]
        return cls(
            unpack_numbers(packet["grams"], np.uint64).cumsum(),
            split_stream(zstandard.decompress(packet["words"])),
            *[
                unpack_numbers(counts, np.int64)
                for counts in packed_counts
                if counts is not None
            ],
        )

    @classmethod
    def total(cls, parts: Iterable["Counts"]) -> "Counts":
        """Merge zero or more partial counts, summing by gram and by word."""
        empty = np.zeros(0, np.int64)
        parts = [cls(empty.view(np.uint64), split_stream(b""), empty, empty), *parts]
        grams, gram_idx = factorize_keys(np.concatenate([part.grams for part in parts]))
        words, word_idx = distinct(pa.concat_arrays([part.words for part in parts]))
        gram_counts = np.zeros(len(grams), np.int64)
        word_counts = np.zeros(len(words), np.int64)
        np.add.at(
            gram_counts, gram_idx, np.concatenate([part.gram_counts for part in parts])
        )
        np.add.at(
            word_counts, word_idx, np.concatenate([part.word_counts for part in parts])
        )
        return cls(grams, words, gram_counts, word_counts)

    def events(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the events and their counts, taken from the highest-order grams."""
        events = extract_events(self.grams)
        return events, self.gram_counts[len(self.grams) - len(events) :]

    def packets(self, num_shards: int, sender: int) -> pa.RecordBatch:
        """Partition the keys into ``num_shards`` and serialize one packet per non-empty shard."""
        gram_order, gram_offsets = partition_grams(self.grams, num_shards)
        word_order, word_offsets = partition_words(self.words, num_shards)
        stream, byte_offsets = join_stream(self.words.take(word_order))
        rows = []
        for shard in np.flatnonzero(np.diff(gram_offsets + word_offsets)).tolist():
            start, stop = word_offsets[shard : shard + 2]
            word_idx = word_order[start:stop]
            gram_idx = gram_order[gram_offsets[shard] : gram_offsets[shard + 1]]
            row = {
                "shard": shard,
                "sender": sender,
                "keys": len(gram_idx) + len(word_idx),
                "grams": pack_numbers(
                    np.diff(self.grams.take(gram_idx), prepend=np.uint64(0))
                ),
                "words": zstandard.compress(
                    stream[byte_offsets[start] : byte_offsets[stop]], 1
                ),
            }
            if self.gram_counts is not None:
                row["gram_values"] = pack_numbers(self.gram_counts.take(gram_idx))
                row["word_values"] = pack_numbers(self.word_counts.take(word_idx))
            rows.append(row)
        return build_packet_batch(rows)


def partition_grams(
    grams: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``grams`` by shard, and the shard offsets."""
    return _partition_by_hash(mix(grams & _CONTEXT_MASK), num_shards)


def partition_words(words: pa.Array, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``words`` by shard, and the shard offsets."""
    return _partition_by_hash(hash_words(words), num_shards)


def build_packet_batch(rows: list[dict]) -> pa.RecordBatch:
    """Build a record batch matching :data:`PACKET_SCHEMA`, with nulls for missing fields."""
    return pa.RecordBatch.from_pylist(rows, pa.schema(_PACKET_FIELDS))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dicts, copying one row at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def join_stream(words: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte stream of space-terminated ``words``, and the word offsets within it."""
    return unpack_binary_array(pc.binary_join_element_wise(words, "", " "))


def split_stream(stream: bytes) -> pa.Array:
    """Split a byte stream produced by :func:`join_stream` back into words."""
    return pc.split_pattern(
        pa.array([stream], pa.binary()).view(pa.string()), " "
    ).flatten()[:-1]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress integers, splitting them into byte planes for a better compression ratio.

    Planes are stored least significant first, and all-zero high planes are dropped.
    """
    bit_width = int(numbers.view(f"u{numbers.itemsize}").max(initial=1)).bit_length()
    planes = [
        numbers.view(np.uint8)[i :: numbers.itemsize] for i in range(-(-bit_width // 8))
    ]
    return zstandard.compress(np.concatenate([np.uint8([len(planes)]), *planes]), 1)


def unpack_numbers(packed: bytes, dtype: type) -> np.ndarray:
    """Decode integers serialized by :func:`pack_numbers`."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    planes = data[1:].reshape(data[0], -1)
    numbers = np.zeros(planes.shape[1], dtype)
    for i, plane in enumerate(planes):
        numbers.view(np.uint8)[i :: numbers.itemsize] = plane
    return numbers


def _partition_by_hash(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition hashes, so a coarse shard overlaps only a few shards of a finer split."""
    shard_ids = ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    return np.argsort(shard_ids, kind="stable"), lengths_to_offsets(
        np.bincount(shard_ids, minlength=num_shards)
    )
