"""Minimal perfect hashing of 32-byte digests, using multi-level bit arrays (BBHash).

At each level a key hashes to one bit. Keys without a collision set their bit, and colliding keys
move to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
The structure takes about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from hoopmill.llm.arrays import mix

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the ``n`` keys that it was built from onto ``0 .. n - 1``."""

    level_sizes: list[int]
    bits: bytes

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so verify matches."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        bit_ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            bit_indices = level_offset + _hash_to_slots(keys[pending], level, size)
            found = bits[bit_indices]
            slots[pending[found]] = bit_ranks[bit_indices[found]]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Build a perfect hash from distinct keys, given as rows of four unsigned 64-bit integers."""
    levels = []
    while len(keys):
        if len(levels) == 64:
            raise ValueError("the keys are not distinct")
        size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
        bit_indices = _hash_to_slots(keys, len(levels), size)
        levels.append(np.bincount(bit_indices, minlength=size) == 1)
        keys = keys[~levels[-1][bit_indices]]
    bits = b"".join(np.packbits(level).tobytes() for level in levels)
    return PerfectHash([len(level) for level in levels], bits)


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for lane in keys.T:
        hashes = mix(hashes ^ lane)
    return (hashes % np.uint64(size)).view(np.int64)
