"""A Bloom filter that prunes wide rows before a shuffle when few of them match the join keys.

Joining text rows to a list of ids shuffles every row unless the list is small enough to broadcast.
Ten bits per id are enough to drop nearly all non-matching rows at scan time. The filter is a table
of 4 KB bitmap blocks, built and probed with built-in functions; all bits for a key fall in one
block. It can return false positives but never false negatives, so an exact join must follow.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from hoopmill.sources.scratch import materialize, stage

MAX_BYTES_SETTING = "spark.hoopmill.maxKeyFilterBytes"
DEFAULT_MAX_BYTES = 128 << 20

_BLOCK_BITS = 1 << 15
_NUM_HASHES = 4
# The false positive rate is about 1 in 85 at ten bits per key, and 30% at three bits per key.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 10, 3


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter.

    Attributes:
        bitmaps: One bitmap per non-empty block. If None, every row passes the filter.
        blocks: The total number of blocks.
    """

    bitmaps: DataFrame | None = None
    blocks: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, key: Column | str, checkpoint: bool = False
    ) -> "KeyFilter":
        """Build a filter from an integer key column, treating null as a key of its own.

        ``rows`` is read twice. The filter is capped at ``spark.hoopmill.maxKeyFilterBytes``; if
        that is too small to be selective, a pass-through filter is returned. With ``checkpoint``,
        the bitmaps are checkpointed instead of staged, so they do not appear among the input files
        of the filtered DataFrame.
        """
        max_bytes = int(
            rows.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
        )
        key_count = rows.count()
        num_blocks = min(
            key_count * _BITS_PER_KEY // _BLOCK_BITS + 1, 8 * max_bytes // _BLOCK_BITS
        )
        if num_blocks * _BLOCK_BITS <= key_count * _LEAST_BITS_PER_KEY:
            return cls()
        bitmaps = (
            rows.select(
                _block_index(key, num_blocks).alias("_block"),
                explode(array(*_bit_positions(key))),
            )
            .groupBy("_block")
            .agg(bitmap_construct_agg("col").alias("_bitmap"))
        )
        return cls(
            materialize(bitmaps) if checkpoint else stage(bitmaps, "filter"), num_blocks
        )

    def candidates(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return rows whose key is in the filter, plus any false positives, without a shuffle."""
        return rows if self.bitmaps is None else self._probe(rows, key, "left_semi")

    def strangers(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return rows whose key is definitely absent: the complement of :meth:`candidates`."""
        return (
            rows.limit(0)
            if self.bitmaps is None
            else self._probe(rows, key, "left_anti")
        )

    def _probe(self, rows: DataFrame, key: Column | str, how: str) -> DataFrame:
        conditions = [self.bitmaps["_block"] == _block_index(key, self.blocks)]
        conditions += [
            _is_bit_set(self.bitmaps["_bitmap"], position)
            for position in _bit_positions(key)
        ]
        return rows.join(broadcast(self.bitmaps), reduce(and_, conditions), how)


def _hash(key: Column | str, seed: int, modulus: int) -> Column:
    key_column = col(key) if isinstance(key, str) else key
    return pmod(xxhash64(lit(seed), key_column.cast("long")), lit(modulus))


def _block_index(key: Column | str, num_blocks: int) -> Column:
    return _hash(key, _NUM_HASHES, num_blocks)


def _bit_positions(key: Column | str) -> list[Column]:
    return [_hash(key, seed, _BLOCK_BITS).cast("int") for seed in range(_NUM_HASHES)]


def _is_bit_set(bitmap: Column, place: Column) -> Column:
    byte = substring(bitmap, shiftright(place, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), place % 8) == 1
