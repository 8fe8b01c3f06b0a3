"""Exact n-gram and word counts, stored in a sharded Spark table that scales with the corpus.

The table has one packet per shard, and the shard count depends on the number of distinct keys.
Counts are combined by tree aggregation: a task writes to at most a few hundred shards at once, and
each level sums its input before repartitioning it more finely. This keeps packets full regardless
of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hoopmill.llm.arrays import concat_nonempty_ranges, find_sorted, lengths_to_offsets
from hoopmill.llm.context_mixing import (
    NUM_TREES,
    BitCode,
    Predictions,
    Predictors,
    choose_trees,
    distinct_grams,
    build_huffman_code,
    get_leaf_indices,
)
from hoopmill.llm.corpus import estimate_shard_count, shard_count_for_total
from hoopmill.llm.count_packets import (
    PACKET_SCHEMA,
    Counts,
    partition_grams,
    partition_words,
    iter_rows,
    pack_numbers,
    build_packet_batch,
    unpack_numbers,
)
from hoopmill.sources.scratch import stage

BatchCounter = Callable[[Iterable[pa.RecordBatch]], Iterator[Counts]]

SHARD_KEYS = 1 << 19
FAN_OUT = 256

# Each shard replica serves about as many lookups as this many requesters issue in total.
_REQUESTERS_PER_SHARD = 32
_NUM_LEAVES = 256 * NUM_TREES
_TOKENS = _NUM_LEAVES
_VOCABULARY = _NUM_LEAVES + 1


@dataclass(frozen=True)
class CommonGrams:
    """A cache of sorted ``grams``, with their per-decision ``entries`` indexed by ``offsets``."""

    grams: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray


EMPTY_COMMON_GRAMS = CommonGrams(
    np.zeros(0, np.uint64), np.zeros(0, np.int16), np.zeros(1, np.int64)
)


@dataclass(frozen=True)
class ShardedLookup:
    """Task-side client for lookups in a count table with the given number of ``shards``.

    Responses omit the keys, so the reading task reconstructs the order of its requested keys.
    """

    shards: int
    code: BitCode

    def questions(
        self,
        events: np.ndarray,
        words: pa.Array,
        asker: int,
        common: CommonGrams = EMPTY_COMMON_GRAMS,
    ) -> pa.RecordBatch:
        """Build request packets for distinct words and the uncached n-grams of sorted events."""
        grams = distinct_grams(events)
        _, is_common = find_sorted(common.grams, grams)
        return Counts(grams[~is_common], words).packets(self.shards, asker)

    def opinions(
        self,
        events: np.ndarray,
        responses: pa.Table,
        common: CommonGrams = EMPTY_COMMON_GRAMS,
    ) -> Predictions:
        """Build predictions from the responses to :meth:`questions` for the same events."""
        grams = distinct_grams(events)
        indices, is_common = find_sorted(common.grams, grams)
        starts = common.offsets.take(indices)
        rare_indices = np.flatnonzero(~is_common)
        rare_indices = rare_indices.take(
            partition_grams(grams.take(rare_indices), self.shards)[0]
        )
        starts[rare_indices] = (
            common.offsets[-1]
            + lengths_to_offsets(self.code.decisions(grams.take(rare_indices)))[:-1]
        )
        entries = np.concatenate(
            [common.entries, _concat_packet_values(responses, "gram_values", np.int16)]
        )
        return Predictions(self.code, events, entries, starts)

    def word_counts(self, words: pa.Array, responses: pa.Table) -> np.ndarray:
        """Return word counts from the responses to :meth:`questions` for the same words."""
        counts = np.zeros(len(words), np.int64)
        counts[partition_words(words, self.shards)[0]] = _concat_packet_values(
            responses, "word_values", np.int64
        )
        return counts


@dataclass(frozen=True)
class CorpusCounts:
    """The count ``table``, with the total number of ``tokens`` and the ``vocabulary`` size."""

    table: DataFrame
    lookup: ShardedLookup
    tokens: int
    vocabulary: int

    def answer(
        self, requests: DataFrame, askers: int, leave_one_out: bool = False
    ) -> DataFrame:
        """Return the n-gram entries and word counts for each request packet.

        With many requesters, requests are salted and the table is replicated to avoid hot shards.
        """
        code = self.lookup.code

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, packets in groupby(iter_rows(batches), itemgetter("shard", "lane")):
                yield from _answer_lookups(code, packets, leave_one_out)

        num_salts = askers // (self.lookup.shards * _REQUESTERS_PER_SHARD) + 1
        replica_cols = {
            "sender": lit(None),
            "lane": expr(f"explode(sequence(0, {num_salts - 1}))"),
        }
        salted_requests = requests.withColumn(
            "lane", expr(f"pmod(xxhash64(sender), {num_salts})")
        )
        combined = salted_requests.unionByName(
            self.table.withColumns(replica_cols)
        ).repartition("shard", "lane")
        # A shard's counts have a null sender and sort first, so its requests can be streamed.
        return combined.sortWithinPartitions("shard", "lane", "sender").mapInArrow(
            serve_requests, PACKET_SCHEMA
        )

    def commonest(self, limit: int) -> CommonGrams:
        """Collect the most frequent n-grams of each shard, at most ``limit`` in total."""
        code = self.lookup.code
        limit_per_shard = limit // self.lookup.shards

        def select_top_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packet in iter_rows(batches):
                shard_counts = Counts.unpack(packet)
                grams = np.sort(
                    shard_counts.grams.take(
                        np.argsort(-shard_counts.gram_counts)[:limit_per_shard]
                    )
                )
                entries = Predictors(
                    code, shard_counts.grams, shard_counts.gram_counts
                ).entries(grams)
                payload = {
                    "grams": pack_numbers(grams),
                    "gram_values": pack_numbers(entries),
                }
                yield build_packet_batch([{"shard": packet["shard"], **payload}])

        top_grams = (
            self.table.filter(lit(limit_per_shard > 0))
            .mapInArrow(select_top_grams, PACKET_SCHEMA)
            .toArrow()
        )
        grams = _concat_packet_values(top_grams, "grams", np.uint64)
        order = np.argsort(grams)
        lengths = code.decisions(grams)
        offsets = lengths_to_offsets(lengths[order])
        indices = concat_nonempty_ranges(lengths_to_offsets(lengths)[order], offsets)
        return CommonGrams(
            grams[order],
            _concat_packet_values(top_grams, "gram_values", np.int16)[indices],
            offsets,
        )


def count_corpus(
    df: DataFrame,
    count_fn: BatchCounter,
    num_slices: int,
    shard_keys: int = SHARD_KEYS,
    fan_out: int = FAN_OUT,
) -> CorpusCounts:
    """Aggregate the output of ``count_fn`` over ``df``, about ``num_slices`` full slices."""
    num_shards, num_salts = _plan_partitions(
        shard_count_for_total(df.sparkSession, num_slices, 1), fan_out
    )
    table = _aggregate_level(df, count_fn, num_shards, num_salts)
    while True:
        target_shards = estimate_shard_count(table, col("keys"), shard_keys)
        if num_salts == 1 and target_shards <= num_shards <= 2 * target_shards:
            break
        num_shards, num_salts = _plan_partitions(target_shards, num_shards * fan_out)
        table = _aggregate_level(table, _unpack_counts, num_shards, num_salts)

    trees = choose_trees(_collect_totals(table, choose_trees())[:_NUM_LEAVES])
    totals = _collect_totals(table, trees)
    lookup = ShardedLookup(num_shards, build_huffman_code(trees, totals[:_NUM_LEAVES]))
    return CorpusCounts(table, lookup, int(totals[_TOKENS]), int(totals[_VOCABULARY]))


def _plan_partitions(num_tasks: int, max_shards: int) -> tuple[int, int]:
    """Return the shard count and salts per shard needed to spread work over ``num_tasks`` tasks."""
    num_shards = min(num_tasks, max_shards)
    return num_shards, -(-num_tasks // num_shards)


def _aggregate_level(
    df: DataFrame, count_fn: BatchCounter, num_shards: int, num_salts: int
) -> DataFrame:
    """Run one level of the tree aggregation and stage the totals for each shard and salt.

    All slices of a task share one salt, so a retried task can safely slice its input differently.
    """

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in count_fn(batches):
            yield counts.packets(
                num_shards, sender=TaskContext.get().partitionId() % num_salts
            )

    def merge_counts(partials: pa.Table) -> pa.Table:
        merged = Counts.total(_unpack_counts(partials.to_batches())).packets(
            1, sender=0
        )
        return pa.Table.from_batches([merged]).set_column(
            0, "shard", partials["shard"][:1]
        )

    packets = df.mapInArrow(partition_counts, PACKET_SCHEMA)
    return stage(
        packets.groupBy("shard", "sender").applyInArrow(merge_counts, PACKET_SCHEMA),
        "counts",
    )


def _unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Counts]:
    return map(Counts.unpack, iter_rows(batches))


def _collect_totals(table: DataFrame, trees: np.ndarray) -> np.ndarray:
    """Return the count of each tree leaf, followed by the token count and the vocabulary size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_VOCABULARY + 1, np.int64)
        for shard_counts in _unpack_counts(batches):
            events, counts = shard_counts.events()
            np.add.at(sums, get_leaf_indices(events, trees), counts)
            sums[[_TOKENS, _VOCABULARY]] += shard_counts.word_counts.sum(), len(
                shard_counts.words
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums > 0]})

    sparse_totals = (
        table.mapInArrow(sum_partition, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(_VOCABULARY + 1, np.int64)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return totals


def _answer_lookups(
    code: BitCode, packets: Iterator[dict], leave_one_out: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the responses for one shard. Its counts, if it has any, must be the first packet."""
    first = next(packets)
    if first["sender"] is None:
        shard_counts = Counts.unpack(first)
    else:
        shard_counts = Counts.total([])
        packets = chain([first], packets)
    predictors = Predictors(
        code, shard_counts.grams, shard_counts.gram_counts, leave_one_out
    )
    word_counts = np.append(shard_counts.word_counts, 0)

    for batch in _batch_packets(packets):
        requests = list(map(Counts.unpack, batch))
        indices = pc.index_in(
            pa.concat_arrays([request.words for request in requests]),
            shard_counts.words,
        )
        counts = word_counts.take(indices.fill_null(len(shard_counts.words)).to_numpy())
        counts = np.split(
            counts,
            lengths_to_offsets([len(request.words) for request in requests])[1:-1],
        )
        responses = [
            {
                "shard": packet["shard"],
                "sender": packet["sender"],
                "gram_values": pack_numbers(predictors.entries(request.grams)),
                "word_values": pack_numbers(request_counts),
            }
            for packet, request, request_counts in zip(
                batch, requests, counts, strict=True
            )
        ]
        yield build_packet_batch(responses)


def _batch_packets(packets: Iterator[dict]) -> Iterator[list[dict]]:
    """Batch packets to about ``SHARD_KEYS`` keys, since each lookup hashes the whole shard."""
    batch, num_keys = [], 0
    for packet in packets:
        batch.append(packet)
        num_keys += packet["keys"]
        if num_keys >= SHARD_KEYS:
            yield batch
            batch, num_keys = [], 0
    if batch:
        yield batch


def _concat_packet_values(packets: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Unpack and concatenate the values in ``column`` from all packets, in shard order."""
    parts = packets.select(["shard", column]).sort_by("shard")[column].to_pylist()
    return np.concatenate(
        [np.zeros(0, dtype), *[unpack_numbers(part, dtype) for part in parts]]
    )
