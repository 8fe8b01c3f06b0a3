"""Find which of each shard's hashes occur more than once in the corpus.

A shard has about one hash per word, far too many to shuffle as individual rows. Instead, it
partitions them into buckets and sends each bucket one packet (a row of packed arrays) of
deduplicated hashes. Each bucket sums the counts and returns only the repeated hashes to each shard.
A hash takes one entry per shard regardless of its frequency, so buckets are not skewed.

Each hash is reduced to its bucket and a 32-bit key. The number of buckets equals the number of
shards, so the false positive rate does not grow with the corpus. Callers verify the matches.

With very many shards, per-bucket packets would be nearly empty, so the shuffle runs in two stages.
The ``n`` buckets form ``sqrt(n)`` groups. Each shard sends one packet per group to a relay, which
merges the packets of ``sqrt(n)`` shards and sends one packet to each bucket in the group. ``steps``
holds each hash's offset from the packet's bucket (first stage) or shard (second stage).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopmill.llm.arrays import (
    LOW_32_MASK,
    build_binary_array,
    unpack_binary_array,
    run_offsets,
)

PACKET_SCHEMA = "shard long, bucket long, keys binary, counts binary, steps binary"

MAX_COUNT = (1 << 15) - 1
MAX_DIRECT_BUCKETS = 2048


def pack_hashes(
    shard: int, num_buckets: int, hashes: np.ndarray, indexed: np.ndarray | bool = True
) -> pa.Table:
    """Build one shard's packets. Only hashes ``indexed`` in at least one shard will be reported."""
    flagged_keys = np.sort(_keys(hashes, num_buckets) << 1 | indexed)
    runs = run_offsets(flagged_keys >> 1)
    last_in_run = flagged_keys[runs[1:] - 1]
    counts = np.minimum(np.diff(runs), MAX_COUNT).astype("<u2") << 1 | (
        last_in_run & 1
    ).astype("<u2")
    bucket = (last_in_run >> 33).view(np.int64)
    keys = (last_in_run >> 1).astype("<u4")
    if (group_size := _run_length(num_buckets)) == 1:
        return _build_packets(shard, bucket, keys, counts)
    return _build_packets(
        shard, bucket - bucket % group_size, keys, counts, bucket % group_size
    )


def count_repeated_hashes(packets: DataFrame, num_buckets: int) -> DataFrame:
    """Return packets with each shard's repeated indexed hashes and their total counts."""
    if (group_size := _run_length(num_buckets)) > 1:
        relays = packets.withColumn("relay", col("shard") - col("shard") % group_size)
        packets = relays.groupBy("bucket", "relay").applyInArrow(
            relay_packets, PACKET_SCHEMA
        )
    return packets.groupBy("bucket").applyInArrow(_count_bucket_repeats, PACKET_SCHEMA)


def relay_packets(packets: pa.Table) -> pa.Table:
    """Regroup the packets of the shards starting at ``relay`` into one packet per bucket."""
    keys, offsets = _unpack(packets["keys"], "<u4")
    counts, steps = (_unpack(packets[name], "<u2")[0] for name in ("counts", "steps"))
    relay = packets["relay"][0].as_py()
    order = np.argsort(steps, kind="stable")
    bucket = packets["bucket"][0].as_py() + steps.take(order).astype(np.int64)
    shard_steps = np.repeat(packets["shard"].to_numpy() - relay, np.diff(offsets))
    return _build_packets(
        relay, bucket, keys.take(order), counts.take(order), shard_steps.take(order)
    )


def look_up_repeat_counts(
    responses: pa.Table, num_buckets: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the count of each of a shard's hashes, capped at ``MAX_COUNT``; 0 if not reported."""
    keys, offsets = _unpack(responses["keys"], "<u4")
    bucket = np.repeat(responses["bucket"].to_numpy(), np.diff(offsets)).view(np.uint64)
    indices = pc.index_in(_keys(hashes, num_buckets), pa.array(bucket << 32 | keys))
    counts = np.append(_unpack(responses["counts"], "<u2")[0], np.uint16(0))
    return counts.take(indices.fill_null(len(keys)).to_numpy())


def _count_bucket_repeats(packets: pa.Table) -> pa.Table:
    keys, offsets = _unpack(packets["keys"], "<u4")
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (sorted_keys & LOW_32_MASK).view(np.int64)
    runs = run_offsets(sorted_keys >> 32)
    counts = _unpack(packets["counts"], "<u2")[0].take(order)
    totals = np.add.reduceat(counts >> 1, runs[:-1], dtype=np.int64)
    is_reported = (totals > 1) & np.logical_or.reduceat(counts & 1, runs[:-1])

    repeat_counts = np.zeros(len(keys), "<u2")
    run_lengths = np.diff(runs)
    capped_totals = np.minimum(totals[is_reported], MAX_COUNT)
    repeat_counts[order[np.repeat(is_reported, run_lengths)]] = np.repeat(
        capped_totals, run_lengths[is_reported]
    )
    hits = np.flatnonzero(repeat_counts)
    shard = np.repeat(
        packets["shard"].to_numpy(), np.diff(np.searchsorted(hits, offsets))
    )
    if len(steps := _unpack(packets["steps"], "<u2")[0]):
        shard += steps.take(hits)
    return _build_packets(
        shard, packets["bucket"][0].as_py(), keys[hits], repeat_counts[hits]
    )


def _build_packets(
    shard: np.ndarray | int,
    bucket: np.ndarray | int,
    keys: np.ndarray,
    counts: np.ndarray,
    steps: np.ndarray | None = None,
) -> pa.Table:
    """Build one packet per run of consecutive hashes with the same shard and bucket."""
    shard, bucket = np.broadcast_arrays(shard, bucket)
    offsets = run_offsets(shard, bucket)
    steps = (
        (counts[:0], 0 * offsets) if steps is None else (steps.astype("<u2"), offsets)
    )
    columns = {
        "shard": shard[offsets[:-1]],
        "bucket": bucket[offsets[:-1]],
        "keys": build_binary_array(keys, offsets),
        "counts": build_binary_array(counts, offsets),
        "steps": build_binary_array(*steps),
    }
    return pa.table(columns)


def _run_length(num_buckets: int) -> int:
    return 1 if num_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(num_buckets) + 1


def _keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return keys with the bucket in the upper 32 bits and the hash's low bits in the lower 32."""
    return (hashes >> 32) * np.uint64(num_buckets) & ~LOW_32_MASK | hashes & LOW_32_MASK


def _unpack(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary_array(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
