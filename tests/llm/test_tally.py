"""Tests for counting repeated hashes, with and without an intermediate relay stage."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hoopmill.llm import tally
from hoopmill.llm.arrays import mix

SHARD_HASHES = 1_300_000


@pytest.mark.parametrize("buckets", [12, 12_000_000])
def test_returns_repeated_hash_counts_to_each_shard(spark, buckets):
    keys = np.random.default_rng(0).integers(3000, size=(12, 300))
    hashed_keys = mix(keys.astype(np.uint64))
    shards = {n // 3 * (buckets // 4) + n % 3: row for n, row in enumerate(hashed_keys)}
    packets = pa.concat_tables(
        [tally.pack_hashes(n, buckets, row) for n, row in shards.items()]
    )
    repeat_counts = tally.count_repeated_hashes(
        spark.createDataFrame(packets), buckets
    ).toArrow()

    totals = np.bincount(keys.ravel())[keys]
    for (shard, hashes), expected in zip(shards.items(), totals * (totals > 1)):
        counts = repeat_counts.filter(pc.field("shard") == shard)
        assert (
            tally.look_up_repeat_counts(counts, buckets, hashes).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize("buckets", [125_000, 12_500_000], ids=["1 TB", "100 TB"])
def test_shuffle_bytes_per_hash_stay_bounded_as_corpus_grows(buckets):
    hashes = mix(np.arange(SHARD_HASHES, dtype=np.uint64))
    fanout = math.isqrt(buckets) + 1
    direct, sent = (tally.pack_hashes(0, count, hashes) for count in (60, buckets))
    relay_input = sent.take([0] * fanout).set_column(0, "shard", [range(fanout)])
    relayed = tally.relay_packets(relay_input.append_column("relay", [[0] * fanout]))
    for packets in (sent, relayed):
        assert len(packets) <= fanout
        assert packets.nbytes < 1.5 * direct.nbytes
