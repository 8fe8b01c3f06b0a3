"""Tests for the Bloom filter that prefilters joins with document text."""

import pytest

from hoopmill.llm.key_filter import MAX_BYTES_SETTING, KeyFilter
from tests.builders import values

NUM_ROWS = 200_000


@pytest.mark.parametrize(
    ("limit", "blocks", "errors"), [(1 << 20, 7, 0.015), (8192, 2, 0.3)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, configure, limit, blocks, errors
):
    configure({MAX_BYTES_SETTING: str(limit)})
    df = spark.range(NUM_ROWS)
    key_filter = KeyFilter.of(
        df.filter("id % 10 = 0").selectExpr("int(id) AS member"), "member"
    )
    assert key_filter.blocks == blocks
    assert sum(values(key_filter.bitmaps, "length(_bitmap)")) <= limit
    candidates = key_filter.candidates(df, "id")
    assert candidates.filter("id % 10 = 0").count() == NUM_ROWS // 10
    assert candidates.filter("id % 10 > 0").count() < errors * 0.9 * NUM_ROWS
    assert key_filter.strangers(df, "id").count() == NUM_ROWS - candidates.count()


@pytest.mark.parametrize("limit", [0, 4096])
def test_filter_is_disabled_when_keys_exceed_capacity(spark, configure, limit):
    configure({MAX_BYTES_SETTING: str(limit)})
    df = spark.range(NUM_ROWS)
    key_filter = KeyFilter.of(df.filter("id % 10 = 0"), "id")
    assert key_filter.bitmaps is None
    assert (
        key_filter.candidates(df, "id").count(),
        key_filter.strangers(df, "id").count(),
    ) == (NUM_ROWS, 0)


def test_handles_null_extreme_and_duplicate_keys(spark):
    keys = [-(2**63), 5, 5, 2**63 - 1, None]
    df = spark.createDataFrame(
        [(key, "own") for key in [*keys, 6]], "col long, _block string"
    )
    key_filter = KeyFilter.of(df.filter("col IS DISTINCT FROM 6"), "col")
    assert values(key_filter.candidates(df, "col"), "col") == keys
    assert values(key_filter.strangers(df, "col"), "col") == [6]


def test_empty_filter_rejects_all_rows(spark):
    key_filter = KeyFilter.of(spark.range(0), "id")
    assert key_filter.candidates(spark.range(9), "id").count() == 0
    assert key_filter.strangers(spark.range(9), "id").count() == 9


def test_probing_does_not_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    candidates = KeyFilter.of(spark.range(9), "id").candidates(
        spark.range(NUM_ROWS), "id"
    )
    assert (
        "hashpartitioning"
        not in candidates._jdf.queryExecution().executedPlan().toString()
    )
