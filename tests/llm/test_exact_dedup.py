"""Tests for exact deduplication within a table and against historical documents."""

import numpy as np
import pytest

from hoopmill.llm import exact_dedup
from hoopmill.llm.key_filter import MAX_BYTES_SETTING
from hoopmill.llm.perfect_hash import build_perfect_hash
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 10_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 0
    perfect_hash = build_perfect_hash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        build_perfect_hash(np.ones((2, 4), np.uint64))


def test_keeps_largest_id_per_duplicate_group(documents):
    rows = [
        *EDGE_CASE_DOCS,
        *((n, "hot" if n % 3 == 0 else f"text {n % 170}") for n in range(-500, -100)),
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    result = exact_dedup.find_duplicates(documents(rows), keys_per_shard=16)
    assert values(result, *RESULT_COLUMNS) == sort_rows(expected)


def test_stored_index_deduplicates_new_documents_against_history(
    spark, documents, tmp_path
):
    history = documents([(1, "old"), (2, "old"), (None, "unnamed"), (3, "Case")])
    exact_dedup.build_index(history).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    new_docs = documents(
        [(10, "old"), (11, "new"), (12, "new"), (13, "unnamed"), (14, "case")]
    )
    assert values(
        exact_dedup.find_duplicates(new_docs, history, index), *RESULT_COLUMNS
    ) == [
        (10, 2, 1, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 13, 1, True),
        (14, 14, 1, True),
    ]


def test_stale_index_entries_do_not_drop_documents(documents):
    index = exact_dedup.build_index(
        documents([(1, "edited"), (2, "deleted"), (3, "same")])
    )
    history = documents([(1, "edited since"), (3, "same")])
    new_docs = documents(
        [(10, "edited"), (11, "edited"), (12, "deleted"), (13, "same")]
    )
    assert values(exact_dedup.drop_duplicates(new_docs, history, index), "doc_id") == [
        11,
        12,
    ]


def test_index_requires_history(documents):
    with pytest.raises(ValueError, match="history"):
        exact_dedup.find_duplicates(documents([]), index=documents([]))


def test_heavily_duplicated_rows_share_a_result_without_join_explosion(spark):
    doc_id_expr = "element_at(array(NULL, 1, 9), int(id % 3) + 1) AS doc_id"
    docs = spark.range(150_000).selectExpr(
        doc_id_expr, "'one text' AS text", "id % 7 AS extra"
    )
    result_counts = exact_dedup.find_duplicates(docs).groupBy(*RESULT_COLUMNS).count()
    assert values(result_counts) == [
        (n, 9, 150_000, n == 9, 50_000) for n in (1, 9, None)
    ]
    assert values(exact_dedup.drop_duplicates(docs)) == [(9, "one text", 0)]


@pytest.mark.parametrize("filter_bytes", [0, 4096, 1 << 20])
def test_deduplication_is_independent_of_bloom_filter_size(
    spark, configure, filter_bytes
):
    configure(
        {
            MAX_BYTES_SETTING: str(filter_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id % 15000) AS text", "1 AS _block", "2 AS key"
    )
    deduplicated = exact_dedup.drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == list(range(5000, 20_000))
