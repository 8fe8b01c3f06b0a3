"""Tests for importance resampling and its radix sort against pure Python references."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hoopmill.llm import importance, radix_sort
from hoopmill.llm.importance import SamplingConfig, HashedNgramFeatures
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    HEAVILY_DUPLICATED_DOCS,
    sort_rows,
    random_text,
)

TARGET_DOCS = [
    (0, random_text("target", 300, vocabulary=200)),
    (1, None),
    (2, "Ünïcode, WORDS; w1_w2"),
]


def buckets(text, features):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(text))
    ngrams = [
        " ".join(words[start : start + length])
        for length in range(1, features.longest + 1)
        for start in range(len(words) - length + 1)
    ]
    return len(words), [
        zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams
    ]


def expected_ranking(rows, target, config, features):
    """Return the ID, feature count, weight, score and rank for each (id, text) row."""
    corpus_counts, target_counts = (
        Counter(bucket for _, text in dataset for bucket in buckets(text, features)[1])
        for dataset in (rows, target)
    )
    corpus_size = corpus_counts.total() + features.buckets
    target_size = target_counts.total() + features.buckets
    eligible, ineligible = [], []
    for doc_id, text in rows:
        word_count, doc_buckets = buckets(text, features)
        ratios = [
            (target_counts[bucket] + 1)
            * corpus_size
            / ((corpus_counts[bucket] + 1) * target_size)
            for bucket in doc_buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            1, len(doc_buckets)
        )
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        (eligible if word_count >= config.min_words else ineligible).append(
            (doc_id, len(doc_buckets), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = config.percent * len(eligible) // 100
    ranked = enumerate(eligible + ineligible, start=1)
    return sort_rows(
        [(*row, rank if rank <= sample_size else None) for rank, row in ranked]
    )


@given(st.lists(st.binary(max_size=60) | st.binary(min_size=47, max_size=300)))
def test_crc32_matches_zlib(strings):
    checksums = importance.compute_crc32(pa.array(strings, pa.binary()))
    assert checksums.tolist() == list(map(zlib.crc32, strings))


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("rows", "target", "draw", "features"),
    [
        (
            EDGE_CASE_DOCS,
            TARGET_DOCS,
            SamplingConfig(percent=70),
            HashedNgramFeatures(),
        ),
        (
            HEAVILY_DUPLICATED_DOCS,
            [],
            SamplingConfig(percent=100, min_words=0, seed=1),
            HashedNgramFeatures(longest=3, buckets=97),
        ),
    ],
)
def test_weights_scores_and_ranks_match_reference(
    documents, rows, target, draw, features
):
    result = importance.rank_documents(
        documents(rows), documents(target), draw, features
    )
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert values(result) == expected_ranking(rows, target, draw, features)


def test_resample_preserves_schema_and_favors_documents_similar_to_target(documents):
    rows = [
        (n, random_text(n, 60, vocabulary=200 if n % 4 == 0 else 10_000))
        for n in range(200)
    ] * 2
    docs = documents(rows)
    target = [(0, random_text("target", 20_000, vocabulary=200))]
    sampled = importance.resample(docs, documents(target))
    assert sampled.dtypes == docs.dtypes
    ids = values(sampled, "doc_id")
    assert ids == [
        row[0]
        for row in expected_ranking(
            rows, target, SamplingConfig(), HashedNgramFeatures()
        )
        if row[-1]
    ]
    assert sum(doc_id % 4 == 0 for doc_id in ids) > 0.7 * len(ids) == 28


@pytest.mark.parametrize(
    ("majors", "minors", "digit_bits"),
    [
        ([-3, 0, 0, 0, 4, None], range(-9, 9), 3),
        ([7], [-(2**63), -1, 0, 1, 2**40, 2**63 - 1, None], 16),
        ([5], [5], 1),
    ],
)
def test_radix_sort_is_stable(spark, majors, minors, digit_bits):
    rng = random.Random(digit_bits)
    rows = [
        (rng.choice(majors), rng.choice(minors), row_index) for row_index in range(300)
    ]
    df = spark.createDataFrame(rows, "digit long, position long, rank long")
    result = radix_sort.rank_by_radix_sort(
        df, [col("digit"), col("position")], digit_bits, 17
    )
    assert values(result, "rank", "row.*") == [
        (n, *row) for n, row in enumerate(sort_rows(rows), 1)
    ]


def test_radix_sort_avoids_single_partition_and_range_partitioning(spark, capsys):
    radix_sort.rank_by_radix_sort(spark.range(100), [col("id") % 3]).explain()
    assert not re.search("SinglePartition|rangepartitioning", capsys.readouterr().out)


def test_rejects_out_of_range_settings(spark):
    for invalid_call in (
        lambda: SamplingConfig(percent=101),
        lambda: HashedNgramFeatures(buckets=importance.MAX_BUCKETS + 1),
        lambda: radix_sort.rank_by_radix_sort(
            spark.range(1), [col("id")], digit_bits=17
        ),
    ):
        with pytest.raises(ValueError, match="must be"):
            invalid_call()


def test_resample_reduces_kl_divergence_from_target(spark):
    features = HashedNgramFeatures(buckets=256)
    random_choices = random.Random(0).choices

    def generate_text(prefix):
        return " ".join(
            f"{prefix}{number}" for number in random_choices(range(40), k=100)
        )

    def bucket_probabilities(rows):
        counts = Counter(
            bucket for _, text in rows for bucket in buckets(text, features)[1]
        )
        return [(counts[bucket] + 1) / (counts.total() + 256) for bucket in range(256)]

    rows = [
        (n, generate_text("like" if n % 4 == 0 else "other")) for n in range(200)
    ] + [(None, None)]
    target_rows = [(n, generate_text("like")) for n in range(50)]
    schema = "doc_id long, text string"
    docs, target = (
        spark.createDataFrame(dataset, schema) for dataset in (rows, target_rows)
    )
    baseline_kl = importance.kl_divergence_from_target(docs, target, features)
    terms = [
        p * math.log(p / q)
        for p, q in zip(bucket_probabilities(target_rows), bucket_probabilities(rows))
    ]
    assert baseline_kl == pytest.approx(sum(terms))
    sampled = importance.resample(docs, target, features=features)
    assert (
        importance.kl_divergence_from_target(sampled, target, features)
        < baseline_kl / 2
    )
    assert importance.kl_divergence_from_target(docs.limit(0), target.limit(0)) == 0
