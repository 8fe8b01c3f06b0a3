"""Tests for temperature-based source mixing weights and sampling schedules."""

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from hoopmill.llm.mixing import (
    MixConfig,
    choose_exponent,
    assign_training_order,
    mix_sources,
    build_mixing_schedule,
)
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, random_text

SIZES = [9000, 700, 150, 150]
SKEWED_DOCS = [
    (
        n,
        random_text(n, 5 + n % 11),
        None,
        "hot" if n < 400 else "warm" if n < 460 else None,
    )
    for n in range(470)
]


def weights(config):
    exponent = choose_exponent(Counter(SIZES), config)
    return [size**exponent / sum(other**exponent for other in SIZES) for size in SIZES]


def entropy(probabilities):
    return -sum(p * math.log2(p) for p in probabilities)


def test_exponent_achieves_target_entropy():
    assert entropy(
        weights(MixConfig(target_entropy=1.5, max_epochs=99))
    ) == pytest.approx(1.5)
    baseline_entropy = entropy([size / sum(SIZES) for size in SIZES])
    assert entropy(weights(MixConfig(evenness=0.5, max_epochs=99))) == pytest.approx(
        baseline_entropy / 2 + 1
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    capped_weights = weights(
        MixConfig(target_entropy=2, max_epochs=3, budget_ratio=0.5)
    )
    assert capped_weights[-1] * 0.5 * sum(SIZES) / SIZES[-1] == pytest.approx(3)


def test_unreachable_targets_use_nearest_feasible_mix():
    assert weights(MixConfig(target_entropy=0)) == pytest.approx(
        [0.9, 0.07, 0.015, 0.015]
    )
    assert weights(MixConfig(target_entropy=9, max_epochs=99)) == pytest.approx(
        [0.25] * 4
    )
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget_ratio=5)


def test_each_source_fills_quota_in_epoch_and_block_order(documents):
    by_source = defaultdict(list)
    for sample in (
        build_mixing_schedule(documents(SKEWED_DOCS)).orderBy("position").collect()
    ):
        by_source[sample.source].append(sample)
    assert sum(samples[0].weight for samples in by_source.values()) == pytest.approx(1)
    budget = sum(len(text.split()) for _, text, _, _ in SKEWED_DOCS)
    assert sum(samples[0].quota for samples in by_source.values()) == pytest.approx(
        budget, abs=2
    )

    for source, samples in by_source.items():
        assert sum(sample.n_tokens for sample in samples) == pytest.approx(
            samples[0].quota, abs=7.5
        )
        doc_ids = [row[0] for row in SKEWED_DOCS if row[3] == source]
        last_epoch = samples[-1].epoch
        for epoch in range(last_epoch):
            assert (
                sorted(sample.doc_id for sample in samples if sample.epoch == epoch)
                == doc_ids
            )
        assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(
            samples
        )
        block_keys = [(sample.epoch, sample.block) for sample in samples]
        assert (
            sum(a != b for a, b in zip(block_keys, block_keys[1:]))
            == len(set(block_keys)) - 1
        )
    assert (len(by_source["hot"]) < 400, len(by_source[None])) == (True, 4 * 10)


def reference_xxhash64(*fields):
    """Compute Spark's ``xxhash64`` for strings, nulls and (integer, byte width) pairs."""
    state = 42
    for field in filter(lambda field: field is not None, fields):
        is_text = isinstance(field, str)
        data = (
            field.encode()
            if is_text
            else field[0].to_bytes(field[1], "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_schedule_matches_sequential_reference(documents):
    docs_by_source = defaultdict(list)
    for doc_id, text, _, source in SKEWED_DOCS:
        docs_by_source[source].append(
            (((doc_id, 8), source, (reference_xxhash64(text), 8)), len(text.split()))
        )
    totals = {
        source: sum(size for _, size in source_docs)
        for source, source_docs in docs_by_source.items()
    }
    exponent = choose_exponent(Counter(totals.values()), MixConfig())

    expected, seed = [], (0, 4)
    for source, source_docs in docs_by_source.items():
        weight = totals[source] ** exponent / sum(
            total**exponent for total in totals.values()
        )
        quota = round(weight * sum(totals.values()))
        tokens_read = 0
        for epoch in range(5):
            epoch_rows = []
            for key, size in source_docs:
                block = reference_xxhash64(seed, *key) % math.ceil(
                    math.sqrt(len(source_docs))
                )
                block_sort_key = reference_xxhash64(
                    seed, source, (epoch, 4), (block, 8)
                )
                epoch_rows.append(
                    (
                        block_sort_key,
                        reference_xxhash64(seed, (epoch, 4), *key),
                        key[0][0],
                        block,
                        size,
                    )
                )
            for *_, doc_id, block, size in sorted(epoch_rows):
                if tokens_read + size / 2 <= quota:
                    expected.append(
                        (doc_id, epoch, block, (tokens_read + size / 2) / quota)
                    )
                tokens_read += size
    schedule = build_mixing_schedule(documents(SKEWED_DOCS))
    assert values(schedule, "doc_id", "epoch", "block", "position") == sorted(expected)


@pytest.mark.usefixtures("tiny_groups")
def test_training_order_interleaves_sources_and_keeps_epochs_sequential(documents):
    rows = [
        *SKEWED_DOCS,
        *SKEWED_DOCS[430:],
        *SKEWED_DOCS[465:],
        (None, None),
        (None, "no id"),
    ]
    docs = documents(rows)
    ordered = assign_training_order(docs, F.size(split("text", " ")))
    assert ordered.columns == [*docs.columns, "position"]
    samples = values(ordered, "position", "epoch", "doc_id", "text", "source")
    id_counts = Counter(row[0] for row in rows)
    expected = [
        (epoch, doc_id) for doc_id in id_counts for epoch in range(id_counts[doc_id])
    ]
    assert Counter(row[1:3] for row in samples) == Counter(expected)

    for source in ("hot", "warm", None):
        source_rows = [row for row in samples if row[4] == source and row[3]]
        assert [row[1] for row in source_rows] == sorted(row[1] for row in source_rows)
        sizes = [len(row[3].split()) for row in source_rows]
        midpoints = [
            (sum(sizes[:n]) + size / 2) / sum(sizes) for n, size in enumerate(sizes)
        ]
        assert [row[0] for row in source_rows] == pytest.approx(midpoints)


def test_training_order_assigns_all_positions_without_shuffling_full_rows(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 10_000, 1, 2).selectExpr(
        "id AS doc_id", "'a' AS source", "id + 1 AS n"
    )
    tables_before = spark.catalog.listTables()
    ordered = assign_training_order(df, col("n"))
    ordered.explain("formatted")
    assert not re.search(r"Exchange\nInput .*\brow#", capsys.readouterr().out)
    assert spark.catalog.listTables() == tables_before

    positions, sizes = zip(*values(ordered, "position", "n"), strict=True)
    assert sorted(sizes) == list(range(1, 10_001))
    total, ends = sum(sizes), accumulate(sizes)
    midpoints = [
        (end - size / 2) / total for end, size in zip(ends, sizes, strict=True)
    ]
    assert list(positions) == midpoints


def test_schedule_depends_on_seed_but_not_partitioning(documents):
    def collect_schedule(rows, num_partitions, seed):
        schedule = build_mixing_schedule(
            documents(rows, num_partitions), MixConfig(seed=seed)
        )
        return values(schedule, "doc_id", "position")

    assert (
        collect_schedule(SKEWED_DOCS, 1, 0)
        == collect_schedule(SKEWED_DOCS[::-1], 5, 0)
        != collect_schedule(SKEWED_DOCS, 1, 1)
    )


def test_edge_case_rows_are_emitted_once_per_sample(documents):
    docs = documents(EDGE_CASE_DOCS)
    mixed = mix_sources(docs, MixConfig(budget_ratio=2))
    assert mixed.dtypes == docs.dtypes
    expected = Counter(2 * [row for row in EDGE_CASE_DOCS if plain.words(row[1])])
    assert Counter(values(mixed, "doc_id", "text")) == expected


def test_schedule_uses_provided_token_counts_without_python_udfs(documents, capsys):
    schedule = build_mixing_schedule(
        documents([(1, ""), (None, "x"), (3, "")]), tokens=col("doc_id")
    )
    assert values(schedule, "doc_id", "n_tokens", "quota") == [(1, 1, 4), (3, 3, 4)]
    schedule.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_heavily_duplicated_rows_are_spread_across_blocks_and_sampled_individually(
    spark,
):
    docs = spark.range(40_000).selectExpr(
        "7 AS doc_id", "'two words' AS text", "'web' AS source"
    )
    schedule = build_mixing_schedule(docs, MixConfig(budget_ratio=0.75))
    samples = values(schedule, "round(position * quota)", "block")
    assert [midpoint for midpoint, _ in samples] == list(range(1, 60_000, 2))
    assert max(Counter(block for _, block in samples).values()) <= 5000
    mixed = (
        mix_sources(docs, MixConfig(budget_ratio=0.75)).groupBy(*docs.columns).count()
    )
    assert values(mixed) == [(7, "two words", "web", 30_000)]
