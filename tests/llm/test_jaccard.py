"""Tests for the Jaccard join and connected components against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmill.llm import jaccard, parity_sketch
from hoopmill.llm.components import connected_components
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    HEAVILY_DUPLICATED_DOCS,
    mutate_text,
    sort_rows,
    random_text,
)

JACCARD_THRESHOLD = Fraction(4, 5)


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([JACCARD_THRESHOLD, Fraction(1, 4)]),
)
def test_sets_at_threshold_have_overlapping_signature_prefixes(
    num_shared, split, threshold
):
    num_unshared = int(num_shared / threshold) - num_shared
    words = [f"{split}-{number}" for number in range(num_shared + num_unshared)]
    num_left_only = int(num_unshared * split)
    texts = [
        " ".join(words[: num_left_only + num_shared]),
        " ".join(words[num_left_only:]),
    ]
    shingle_sets = parity_sketch.build_shingle_sets(pa.array(texts), 1)
    prefixes = [set(), set()]
    for rows, signatures, offsets in parity_sketch.cell_signatures(
        shingle_sets, threshold
    ):
        for row, row_signatures in zip(rows, np.split(signatures, offsets[1:-1])):
            prefix_length = (
                parity_sketch.max_symmetric_difference(
                    shingle_sets.sizes[row], threshold
                )
                + 1
            )
            prefixes[row].update(np.sort(row_signatures)[:prefix_length].tolist())
    assert prefixes[0] & prefixes[1]


def test_groups_edge_case_rows_and_pairs_near_threshold(documents):
    rows = [
        *EDGE_CASE_DOCS,
        (10, "One two"),
        (11, "one\nTWO "),
        (12, "one two three"),
        (13, "É"),
        (14, "é"),
    ]
    for size in (5, 65, 80, 130, 160, 1000):
        for seed, num_shared in ((size, size * 4 // 5), (-size - 1, size * 4 // 5 - 1)):
            words = random_text(str(seed), size + 4).split()
            rows += enumerate(
                [" ".join(words), " ".join(words[: num_shared + 4])], 100 + len(rows)
            )
    actual = values(
        jaccard.find_near_duplicate_groups(documents(rows), count_links=True)
    )
    assert actual == sort_rows(plain.near_duplicate_groups(rows, 5, JACCARD_THRESHOLD))
    assert [row[0] - row[2] for row in actual if row[0] in range(100, 200)] == [
        0,
        1,
        0,
        0,
    ] * 6


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("width", "threshold"), [(5, JACCARD_THRESHOLD), (2, Fraction(9, 10))]
)
def test_large_groups_chains_and_near_misses_across_tiles(documents, width, threshold):
    rng = random.Random(width)
    base = random_text("base", 120)
    texts = [mutate_text(base, n, 1 + n % 4) for n in range(70)] + [base + " end"] * 30
    texts += [
        random_text("notice", 80) + " " + random_text(n, 4 + n % 14) for n in range(40)
    ]
    chain = random_text("chain", 600).split()
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 400, 10)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    options = {"tile_shingles": 1500, "shard_bytes": 8000, "count_links": True}
    result = jaccard.find_near_duplicate_groups(
        documents(rows), width, float(threshold), **options
    )
    assert values(result) == sort_rows(
        plain.near_duplicate_groups(rows, width, threshold)
    )


def test_handles_heavily_duplicated_rows_and_non_unique_ids(documents):
    base = random_text("base", 120)
    rows = [
        *HEAVILY_DUPLICATED_DOCS,
        *((50, random_text(n, 78 if n % 2 else 60)) for n in range(10, 40)),
    ]
    rows += [
        (50 if n % 3 else 100 + n, mutate_text(base, n, 1 + n % 5)) for n in range(45)
    ]
    result = jaccard.find_near_duplicate_groups(
        documents(rows), tile_shingles=1500, count_links=True
    )
    assert values(result) == sort_rows(
        plain.near_duplicate_groups(rows, 5, JACCARD_THRESHOLD)
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 150))]
    edges += [(301, 302), (302, 303), (303, 301), (303, 301), (400, 400)]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(values(result)) == {
        n: c for n, c in plain.components(edges).items() if n != c
    }
