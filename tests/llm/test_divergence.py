"""Tests for the source divergence audit, checked against a dense pure-Python reference."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from hoopmill.llm import divergence, term_counts
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, random_text

# Produces synthetic words without digits, some of which sort differently in UTF-8 and UTF-16.
_DIGIT_TRANSLATION = str.maketrans("0123456789", "aBcdeFgé￮😀")


def text(seed, length, vocabulary=60):
    return random_text(seed, length, vocabulary).translate(_DIGIT_TRANSLATION)


MIXED_SOURCE_DOCS = [
    *((n, text(n, 30), "xx", "hot") for n in range(40)),
    *((n, text(n, 25, vocabulary=20), "xx", f"s{n % 3}") for n in range(12)),
    *(
        (n, text(n, 40), None if n % 2 else "", None if n % 3 else "é")
        for n in range(15)
    ),
    *[(1, text("tie", 45), "xx", "piled")] * 4,
    (2, "42 ... 7", "xx", "no terms"),
    (3, text("alone", 9), "yy", "one"),
    (4, None, "yy", "other"),
    *(
        (doc_id, body, "zz", f"s{i % 2}")
        for i, (doc_id, body) in enumerate(EDGE_CASE_DOCS)
    ),
]


def distance(p, q):
    return (p - q) ** 2 // (p + q)


def expected_divergence(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, body, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", plain.ascii_lower(body))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    findings = defaultdict(list)
    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        p = {
            source: smoothed_frequencies(term_freqs, vocab)
            for source, term_freqs in sources.items()
        }
        q = smoothed_frequencies(sum(sources.values(), Counter()), vocab)
        for left, right in permutations(sources, 2):
            pair_distance = sum(
                distance(p[left][term], p[right][term]) for term in vocab
            )
            findings[lang, left, "pair"].append((-pair_distance, right))
        for source, term_freqs in sources.items():
            overrepresented = [
                term for term in vocab if term_freqs[term] and p[source][term] > q[term]
            ]
            scored = [
                (-distance(p[source][term], q[term]), term) for term in overrepresented
            ]
            findings[lang, source, "term"] = sorted(scored)[:top_terms]
    return sorted(
        (*group, item, -value, rank)
        for group, items in findings.items()
        for rank, (value, item) in enumerate(sorted(items), start=1)
    )


def smoothed_frequencies(counts, vocab):
    denominator = sum(counts[term] + 2 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // denominator for term in vocab}


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("digest_bits", [63, 6, 1])
def test_audit_is_exact_despite_hash_collisions(documents, digest_bits):
    result_df = divergence.audit_sources(
        documents(MIXED_SOURCE_DOCS), 3, 4, digest_bits, tile_counts=50
    )
    assert [data_type for _, data_type in result_df.dtypes] == [
        *["string"] * 4,
        "bigint",
        "int",
    ]
    assert values(result_df) == expected_divergence(MIXED_SOURCE_DOCS, 3, 4)


def test_tiled_comparison_of_many_sources_matches_reference(documents):
    rows = [(n, text(n, n % 7), "xx", f"s{n % 150}") for n in range(400)]
    assert values(
        divergence.audit_sources(documents(rows), tile_counts=300)
    ) == expected_divergence(rows, 10, 10)


def test_smoothed_frequency_is_exact_for_counts_in_the_trillions(spark):
    counts = [0, 2**63 // 10**9 - 3, 2**63 // 10**9 - 2, 7 * 10**12 + 1]
    df = spark.createDataFrame(
        [(n, 9 * 10**12, 11) for n in counts], ["n", "total", "terms"]
    )
    expected = [1 + 10**9 * (n + 2) // (9 * 10**12 + 22) for n in counts]
    assert (
        values(df.select(divergence._share("n", "total").alias("p")), "p") == expected
    )


def test_counts_omit_term_column_and_colliding_terms_get_unique_ids(documents):
    texts_df = term_counts.select_labelled_texts(
        documents([(1, "one two three two", "xx", "web")])
    )
    result = term_counts.count_terms(texts_df, min_documents=1, digest_bits=1)
    assert "term" not in result.counts.columns
    term_rows = values(
        result.counts.join(result.spellings, "digest"), "term", "n", "digest < 0"
    )
    assert [row[:2] for row in term_rows] == [("one", 1), ("three", 1), ("two", 2)]
    assert sum(row[2] for row in term_rows) >= 2
