"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
import re
from collections import Counter
from importlib.resources import files

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hoopmill.llm import definitions, mixing, queries
from tests.builders import values
from tests.comparison import connect
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows

LABELLED_DOCS = [(doc_id, text, "ww", None) for doc_id, text in EDGE_CASE_DOCS]
LEAST, GREATEST = -(2**63), 2**63 - 1
REMAINING_IDS_BY_STAGE = {
    "exact_dedup": [LEAST, -8, 2, 3, 4, 5, 6, 7, 7, 9, GREATEST, None],
    "near_dedup": [LEAST, -8, 1, 2, 3, 4, 5, 6, 6, 9, GREATEST, None, None, None],
    "source_mixing": [LEAST, -8, 4, 5, 6, 6, 7, 7, 9, GREATEST, None, None],
}


def test_language_filter_drops_documents_without_letters(spark, documents):
    docs = documents(LABELLED_DOCS)
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "unused")
    assert filtered.dtypes == docs.dtypes
    assert values(
        filtered.filter("doc_id BETWEEN 1 AND 7 AND doc_id != 4"), "doc_id"
    ) == [5, 6, 6, 7, 7]


@pytest.mark.parametrize("name", REMAINING_IDS_BY_STAGE)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, documents, name):
    docs = documents(LABELLED_DOCS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    rows = values(result)
    assert [row[0] for row in rows] == REMAINING_IDS_BY_STAGE[name]
    assert set(rows) <= set(values(docs))


def test_tokenize_encodes_all_edge_case_rows(spark, documents, library_encoding):
    encoded = corpus_pipeline.tokenize(spark, documents(LABELLED_DOCS), "unused")
    expected = [
        (doc_id, library_encoding.encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert values(encoded, "doc_id", "ids") == sort_rows(expected)
    assert values(encoded.filter("doc_id = 6"), "epoch") == [0, 1]
    assert set(values(encoded, "position BETWEEN 0 AND 1")) == {True}


def test_token_quotas_are_met_within_half_a_document(
    spark, documents, library_encoding
):
    # Synthetic sources with equal word counts but very different token counts.
    word_by_source = {"plain": "the", "dense": "qzxjvkwq", None: "3.14"}
    rows = [
        (n, f"{word} " * (3 + n % 5), "ww", s)
        for s, word in word_by_source.items()
        for n in range(60)
    ]

    def count_tokens(texts):
        return [
            (source, len(library_encoding.encode_ordinary(text)))
            for text, source in texts
        ]

    def sum_by_source(token_counts):
        return {
            source: sum(
                size for doc_source, size in token_counts if doc_source == source
            )
            for source in word_by_source
        }

    docs = documents([*rows, (None, None, "ww", "plain")])
    mixed = corpus_pipeline.balance_source_tokens(spark, docs, "unused")
    assert mixed.dtypes == docs.dtypes
    token_counts = count_tokens((text, source) for _, text, _, source in rows)
    input_totals = sum_by_source(token_counts)
    sampled_totals = sum_by_source(count_tokens(values(mixed, "text", "source")))
    exponent = mixing.choose_exponent(
        Counter(input_totals.values()), mixing.MixConfig()
    )
    assert exponent < 1
    quota_scale = sum(input_totals.values()) / sum(
        total**exponent for total in input_totals.values()
    )
    for source, total in input_totals.items():
        max_doc_tokens = max(
            size for doc_source, size in token_counts if doc_source == source
        )
        assert sampled_totals[source] == pytest.approx(
            quota_scale * total**exponent, abs=(max_doc_tokens + 1) / 2
        )


def test_pipeline_returns_no_rows_for_empty_input(spark, small_dir, tmp_path):
    filename = "documents.parquet"
    pq.write_table(
        pq.read_schema(f"{small_dir}/{filename}").empty_table(), tmp_path / filename
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, documents, name, step):
    assert step(spark, documents([]), "unused").collect() == []


def test_pipeline_outputs_tokens_for_one_document_per_duplicate_group(
    spark, small_dir, library_encoding, tmp_path
):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    with connect(small_dir) as connection:
        groups = {
            row[0]: row[2]
            for row in connection.sql(definitions.NEAR_DUPLICATES_SQL).fetchall()
        }

    corpus_pipeline.main([small_dir, str(tmp_path / "tokens")])
    rows = spark.read.parquet(str(tmp_path / "tokens")).collect()
    sampled_ids = {row.doc_id for row in rows}
    assert (
        len(rows) > len(sampled_ids) == len({groups[doc_id] for doc_id in sampled_ids})
    )
    assert len(sampled_ids) > 0.85 * len(set(groups.values()))
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    ordered_ids = [row.doc_id for row in sorted(rows, key=lambda row: row.position)]
    assert (
        sum(
            current_id == next_id
            for current_id, next_id in zip(ordered_ids, ordered_ids[1:])
        )
        <= 1
    )
    for doc_id, _, token_ids, n_tokens, digest, *_ in rows:
        assert (token_ids, n_tokens) == (
            library_encoding.encode_ordinary(texts[doc_id]),
            len(token_ids),
        )
        assert digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()


def test_readme_example_runs(spark, small_dir):
    readme = (files("hoopmill.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    corpus = queries.read_documents(spark, small_dir)
    archive = corpus.filter("doc_id < 100").selectExpr(
        "doc_id - 1000 AS doc_id", "text"
    )
    embeddings = queries.read_embeddings(spark, small_dir)
    namespace = {"docs": corpus, "archive": archive, "embeddings": embeddings}
    exec(example, namespace)
    assert 100 <= min(values(namespace["fluent"], "doc_id"))
    assert namespace["neighbours"].count() == 30
