"""Tests for the LLM queries on the sample corpus and on empty tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from hoopmill.llm import definitions, queries
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm import plain

SQL_BY_QUERY = {
    queries.exact_duplicates: definitions.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
    queries.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
    queries.benchmark_like_documents: definitions.BENCHMARK_LIKE_DOCUMENTS_SQL,
    queries.source_divergence: definitions.SOURCE_DIVERGENCE_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.document_token_counts,
    queries.source_mix,
    queries.encoded_documents,
    queries.repeated_byte_strings,
    queries.document_scores,
    queries.document_languages,
    queries.similar_embeddings,
)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def read_column_by_doc_id(data_dir, name):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[name].to_pylist()))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_definition(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, small_dir, tmp_path, query):
    for name in ("documents.parquet", "embeddings.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_encoded_documents_hashes_token_ids_and_decoded_bytes(
    spark, small_dir, library_encoding
):
    expected = []
    for doc_id, text in read_column_by_doc_id(small_dir, "text").items():
        ids = library_encoding.encode_ordinary(text)
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), sha256(ids_csv.encode()), sha256(text.encode()))
        )
    assert values(queries.encoded_documents(spark, small_dir)) == expected


def test_repeated_byte_strings_hashes_deduplicated_bytes(spark, small_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_doc_id(small_dir, "text").items()
    }
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), plain.repeated_spans([*texts.values()], 200)
    ):
        deduped = bytes(plain.remove_spans(text, spans))
        expected.append(
            (doc_id, len(text), len(text) - len(deduped), len(spans), sha256(deduped))
        )
    assert values(queries.repeated_byte_strings(spark, small_dir)) == expected


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "lang")
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_held_out_documents_are_excluded_from_training_and_compress_well(
    spark, sample_dir
):
    texts = read_column_by_doc_id(sample_dir, "text")
    train_ids = [n for n in texts if zlib.crc32(b"%d" % n) % 7 != 2]
    held_out = queries.document_scores(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == texts.keys() - train_ids
    assert held_out[0].train_tokens == sum(
        len(plain.words(texts[n])) + 1 for n in train_ids
    )
    assert sorted(row.bits_per_byte for row in held_out)[len(held_out) // 2] < 2.6
