"""Queries that run each operator on a full table in a data directory, hashing large outputs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, sha2, size

from hoopmill.llm import (
    ann,
    bpe,
    divergence,
    exact_dedup,
    importance,
    jaccard,
    language_id,
    lm_scoring,
    mixing,
    substring_dedup,
    suffix_dedup,
    token_counts,
    top_k,
)
from hoopmill.llm.corpus import in_fold, repartition_if_small

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

# (modulus, remainder) of the fold held out from each model's training data.
LANGUAGE_TEST_FOLD = (5, 0)
SCORING_TEST_FOLD = (7, 2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, which has at least ``doc_id``, ``text``, ``lang`` and ``source``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, which has at least ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    duplicates = exact_dedup.find_duplicates(read_documents(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 1,024-token context."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and summarize what remains of each document."""
    deduped = substring_dedup.remove_repeated_passages(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize what remains of each document."""
    return suffix_dedup.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard.find_near_duplicate_groups(read_documents(spark, data_dir))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    held_out = in_fold(*SCORING_TEST_FOLD)
    scores = lm_scoring.score_documents(
        docs, lm_scoring.train_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sampling schedule for a corpus-sized training mix with more balanced sources."""
    return mixing.build_mixing_schedule(
        repartition_if_small(read_documents(spark, data_dir))
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    return bpe.encode_and_decode(
        docs, resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbors by inner product for every 50th embedding."""
    vectors = top_k.quantize(read_embeddings(spark, data_dir))
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on four fifths of the corpus."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark and its rank in a 10% sample."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return importance.rank_documents(
        repartition_if_small(read_documents(spark, data_dir)), target
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top five neighbors by cosine similarity for every 50th embedding."""
    embeddings = read_embeddings(spark, data_dir)
    return ann.search(ann.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much and where each source's vocabulary diverges from others in its language."""
    return divergence.audit_sources(
        repartition_if_small(read_documents(spark, data_dir))
    )
