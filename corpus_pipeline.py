"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the shared directory, so losing an executor only requires recomputing part of one stage.
Every stage except the last preserves the input columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from hoopmill import build_session
from hoopmill.llm import bpe, exact_dedup, jaccard, language_id, mixing
from hoopmill.llm.corpus import in_fold, repartition_if_small
from hoopmill.llm.queries import (
    ENCODING_RANKS,
    LANGUAGE_TEST_FOLD,
    read_documents,
    resolve_tokenizer_path,
)
from hoopmill.sources.scratch import stage

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or too few words in any single known language.

    The model is trained on the labels in ``docs``; if there are none, all documents are dropped.
    The filter depends only on the text, so duplicate rows and null ids get no special handling.
    """
    model = language_id.train_language_model(docs.filter(~in_fold(*LANGUAGE_TEST_FOLD)))
    return language_id.filter_identified_languages(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty.

    Identical rows collapse to one, and non-null ids take precedence over null ids.
    """
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping all rows with the smallest id in each cluster.

    Rows with no words or a null id are never clustered and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A document appears once per time it is sampled; documents with no words are never sampled.
    Duplicate rows and null ids are sampled normally, and a null source counts as its own source.
    """
    return mixing.mix_sources(docs)


def balance_source_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Like :func:`balance_sources`, but base the quotas on token counts from :func:`tokenize`.

    This matters when sources differ in tokens per word, and costs an extra encoding pass.
    """
    token_ids = bpe.encode("text", bpe.BpeCodec(resolve_tokenizer_path(ENCODING_RANKS)))
    return mixing.mix_sources(docs, tokens=size(token_ids))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and the SHA-256 of the decoded text.

    The output also has ``source``, plus ``epoch`` and ``position``, which set the training order.
    Null or empty text yields no tokens, and long text is not truncated. Rows with the same id and
    source, including nulls, are assigned consecutive epochs. Other columns are dropped.
    """
    encoded_df = bpe.encode_and_decode(
        docs, resolve_tokenizer_path(ENCODING_RANKS), "source"
    ).select(
        "doc_id",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return mixing.assign_training_order(encoded_df, col("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Step]] = STAGES
) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = repartition_if_small(read_documents(spark, sf_dir))
    for name, step in stages:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--token-quotas", action="store_true", help="mix by tokens, not by words"
    )
    args = parser.parse_args(argv)
    steps = dict(STAGES) | (
        {"source_mixing": balance_source_tokens} if args.token_quotas else {}
    )
    run(build_session(), args.data, list(steps.items())).write.parquet(args.output)


if __name__ == "__main__":
    main()
