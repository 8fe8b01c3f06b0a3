"""Audit vocabulary divergence between the sources of each language.

Each source has a smoothed relative frequency (its *share*) for every term in its language's
vocabulary, stored as integer parts per billion. The distance between shares ``p`` and ``q`` is
their triangular discrimination, ``(p - q)**2 // (p + q)``. The audit sums this over all terms for
each pair of sources, and reports the terms each source overuses most relative to its language. The
computation runs on term digests; only the reported terms are joined back to their text.

Term counts are sparse, and all terms absent from a source have the same share. Each pair of sources
therefore starts from a baseline distance that assumes every term is absent, which is then corrected
using only the nonzero counts. Corrections are computed in tiles, each pairing one shard of a
language's terms with one block of its sources.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, lit, when

from hoopmill.llm.arrays import distinct, row_sums, run_offsets, combine_chunks
from hoopmill.llm.term_counts import (
    DIGEST_BITS,
    GROUP_KEYS,
    count_terms,
    select_labelled_texts,
)
from hoopmill.sources.scratch import stage

_SCALE = 1_000_000_000
_PSEUDOCOUNT = 2
_SOURCES_PER_BLOCK = 64
_HALF_DISTANCES_SCHEMA = "lang string, source string, item string, halves long"


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    digest_bits: int = DIGEST_BITS,
    tile_counts: int = 1 << 18,
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each finding.

    A language's vocabulary consists of the terms found in at least ``min_documents`` of its rows.
    Rows with part ``pair`` give a source's distance to every other source of its language, so their
    number is quadratic in the number of sources. Rows with part ``term`` give the ``top_terms``
    terms that occur in the source with a higher share than in the language overall. Ranks start at
    1 and are ordered by descending value, with ties broken by item in UTF-8 order. A tile holds up
    to about ``tile_counts`` counts. Neither ``tile_counts`` nor ``digest_bits`` affects the result.

    A null text, language or source is treated as an empty string. A source with no terms still gets
    its pair rows, with distance 0 if the language's vocabulary is empty. Duplicate rows are each
    counted, ids and other columns are ignored, and empty input gives empty output.
    """
    texts = select_labelled_texts(docs)
    terms = count_terms(texts, min_documents, digest_bits)
    group_totals = stage(
        _compute_group_totals(texts, terms.counts, tile_counts), "groups"
    )
    shares = terms.counts.join(group_totals, GROUP_KEYS).withColumn(
        "p", _share("n", "total")
    )
    distances = _compute_source_distances(shares, group_totals)
    overused = _find_overused_terms(shares, terms.spellings, top_terms)
    return _rank_findings(distances, "pair").union(
        _rank_findings(overused, "term").filter(col("rank") <= top_terms)
    )


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, tile_counts: int
) -> DataFrame:
    """Return each group's totals, its language's totals, and its share for an ``absent`` term."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_counts = min(tile_counts, counts.count() // num_partitions + 1)
    lang_window = Window.partitionBy("lang")
    source_totals = (
        counts.select(*GROUP_KEYS, "n", "is_first")
        .unionByName(texts.select(*GROUP_KEYS), allowMissingColumns=True)
        .groupBy(*GROUP_KEYS)
        .agg(
            expr("coalesce(sum(n), 0) AS total"),
            expr("count(n) AS counts"),
            expr("count_if(is_first) AS firsts"),
        )
    )
    with_lang_totals = source_totals.select(
        *GROUP_KEYS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("firsts").over(lang_window).alias("terms"),
        ceil(F.sum("counts").over(lang_window) / tile_counts).alias("shards"),
        ceil(F.count("*").over(lang_window) / _SOURCES_PER_BLOCK).alias("blocks"),
    )
    absent_share = when(col("terms") > 0, _share("0", "total")).otherwise(1)
    return with_lang_totals.withColumn("absent", absent_share)


def _compute_source_distances(shares: DataFrame, group_totals: DataFrame) -> DataFrame:
    """Compute the distance (``value``) from each source to every other source (``item``).

    A term present in both sources is processed once from each side, so distances are accumulated
    in half units and divided by two at the end.
    """
    other_sources = group_totals.selectExpr(
        "lang",
        "source AS item",
        "absent AS item_absent",
        "pmod(xxhash64(source), blocks) AS block",
        "shards",
    )
    explode_blocks = "explode(sequence(0, blocks - 1)) AS block"
    baseline = (
        group_totals.selectExpr(*GROUP_KEYS, "terms", "absent", explode_blocks)
        .repartition("lang", "block")
        .join(other_sources, ["lang", "block"])
        .selectExpr(
            *GROUP_KEYS,
            "item",
            f"2 * terms * {_distance_sql('absent', 'item_absent')} AS halves",
        )
    )

    tile_keys = ("lang", "shard", "block")
    tiled_shares = shares.selectExpr(
        *GROUP_KEYS,
        "digest",
        "p",
        "absent",
        "pmod(digest, shards) AS shard",
        explode_blocks,
    )
    tiled_sources = other_sources.filter("shards > 0").withColumn(
        "shard", expr("explode(sequence(0, shards - 1))")
    )
    corrections = (
        tiled_shares.groupBy(*tile_keys)
        .cogroup(tiled_sources.toDF(*tiled_sources.columns).groupBy(*tile_keys))
        .applyInArrow(_compute_tile_corrections, _HALF_DISTANCES_SCHEMA)
        .selectExpr(
            "lang", "stack(2, source, item, item, source) AS (source, item)", "halves"
        )
    )
    return (
        baseline.union(corrections)
        .filter("source <> item")
        .groupBy(*GROUP_KEYS, "item")
        .agg(expr("sum(halves) DIV 2 AS value"))
    )


def _compute_tile_corrections(present: pa.Table, others: pa.Table) -> pa.Table:
    """Compute one term shard's corrections to each source's distance from one block of sources."""
    sources, source_idx = distinct(combine_chunks(present["source"]))
    terms, term_idx = distinct(combine_chunks(present["digest"]))
    order = np.argsort(source_idx, kind="stable")
    offsets = run_offsets(source_idx[order])
    term_idx = term_idx[order]
    p = present["p"].to_numpy()[order]
    absent = present["absent"].to_numpy()[order[offsets[:-1]]]

    corrections = np.zeros((len(others), len(sources)), np.int64)
    positions = pc.index_in(others["item"], sources).to_pylist()
    for sums, position, other_absent in zip(
        corrections, positions, others["item_absent"].to_pylist()
    ):
        q = np.full(len(terms), other_absent)
        weights = np.full(len(terms), 2)
        if position is not None:
            other_rows = slice(offsets[position], offsets[position + 1])
            q[term_idx[other_rows]], weights[term_idx[other_rows]] = p[other_rows], 1
        q = q.take(term_idx)
        weights = weights.take(term_idx)
        sums += row_sums((p - q) ** 2 // (p + q) * weights, offsets)
        sums -= (
            (absent - other_absent) ** 2
            // (absent + other_absent)
            * row_sums(weights, offsets)
        )

    nonzero_others, nonzero_sources = np.nonzero(corrections)
    columns = {
        "lang": others["lang"].take(nonzero_others),
        "source": sources.take(nonzero_sources),
        "item": others["item"].take(nonzero_others),
        "halves": corrections[nonzero_others, nonzero_sources],
    }
    return pa.table(columns)


def _find_overused_terms(
    shares: DataFrame, spellings: DataFrame, top_terms: int
) -> DataFrame:
    """Return each group's most overused terms as ``item`` and ``value``, with ties at the cutoff."""
    overused = (
        shares.withColumn("q", _share("lang_n", "lang_total"))
        .filter("p > q")
        .selectExpr(*GROUP_KEYS, "digest", f"{_distance_sql('p', 'q')} AS value")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"))
    )
    cutoffs = (
        overused.withColumn("place", row_number)
        .filter(col("place") <= top_terms)
        .groupBy(*GROUP_KEYS)
        .agg(F.min("value").alias("cutoff"))
    )
    candidates = overused.join(stage(cutoffs, "cutoffs"), GROUP_KEYS).filter(
        "value >= cutoff"
    )
    with_term_text = stage(candidates, "finalists").join(spellings, "digest")
    return with_term_text.selectExpr(*GROUP_KEYS, "term AS item", "value")


def _rank_findings(findings: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return findings.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _share(count: str, total: str) -> Column:
    """Return a count's smoothed share in parts per billion, with a minimum of 1.

    Very large counts use decimal arithmetic to avoid 64-bit overflow.
    """
    smoothed = f"({count} + {_PSEUDOCOUNT}L)"
    divisor = f"({total} + {_PSEUDOCOUNT} * terms)"
    return 1 + expr(f"""if({smoothed} < {2**63 // _SCALE},
               {smoothed} * {_SCALE} DIV {divisor},
               CAST({smoothed} AS decimal(20, 0)) * {_SCALE} DIV {divisor})""")


def _distance_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"
