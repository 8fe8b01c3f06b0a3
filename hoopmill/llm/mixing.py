"""Temperature-based mixing of sources, using only built-in DataFrame functions.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the
natural mix and 0 makes it uniform. The exponent is found by bisection so that the weights reach the
target entropy, unless a source would exceed the epoch limit first.

Each source then fills its quota of the token budget. Its documents are hashed into blocks, each
epoch reads the blocks in a new seeded order, and reading stops once the quota is reached. With
``n`` documents there are ``sqrt(n)`` blocks, which limits window partitions to about as many rows.
To avoid skew, duplicate rows are counted first and spread across the blocks in chunks (``lot``).
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from hoopmill.llm.corpus import deduplicate_by_key, sanitize_text, word_count
from hoopmill.operators.ordering import accumulate, with_row_number
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import stage, stage_bucketed

_BISECTION_STEPS = 60
_MAX_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Settings for the target source mix.

    ``target_entropy`` is in bits. If it is None, ``evenness`` interpolates the target between the
    entropy of the natural mix (0) and the uniform mix (1). No source is read more than
    ``max_epochs`` times, even if that misses the target. The token budget is ``budget_ratio`` times
    the corpus's token count.
    """

    target_entropy: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget_ratio: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_ratio <= self.max_epochs:
            raise ValueError("budget_ratio must be positive and at most max_epochs")


def choose_exponent(size_counts: Mapping[int, int], config: MixConfig) -> float:
    """Return the mixing exponent, given a mapping of token total to number of sources."""
    if len(size_counts) < 2:
        return 1.0

    def entropy(exponent: float) -> float:
        normalizer = _total_weight(size_counts, exponent)
        weights = {size: size**exponent / normalizer for size in size_counts}
        return -math.fsum(
            size_counts[size] * w * math.log2(w) for size, w in weights.items()
        )

    def max_source_epochs(exponent: float) -> float:
        budget = config.budget_ratio * _total_weight(size_counts, 1)
        return (
            budget
            * min(size_counts) ** (exponent - 1)
            / _total_weight(size_counts, exponent)
        )

    target = config.target_entropy
    if target is None:
        target = entropy(1) + config.evenness * (entropy(0) - entropy(1))
    return max(_bisect(entropy, target), _bisect(max_source_epochs, config.max_epochs))


def add_source_weights(totals: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns based on ``source_tokens``.

    Only distinct totals are collected to the driver: fewer than ``sqrt(2 t)`` for ``t`` tokens.
    """
    size_counts = dict(totals.groupBy("source_tokens").count().collect())
    exponent = choose_exponent(size_counts, config)
    weight = F.pow("source_tokens", lit(exponent)) / (
        _total_weight(size_counts, exponent) or 1
    )
    quota = F.round(weight * config.budget_ratio * _total_weight(size_counts, 1)).cast(
        "long"
    )
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def build_mixing_schedule(
    docs: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (0-based), ``block``,
    ``position``, and the source's ``exponent``, ``weight`` and ``quota``. ``position`` runs from 0
    to 1 in every source, so sorting by it interleaves the sources by weight. A document is sampled
    if its midpoint lies within the quota, so the quota is met to within half a document.

    ``tokens`` is the document size and defaults to the word count. Documents with a null or zero
    size are never sampled. A null source is treated as a separate source. Null ids, duplicate ids
    and duplicate rows are treated as ordinary documents, other columns are ignored, and empty input
    gives empty output.
    """
    return _schedule_samples(docs, config, tokens).select(
        "key.doc_id",
        "key.source",
        *("n_tokens", "epoch", "block", "position", "exponent", "weight", "quota"),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return the full rows of ``docs``, once per sample in :func:`build_mixing_schedule`.

    Rows with the same id, source and text are all represented by one of them.
    """
    sample_counts = _schedule_samples(docs, config, tokens).groupBy("key", "lot")
    sample_counts = stage(sample_counts.agg(count("*").alias("copies")), "drawn")
    rows = deduplicate_by_key(docs, _key()).join(sample_counts, "key")
    if sample_counts.filter("lot > 0").count():
        # An explicit partition count stops Spark coalescing chunks that are small until exploded.
        rows = rows.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "key", "lot"
        )
    return rows.select("row", _explode_copies()).select("row.*")


def assign_training_order(
    mixed: DataFrame, tokens: Column, seed: int = MixConfig.seed
) -> DataFrame:
    """Add ``epoch`` and ``position`` to the mixed rows, replacing any existing such columns.

    This depends only on the rows, so other steps can run between :func:`mix_sources` and this one.
    Repeats of the same id and source are numbered as epochs, from 0. Each epoch of a source is a
    seeded permutation of blocks, along which ``position`` runs from 0 to 1 by cumulative
    ``tokens``. Sorting by it interleaves the sources evenly and keeps a document's repeats in
    separate epochs. Rows with a null id count as repeats of each other, and a null size as 0.
    """
    doc_key = struct(col("source").cast("string").alias("source"), "doc_id").alias(
        "key"
    )
    n_tokens = coalesce(tokens.cast("long"), lit(0)).alias("n_tokens")
    row_id = monotonically_increasing_id().alias("serial")
    # Bucket consecutive rows into chunks and join positions back by chunk to avoid shuffling rows.
    chunk_id = expr(f"serial DIV {_MAX_CHUNK_ROWS} AS lot")
    rows = mixed.select(row_id, doc_key, n_tokens, struct("*").alias("row"))
    rows = stage_bucketed(rows.select("*", chunk_id), "mixed", "lot")

    numbered = with_row_number(
        rows.drop("row", "lot"), ["key"], ["n_tokens", "serial"], "epoch"
    )
    samples = numbered.withColumns(
        {"epoch": col("epoch") - 1, "pool": struct("key.source")}
    )
    sources = aggregate_with_separate_shuffle(
        rows.select(struct("key.source").alias("pool"), "n_tokens"),
        ["pool"],
        expr("greatest(sum(n_tokens), 1) AS source_tokens"),
        expr("ceil(sqrt(count(*))) AS blocks"),
    )
    block = xxhash64(lit(seed), "epoch", pmod(xxhash64(lit(seed), "key"), "blocks"))
    samples = stage(samples.join(sources, "pool").withColumn("block", block), "draws")

    sort_keys = ["epoch", "block", xxhash64(lit(seed), "epoch", "key"), "key"]
    ends = accumulate(
        samples.withColumn("end", col("n_tokens")), ["pool"], sort_keys, {"end": F.sum}
    )
    positions = ends.selectExpr(
        "serial", "epoch", "(end - n_tokens / 2) / source_tokens AS position"
    )
    chunks = positions.groupBy(chunk_id).agg(
        expr("sort_array(collect_list(struct(serial, epoch, position))) AS places")
    )
    assignment = expr("places[int(serial - places[0].serial)]")
    updated = col("row").withField("epoch", assignment["epoch"])
    updated = updated.withField("position", assignment["position"])
    return (
        rows.join(chunks.hint("shuffle_hash"), "lot")
        .select(updated.alias("row"))
        .select("row.*")
    )


def _schedule_samples(
    docs: DataFrame, config: MixConfig, tokens: Column | None
) -> DataFrame:
    tokens = word_count() if tokens is None else tokens
    doc_sizes = docs.groupBy(_key(), tokens.cast("long").alias("n_tokens"))
    doc_sizes = stage(doc_sizes.agg(count("*").alias("copies")), "sizes")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.filter("n_tokens > 0").withColumn(
        "pool", struct("key.source")
    )
    totals = doc_sizes.groupBy("pool").agg(
        expr("sum(copies * n_tokens) AS source_tokens"),
        expr("ceil(sqrt(sum(copies))) AS blocks"),
    )
    sources = add_source_weights(stage(totals, "sources"), config)
    first_block = pmod(xxhash64(lit(config.seed), "key"), "blocks")
    chunks = (
        _split_copies_into_chunks(doc_sizes)
        .join(sources.select("pool", "blocks"), "pool")
        .withColumn("block", (first_block + col("lot")) % col("blocks"))
    )
    block_schedule = stage(_schedule_blocks(chunks, sources, config.seed), "visits")

    window = Window.partitionBy("pool", "block", "epoch").orderBy(
        xxhash64(lit(config.seed), "epoch", "key"), "key", "n_tokens", "lot"
    )
    return (
        chunks.join(block_schedule, ["pool", "block"])
        .withColumn(
            "lot_start",
            col("block_start") + _exclusive_running_sum("lot_tokens", window),
        )
        .select("*", _explode_copies())
        .withColumn(
            "position", expr("(lot_start + copy * n_tokens + n_tokens / 2) / quota")
        )
        .filter("position <= 1")
    )


def _split_copies_into_chunks(doc_sizes: DataFrame) -> DataFrame:
    """Split each row's ``copies`` into numbered chunks of bounded size. Most rows need only one."""
    return (
        doc_sizes.withColumn(
            "lot", expr(f"explode(sequence(0L, (copies - 1) DIV {_MAX_CHUNK_ROWS}))")
        )
        .withColumn(
            "copies",
            expr(f"least({_MAX_CHUNK_ROWS}, copies - lot * {_MAX_CHUNK_ROWS})"),
        )
        .withColumn("lot_tokens", expr("copies * n_tokens"))
    )


def _explode_copies() -> Column:
    return explode(expr("sequence(0L, copies - 1)")).alias("copy")


def _schedule_blocks(chunks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's blocks that start within the source's quota, with their token offsets."""
    window = Window.partitionBy("pool", "epoch").orderBy(
        xxhash64(lit(seed), "pool", "epoch", "block"), "block"
    )
    start = col("epoch") * col("source_tokens") + _exclusive_running_sum(
        "block_tokens", window
    )
    return (
        aggregate_with_separate_shuffle(
            chunks, ["pool", "block"], F.sum("lot_tokens").alias("block_tokens")
        )
        .join(sources, "pool")
        .withColumn("epoch", explode(expr("sequence(0, int(quota DIV source_tokens))")))
        .withColumn("block_start", start)
        .filter("block_start < quota")
        .select("pool", "block", "epoch", "block_start", "exponent", "weight", "quota")
    )


def _key() -> Column:
    doc_id = col("doc_id").cast("long")
    source = col("source").cast("string")
    text_hash = xxhash64(sanitize_text())
    return struct(
        doc_id.alias("doc_id"), source.alias("source"), text_hash.alias("tag")
    ).alias("key")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)


def _total_weight(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(
        n_sources * size**exponent for size, n_sources in size_counts.items()
    )


def _bisect(func: Callable[[float], float], limit: float) -> float:
    """Return the smallest exponent in [0, 1] where decreasing ``func`` is <= ``limit``, else 1."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if func(mid) <= limit else (mid, high)
    return high
