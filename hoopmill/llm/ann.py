"""Approximate nearest neighbour search by cosine, using an IVF index and adaptive dimension scans.

Each vector is rotated, assigned to the inverted list of its nearest centroid, and stored in column
blocks. A query first probes its few nearest lists. The k-th best score from that round is the
pruning threshold for the remaining probed lists, which are scanned in parallel across shards.

The number of probes needed depends on the data: a few lists if the vectors cluster well, most of
them otherwise. It is therefore estimated from the exact neighbours of a sample of the queries.

An index can be saved as two Parquet tables, which later jobs can search, extend and delete from.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hoopmill.llm.arrays import (
    build_list_array,
    unpack_list_array,
    offsets_to_row_indices,
    run_offsets,
)
from hoopmill.llm.dimension_scan import CANDIDATES_SCHEMA, Scan, Segment
from hoopmill.llm.vector_lists import Lists, fit_ivf_lists
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import stage

SAMPLE_QUERIES = 512

_SAMPLE_ROWS_PER_LIST = 32
# Independent of the core count, so search results are the same on every cluster.
_MIN_SHARDS = 16
_FIRST_ROUND_FRACTION = 1 / 8
_ROUTING_BATCH_SIZE = 512
_SEGMENT_KEYS = ["shard", "list"]
_SEGMENTS_SCHEMA = "shard long, list long, segment array<binary>"
_PROBES_SCHEMA = "array<struct<list: long, first_shard: long, last_shard: long>>"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the fitted ``lists`` model and the staged table of vector ``segments``."""

    lists: Lists
    segments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index from a directory written by :meth:`save`."""
        lists = Lists.from_table(spark.read.parquet(f"{path}/lists").toArrow())
        return cls(
            lists, spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
        )

    def save(self, path: str) -> None:
        """Save to a new directory. The model is written last, so a partial save cannot load."""
        self.segments.write.parquet(f"{path}/segments")
        model_df = self.segments.sparkSession.createDataFrame(self.lists.to_table())
        model_df.coalesce(1).write.parquet(f"{path}/lists")

    def ids(self) -> DataFrame:
        """Return the ``shard``, ``list`` and ``vec_id`` of every indexed vector."""

        def unpack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = [
                    np.frombuffer(buffer, np.int64)
                    for buffer in batch["ids"].to_pylist()
                ]
                yield batch.set_column(2, "ids", pa.array(ids, pa.list_(pa.int64())))

        return (
            self.segments.selectExpr(*_SEGMENT_KEYS, "segment[0] AS ids")
            .mapInArrow(unpack_ids, "shard long, list long, ids array<long>")
            .selectExpr(*_SEGMENT_KEYS, "explode(ids) AS vec_id")
        )


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade search speed against recall.

    Attributes:
        recall: Target fraction of the true neighbours contained in the probed lists, estimated on
            at most ``sample_queries`` queries.
        probes: Fixed number of lists to probe. If set, the estimate is skipped.
        significance: Probability that a single test prunes a candidate that only just qualifies.
            With 0 and all lists probed, the search is exact.
    """

    recall: float = 0.98
    sample_queries: int = SAMPLE_QUERIES
    probes: int | None = None
    significance: float = 0.005

    def __post_init__(self) -> None:
        if not (0 < self.recall <= 1 and 0 <= self.significance < 1):
            raise ValueError("recall must be in (0, 1] and significance in [0, 1)")
        if self.sample_queries < 1 or (self.probes is not None and self.probes < 1):
            raise ValueError("sample_queries and probes must be at least 1")


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 1 << 16,
    shard_values: int = 1 << 21,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of every valid ``embedding``, keyed by ``vec_id``.

    Centroids are fitted on at most ``sample_rows`` vectors, 32 per list. Within that limit, ``n``
    vectors get ``2 * sqrt(n)`` lists. Each shard holds about ``shard_values`` vector components.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or have a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated on id and vector,
    and other columns are ignored. Searching an empty index returns no rows.
    """
    vectors = stage(_filter_valid_embeddings(embeddings).distinct(), "vectors")
    count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    num_lists = max(1, min(math.isqrt(4 * count), sample_rows // _SAMPLE_ROWS_PER_LIST))
    sample = _collect_sample(
        vectors, count, min(sample_rows, num_lists * _SAMPLE_ROWS_PER_LIST), seed
    )
    train_vectors, dim = (sample["embedding"], dim) if count else (pa.array([[1.0]]), 1)
    num_shards = max(_MIN_SHARDS, count * dim // shard_values + 1)
    lists = fit_ivf_lists(train_vectors, dim, num_lists, num_shards, seed)
    return VectorIndex(lists, _build_segments(lists, vectors, seed))


def extend_index(
    index: VectorIndex, embeddings: DataFrame, seed: int = 0
) -> VectorIndex:
    """Return the index extended with the valid rows whose ``vec_id`` is not already indexed.

    Existing vectors are not moved and new ones go to the existing lists and shards, so rebuild the
    index once it has grown to several times its original size. Adding a batch is idempotent. A
    vector longer than the index dimension raises ``ValueError``; other edge cases are handled as in
    :func:`build_index`.
    """
    vectors = stage(
        _filter_valid_embeddings(embeddings)
        .join(index.ids(), "vec_id", "left_anti")
        .distinct(),
        "new",
    )
    dim = vectors.agg(F.max(F.size("embedding"))).first()[0]
    index_dim = len(index.lists.rotation)
    if dim is None:
        return index
    if dim > index_dim:
        raise ValueError(
            f"a vector has {dim} components, and the index has room for {index_dim}"
        )
    return VectorIndex(
        index.lists, index.segments.union(_build_segments(index.lists, vectors, seed))
    )


def remove_from_index(index: VectorIndex, ids_to_remove: DataFrame) -> VectorIndex:
    """Return the index without any ``vec_id`` in ``ids_to_remove``, e.g. after deduplication.

    Vectors are physically deleted from their segments, so a search still returns ``k`` rows and an
    id can be re-added with a new vector. The remaining vectors are not rotated or sharded again.
    Null, duplicate and unknown ids are ignored, as are other columns. If every vector is removed,
    searches return no rows.
    """

    def rewrite_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (packed, ids) in enumerate(zip(batch["segment"], batch["gone"])):
                segment = Segment.unpack(packed)
                keep_mask = ~np.isin(segment.ids, ids.values.to_numpy())
                if keep_mask.any():
                    repacked = pa.array([segment.only(keep_mask).pack()])
                    yield batch.select(_SEGMENT_KEYS).slice(row, 1).append_column(
                        "segment", repacked
                    )

    ids = ids_to_remove.select(col("vec_id").cast("long").alias("vec_id")).distinct()
    matched = index.ids().join(ids, "vec_id", "left_semi")
    deletes = stage(
        matched.groupBy(*_SEGMENT_KEYS).agg(collect_set("vec_id").alias("gone")), "gone"
    )
    unchanged = index.segments.join(deletes, _SEGMENT_KEYS, "left_anti")
    rewritten = index.segments.join(deletes, _SEGMENT_KEYS).mapInArrow(
        rewrite_segments, _SEGMENTS_SCHEMA
    )
    return VectorIndex(index.lists, stage(unchanged.unionByName(rewritten), "index"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    effort: SearchParams = SearchParams(),
    tile_queries: int = 1 << 13,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` of the top ``k`` found.

    Queries have the same columns and validity rules as indexed rows. Ties are broken by the smaller
    ``vec_id``, and rows with the query's own id are excluded. Each query returns ``k`` rows, or all
    candidates if there are fewer. Duplicate query ids are deduplicated, keeping the greatest
    vector. Each task scans one shard for about ``tile_queries`` of the queries routed to it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = stage(_deduplicate_queries(queries), "queries")
    num_probes = min(
        effort.probes or estimate_num_probes(index, unique_queries, k, effort),
        len(index.lists),
    )
    first_round_probes = math.ceil(num_probes * _FIRST_ROUND_FRACTION)

    def probe_lists(df: DataFrame, start: Column, stop: Column) -> DataFrame:
        routed = _route_queries(
            index.lists, df.withColumns({"first": start, "last": stop})
        )
        return _scan_shards(index, routed, k, effort.significance, tile_queries)

    unbounded = unique_queries.withColumn("floor", lit(None).cast("double"))
    first_round = stage(
        _select_top_k(probe_lists(unbounded, lit(0), lit(first_round_probes)), k),
        "nearest",
    )
    thresholds = first_round.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    # Queries that still have fewer than k neighbours fall back to probing every list.
    needs_full_scan = isnull("floor")
    second_round = probe_lists(
        unique_queries.join(thresholds, "vec_id", "left"),
        when(needs_full_scan, 0).otherwise(first_round_probes),
        when(needs_full_scan, len(index.lists)).otherwise(num_probes),
    )
    candidates = first_round.drop("rank").union(second_round).distinct()
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def estimate_num_probes(
    index: VectorIndex, queries: DataFrame, k: int, effort: SearchParams
) -> int:
    """Return the minimum number of probes that reaches ``effort.recall`` on a query sample."""
    sample = _collect_sample(
        queries, queries.count(), effort.sample_queries, seed=-1
    ).sort_by("vec_id")
    exact = _find_exact_neighbours(index, sample, k).toArrow()
    if len(exact) == 0:
        return len(index.lists)
    list_ranks = (
        index.lists.by_nearness(index.lists.read(sample["embedding"])).argsort(axis=1)
        + 1
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), exact["query_id"].to_numpy()
    )
    return int(
        np.quantile(
            list_ranks[query_indices, exact["list"].to_numpy()],
            effort.recall,
            method="higher",
        )
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 5,
    sample_queries: int = SAMPLE_QUERIES,
) -> float:
    """Return the recall of :func:`search` ``results``, or 1 if there are no exact neighbours.

    At most ``sample_queries`` queries are compared with every indexed vector. They are sampled
    independently of the queries used to tune the search.
    """
    unique_queries = _deduplicate_queries(queries)
    exact = _find_exact_neighbours(
        index,
        _collect_sample(
            unique_queries, unique_queries.count(), sample_queries, seed=-2
        ),
        k,
    )
    exact = stage(exact, "exact")
    missed = exact.join(results, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(1, exact.count())


def _build_segments(lists: Lists, vectors: DataFrame, seed: int) -> DataFrame:
    """Assign each vector to a list and shard, then pack one segment per shard and list."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = lists.homes(lists.read(batch["embedding"]))
            shard_ids = lists.shards(list_ids, batch["fraction"].to_numpy())
            yield batch.append_column("list", list_ids).append_column(
                "shard", shard_ids
            )

    def pack_segments(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("list", "vec_id", "fraction")]
        )
        offsets = run_offsets(rows["list"].to_numpy())
        groups = (rows[start:stop] for start, stop in zip(offsets, offsets[1:]))
        packed = [
            Segment.of(
                group["vec_id"].to_numpy(), lists.read(group["embedding"])
            ).pack()
            for group in groups
        ]
        return (
            rows.select(["shard", "list"])
            .take(offsets[:-1])
            .append_column("segment", [packed])
        )

    hashed = vectors.withColumn("fraction", _hash_fraction(seed))
    assigned = hashed.mapInArrow(
        assign_shards, f"{hashed.schema.toDDL()}, list long, shard long"
    )
    return stage(
        assigned.groupBy("shard").applyInArrow(pack_segments, _SEGMENTS_SCHEMA), "index"
    )


def _route_queries(lists: Lists, queries: DataFrame) -> DataFrame:
    """Return one row per query and target ``shard``, with the ``lists`` to probe in that shard.

    Each query probes the lists ranked ``first`` (inclusive) to ``last`` (exclusive), nearest first.
    """
    passthrough_schema = queries.drop("first", "last").schema

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                yield chunk.select(passthrough_schema.names).append_column(
                    "stops", _select_probes(lists, chunk)
                )

    shard_ranges = (
        "transform(stops, stop -> sequence(stop.first_shard, stop.last_shard))"
    )
    shard_probes = (
        "filter(stops, stop -> shard >= stop.first_shard AND shard <= stop.last_shard)"
    )
    return (
        queries.mapInArrow(
            add_probes, f"{passthrough_schema.toDDL()}, stops {_PROBES_SCHEMA}"
        )
        .selectExpr("*", f"explode(array_distinct(flatten({shard_ranges}))) AS shard")
        .selectExpr(*passthrough_schema.names, "shard", f"{shard_probes}.list AS lists")
    )


def _select_probes(lists: Lists, queries: pa.RecordBatch) -> pa.Array:
    ranks = np.arange(len(lists))
    start, stop = (queries[name].to_numpy()[:, None] for name in ("first", "last"))
    probe_mask = (start <= ranks) & (ranks < stop)
    list_ids = lists.by_nearness(lists.read(queries["embedding"]))[probe_mask]
    probes = pa.StructArray.from_arrays(
        [list_ids, lists.shards(list_ids, 0), lists.shards(list_ids, 1)],
        ["list", "first_shard", "last_shard"],
    )
    return build_list_array(probes, np.append(0, probe_mask.sum(axis=1).cumsum()))


def _scan_shards(
    index: VectorIndex,
    routed: DataFrame,
    k: int,
    significance: float,
    tile_queries: int,
) -> DataFrame:
    """Return each query's top candidates per shard. Hot shards are replicated by salting."""
    lists = index.lists

    def scan_tile(queries: pa.Table, segments: pa.Table) -> pa.Table:
        scan = Scan(
            queries["vec_id"].to_numpy(),
            lists.read(queries["embedding"]),
            k,
            significance,
        )
        scan.floors[:] = queries["floor"].fill_null(-np.inf).to_numpy()
        probed_lists, offsets = unpack_list_array(queries["lists"])
        probed_lists = probed_lists.to_numpy()
        query_indices = offsets_to_row_indices(offsets)
        segments = segments.sort_by("list")
        for list_id, packed in zip(segments["list"].to_pylist(), segments["segment"]):
            scan.visit(
                list_id, Segment.unpack(packed), query_indices[probed_lists == list_id]
            )
        return scan.found()

    salt_counts = aggregate_with_separate_shuffle(
        routed, ["shard"], ceil(F.count("*") / tile_queries).alias("lanes")
    )
    salt_counts = stage(salt_counts, "demand")
    salted_queries = routed.join(salt_counts, "shard").selectExpr(
        "*", "pmod(xxhash64(vec_id), lanes) AS lane"
    )
    replicated_segments = index.segments.join(salt_counts, "shard").selectExpr(
        "shard", "list", "segment", "explode(sequence(0, lanes - 1)) AS lane"
    )
    tiles = salted_queries.groupBy("shard", "lane").cogroup(
        replicated_segments.groupBy("shard", "lane")
    )
    return tiles.applyInArrow(scan_tile, CANDIDATES_SCHEMA)


def _find_exact_neighbours(index: VectorIndex, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small query sample with one full scan of the index."""
    ids = sample["vec_id"].to_numpy()
    vectors = index.lists.read(sample["embedding"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scan(ids, vectors, k, significance=0)
        for batch in batches:
            for list_id, packed in zip(batch["list"].to_pylist(), batch["segment"]):
                scan.visit(list_id, Segment.unpack(packed), np.arange(len(ids)))
        yield from scan.found().to_batches()

    return _select_top_k(
        index.segments.mapInArrow(scan_partition, CANDIDATES_SCHEMA), k
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.filter("""vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> abs(double(x)) < double('infinity'))""")


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _hash_fraction(seed: int) -> Column:
    """Hash each row to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), "vec_id", "embedding"), 11) / 2.0**53


def _collect_sample(df: DataFrame, num_rows: int, size: int, seed: int) -> pa.Table:
    """Sample up to ``size`` of ``num_rows`` rows, prefiltering so a task sends only its share."""
    prefiltered = df.filter(_hash_fraction(seed) * num_rows < 2 * size + 64)
    return prefiltered.orderBy(_hash_fraction(seed)).limit(size).toArrow()
