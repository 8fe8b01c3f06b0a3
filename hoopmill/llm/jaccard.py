"""Near-duplicate detection using an exact Jaccard similarity join on parity sketches.

1. Prefix filtering: sketch cells are counted across the corpus. Each document keeps only its rarest
   cells, as many as the pigeonhole principle requires, and of those only the ones shared with
   another document. Boilerplate is frequent, so it is filtered out, and most documents keep no cells.
2. Documents with identical shingle sets are linked immediately and reduced to one representative.
3. Documents that share a cell join the candidate group of one of them, the leader. Every similar
   pair therefore shares at least one group, without pairs ever being enumerated.
4. Each candidate group is verified in one task, which returns a spanning forest. Large groups are
   hash-partitioned into tiles. If the tiles do not end up connected, members outside the group's
   largest component are compared with all other members, one pair of tiles per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from hoopmill.llm.arrays import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    iter_row_slices,
    iter_text_slices,
    rebatch_by_group,
)
from hoopmill.llm.components import connected_components
from hoopmill.llm.parity_sketch import (
    SimilarityVerifier,
    cell_signatures,
    max_symmetric_difference,
    build_shingle_sets,
)
from hoopmill.llm.shards import shard_documents
from hoopmill.llm.tally import (
    PACKET_SCHEMA,
    count_repeated_hashes,
    pack_hashes,
    look_up_repeat_counts,
)
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import stage

_PROFILES_SCHEMA = "doc_id long, tag long, n_shingles long, digest binary, cells array<long>, text string"
# Key members by text as well as id, so that an id with many texts does not cause skew.
_MEMBER_KEYS = ["doc_id", "tag"]
_TILE_KEYS = ["leader", "tile", "other_tile"]
_SLICE_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 1 << 17,
    shard_bytes: int = 4 << 20,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. No link is missed, regardless of tile or shard size; shingles are compared by
    64-bit hashes. Matching is case-insensitive for A to Z, and a text with fewer than
    ``shingle_words`` words forms a single shingle.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. Grouping needs
    only a spanning forest, but counting verifies every similar pair and is quadratic in group size.

    Null or empty text has no shingles and no links. A row with a null id has no links and a null
    component. Rows with the same id are all returned, and form one node with the links of all their
    texts. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive and threshold above 0 and at most 1"
        )
    shards = shard_documents(docs, shard_bytes)
    similarity_join = _SimilarityJoin(
        shingle_words, Fraction(threshold).limit_denominator(10**6), shards.count
    )
    by_shard = shards.rows.groupBy("shard")
    cells = by_shard.applyInArrow(
        lambda shard: similarity_join.cells(shard), PACKET_SCHEMA
    )
    shared_cells = count_repeated_hashes(cells, shards.count)
    profiles = by_shard.cogroup(shared_cells.groupBy("shard")).applyInArrow(
        lambda shard, repeat_counts: similarity_join.profiles(shard, repeat_counts),
        _PROFILES_SCHEMA,
    )
    profiles = stage(profiles, "profiles")
    row_profiles = shards.for_every_row(profiles.drop("cells", "text"))
    candidates = profiles.filter("digest IS NOT NULL")

    digest_groups = aggregate_with_separate_shuffle(
        row_profiles.filter("digest IS NOT NULL"),
        ["digest"],
        F.min(struct(*_MEMBER_KEYS)).alias("first"),
        count("*").alias("copies"),
    )
    exact_matches = stage(
        candidates.select(*_MEMBER_KEYS, "digest").join(digest_groups, "digest"),
        "copies",
    )
    representative_keys = exact_matches.filter(
        struct(*_MEMBER_KEYS) == col("first")
    ).distinct()
    representatives = candidates.join(representative_keys, [*_MEMBER_KEYS, "digest"])
    members = stage(_build_candidate_groups(representatives, tile_shingles), "members")
    num_tiles = ceil(F.sum("load") / tile_shingles).alias("tiles")
    members = members.join(
        aggregate_with_separate_shuffle(members, ["leader"], num_tiles), "leader"
    )

    def compute_components(assignments: DataFrame, known_edges: DataFrame) -> DataFrame:
        partitioned = _partition_by_tile(
            assignments.join(candidates.select(*_MEMBER_KEYS, "text"), _MEMBER_KEYS)
        )
        return connected_components(
            partitioned.mapInArrow(similarity_join.links, "a long, b long").union(
                known_edges
            )
        )

    components = compute_components(
        _assign_home_tiles(members), exact_matches.select("doc_id", "first.doc_id")
    )
    multi_tile_members = _add_component_labels(members.filter("tiles > 1"), components)
    if (
        assignments := stage(
            _assign_tile_pairs(multi_tile_members, tile_shingles), "seats"
        )
    ).count():
        components = compute_components(assignments, components)

    groups = _add_component_labels(row_profiles, components)
    columns = ["doc_id", "n_shingles", "label AS component_id"]
    if count_links:
        link_counts = exact_matches.join(
            _count_links(members, representatives, similarity_join), "digest", "left"
        ).distinct()
        groups = groups.join(link_counts, [*_MEMBER_KEYS, "digest"], "left")
        columns.append("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links")
    return groups.selectExpr(*columns)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows whose id is null or the smallest in its group, with all their columns.

    Rows with the same id are treated as one document, so they are kept or dropped together.
    """
    groups = find_near_duplicate_groups(docs, **options)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


@dataclass(frozen=True)
class _SimilarityJoin:
    width: int
    threshold: Fraction
    shards: int

    def cells(self, shard: pa.Table) -> pa.Table:
        """Pack the signatures of all sketch cells in a shard into packets for counting."""
        signature_chunks = [np.zeros(0, np.uint64)]
        for row_slice in iter_text_slices(shard["text"], _SLICE_BYTES):
            shingle_sets = build_shingle_sets(shard["text"][row_slice], self.width)
            signature_chunks += [
                signatures
                for _, signatures, _ in cell_signatures(shingle_sets, self.threshold)
            ]
        return pack_hashes(
            shard["shard"][0].as_py(), self.shards, np.concatenate(signature_chunks)
        )

    def profiles(self, shard: pa.Table, repeat_counts: pa.Table) -> pa.Table:
        """Return each document's shingle count, plus digest, rarest cells and text for candidates."""
        row_slices = iter_text_slices(shard["text"], _SLICE_BYTES)
        return pa.concat_tables(
            self._profiles(shard[row_slice], repeat_counts) for row_slice in row_slices
        )

    def _profiles(self, docs: pa.Table, repeat_counts: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(docs["text"], self.width)
        doc_index_chunks = [np.zeros(0, np.int64)]
        cell_chunks = [np.zeros(0, np.uint64)]
        for rows, signatures, offsets in cell_signatures(shingle_sets, self.threshold):
            counts = look_up_repeat_counts(repeat_counts, self.shards, signatures)
            prefix_lengths = (
                max_symmetric_difference(shingle_sets.sizes[rows], self.threshold) + 1
            )
            prefix_lengths -= row_sums(counts == 0, offsets)
            doc_indices = offsets_to_row_indices(offsets)
            rarest = np.flatnonzero((counts > 0) & (prefix_lengths > 0)[doc_indices])
            rarest = rarest[
                np.lexsort((signatures[rarest], counts[rarest], doc_indices[rarest]))
            ]
            rarest = rarest[
                concat_ranges(0, np.diff(run_offsets(doc_indices[rarest])))
                < prefix_lengths[doc_indices[rarest]]
            ]
            doc_index_chunks.append(rows[doc_indices[rarest]])
            cell_chunks.append(signatures[rarest])
        doc_indices = np.concatenate(doc_index_chunks)
        cells_per_doc = np.bincount(doc_indices, minlength=len(docs))
        cells_by_doc = np.concatenate(cell_chunks).view(np.int64)[
            np.argsort(doc_indices, kind="stable")
        ]
        is_pruned = (cells_per_doc == 0) | docs["doc_id"].is_null().to_numpy()
        candidate_indices = pa.array(np.arange(len(docs)), mask=is_pruned)
        digests = build_binary_array(
            shingle_sets.digests().ravel(), 2 * np.arange(len(docs) + 1)
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "tag": docs["tag"],
                "n_shingles": shingle_sets.sizes,
                "digest": digests.take(candidate_indices),
                "cells": build_list_array(
                    cells_by_doc, lengths_to_offsets(cells_per_doc)
                ),
                "text": docs["text"].take(candidate_indices),
            }
        )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the similar pairs per tile or tile pair, as label edges."""
        for tiles in self._tiles(batches):
            edges = []
            for rows, verifier in tiles:
                labels = rows["label"].to_numpy()
                edges += [
                    labels[list(pair)] for pair in verifier.spanning_links(labels)
                ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    def partners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the rows similar to each shingle set, excluding exact matches.

        To avoid double counting, a pair is counted only under its smallest common leader.
        """
        for rows, verifier in chain.from_iterable(self._tiles(batches)):
            leader, tile, other_tile = (rows[name][0].as_py() for name in _TILE_KEYS)
            smaller_leaders = [
                {tag for tag in leaders if tag < leader}
                for leaders in rows["leaders"].to_pylist()
            ]
            home_tiles = rows["own"].to_numpy()
            copy_counts = rows["copies"].to_numpy()
            link_counts = np.zeros(len(rows), np.int64)
            for row in range(1, len(rows)):
                rows_to_compare = np.flatnonzero(
                    (home_tiles[:row] != home_tiles[row]) | (tile == other_tile)
                )
                for other in verifier.candidates(row, rows_to_compare):
                    if smaller_leaders[row].isdisjoint(
                        smaller_leaders[other]
                    ) and verifier.are_similar(row, other):
                        link_counts[[row, other]] += copy_counts[[other, row]]
            yield from rows.select(["digest"]).append_column(
                "partners", [link_counts]
            ).to_batches()

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[tuple[pa.Table, SimilarityVerifier]]]:
        """Yield each tile's rows with their verifier. Small tiles are shingled in batches."""
        for table, tile_offsets in rebatch_by_group(batches, _TILE_KEYS):
            byte_offsets = lengths_to_offsets(
                pc.binary_length(table["text"]).to_numpy()
            )
            for tile_slice in iter_row_slices(byte_offsets[tile_offsets], _SLICE_BYTES):
                boundaries = tile_offsets[tile_slice.start : tile_slice.stop + 1]
                rows = table[boundaries[0] : boundaries[-1]]
                shingle_sets = build_shingle_sets(rows["text"], self.width)
                yield [
                    (
                        rows[start:stop],
                        SimilarityVerifier(
                            shingle_sets.part(start, stop), self.threshold
                        ),
                    )
                    for start, stop in pairwise(boundaries - boundaries[0])
                ]


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    # Use a total sort order so that a retried task produces the same spanning forest.
    return assignments.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "doc_id", "text"
    )


def _build_candidate_groups(profiles: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each ``leader`` with its members, including itself, and each member's tile ``load``.

    A cell's leader is the tag of the document that has the most shared cells among those containing
    it, which keeps the number of leaders per near-duplicate group small.
    """
    load = least(col("n_shingles") + 64, lit(max(1, tile_shingles // 8))).alias("load")
    doc_cells = profiles.select(
        *_MEMBER_KEYS, load, size("cells").alias("held"), explode("cells").alias("cell")
    )
    leader = F.max(struct("held", "tag"))["tag"].alias("leader")
    leaders = aggregate_with_separate_shuffle(
        doc_cells, ["cell"], leader, count("*").alias("holders")
    )
    members = doc_cells.join(leaders.filter("holders > 1"), "cell")
    return members.groupBy("leader", *_MEMBER_KEYS).agg(F.max("load").alias("load"))


def _assign_home_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile, and replicate the leader to all tiles to connect them."""
    tiles = when(
        col("tag") == col("leader"), expr("sequence(0L, tiles - 1)")
    ).otherwise(array(pmod(xxhash64("leader", "tag"), "tiles")))
    assignments = members.select("leader", *_MEMBER_KEYS, explode(tiles).alias("tile"))
    return assignments.withColumns({"other_tile": col("tile"), "label": col("doc_id")})


def _assign_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tile pairs so any two members are compared, unless both are in the largest component."""
    component_loads = aggregate_with_separate_shuffle(
        members, ["leader", "label"], F.sum("load").alias("load")
    )
    tiling_plans = aggregate_with_separate_shuffle(
        component_loads,
        ["leader"],
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load") / tile_shingles).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("outer"),
    )
    assignments = members.join(
        tiling_plans.filter(col("outer") > 0), "leader"
    ).selectExpr(
        "leader",
        *_MEMBER_KEYS,
        "label",
        "if(label = main, outer + pmod(hash(tag), inner), pmod(hash(tag), outer)) AS own",
        "explode(sequence(0L, outer - 1 + if(label = main, 0, inner))) AS met",
    )
    return _add_tile_pair_keys(assignments)


def _count_links(
    members: DataFrame, representatives: DataFrame, similarity_join: _SimilarityJoin
) -> DataFrame:
    """Count the rows with a similar but different set per ``digest``, comparing all tile pairs."""
    leaders = members.groupBy(*_MEMBER_KEYS).agg(
        collect_list("leader").alias("leaders")
    )
    distinct_sets = representatives.select(
        *_MEMBER_KEYS, "digest", "copies", "text"
    ).dropDuplicates(["digest"])
    assignments = members.selectExpr(
        "leader",
        *_MEMBER_KEYS,
        "pmod(hash(tag), tiles) own",
        "explode(sequence(0L, tiles - 1)) met",
    )
    partitioned = _partition_by_tile(
        _add_tile_pair_keys(assignments).join(
            distinct_sets.join(leaders, _MEMBER_KEYS), _MEMBER_KEYS
        )
    )
    partial_counts = partitioned.mapInArrow(
        similarity_join.partners, "digest binary, partners long"
    )
    return partial_counts.groupBy("digest").agg(F.sum("partners").alias("partners"))


def _add_tile_pair_keys(assignments: DataFrame) -> DataFrame:
    """Add an order-independent key for a member's tile (``own``) and its paired tile (``met``)."""
    pair_keys = {"tile": least("own", "met"), "other_tile": greatest("own", "met")}
    return assignments.withColumns(pair_keys).drop("met")


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("label", coalesce("component", "doc_id"))
