"""Remove repeated word passages using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a full block. The blocks
are indexed, and a block-length rolling hash probes the index at every word. Each window containing
a hit selects the hit with the minimum hash as its anchor. The choice depends only on the window's
words, so identical windows select the same anchor.

The context around each hit is shuffled by anchor. Hits are then extended left and right one word at
a time by refining equivalence classes, which is exact and avoids pairwise comparison. The extended
hits are merged into each document's maximal repeated spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmill.llm.arrays import (
    build_binary_array,
    distinct,
    build_list_array,
    unpack_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    offsets_to_row_indices,
    run_offsets,
    iter_row_slices,
    sliding_argmin,
    rebatch_by_group,
)
from hoopmill.llm.shards import shard_documents
from hoopmill.llm.spans import SPANS_SCHEMA, SpanRemoval, find_true_runs
from hoopmill.llm.tally import (
    MAX_COUNT,
    PACKET_SCHEMA,
    count_repeated_hashes,
    pack_hashes,
    look_up_repeat_counts,
)
from hoopmill.llm.words import hash_words, join_words, split_words
from hoopmill.sources.scratch import stage

# A context is the words of all windows that share one hit, with `lead` words before the block.
# Identical contexts within a shard are deduplicated into one row that lists their locations.
_CONTEXTS_SCHEMA = (
    "shard long, number long, anchor long, lead long, copies long, context string,"
    " tags array<long>, starts array<long>"
)
_REPEATS_SCHEMA = "shard long, number long, start long, stop long"
_RESULT_SCHEMA = f"doc_id long, tag long, n_words long, n_removed long, spans {SPANS_SCHEMA}, kept string"
_SLICE_WORDS = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, max_hits: int = 2000, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and matching is done against
    the original input. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    0-based word offsets, and the ``kept`` words joined by spaces. A block with more than
    ``max_hits`` hits is treated as a hot key: its windows are partitioned individually, which
    shuffles more data but gives the same result.

    Null or empty texts have no words. Rows with null or duplicate ids are separate documents, so
    duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    produces empty output.
    """
    if window < 1 or not 0 <= max_hits < MAX_COUNT:
        raise ValueError(f"window must be positive and max_hits below {MAX_COUNT}")
    shards = shard_documents(docs, shard_bytes)
    search = _RepeatSearch(window, max_hits, shards.count)
    by_shard = shards.rows.groupBy("shard")

    probes = by_shard.applyInArrow(lambda shard: search.probe(shard), PACKET_SCHEMA)
    hits = count_repeated_hashes(probes, shards.count)
    anchored = by_shard.cogroup(hits.groupBy("shard")).applyInArrow(
        lambda shard, repeat_counts: search.contexts(shard, repeat_counts),
        _CONTEXTS_SCHEMA,
    )
    contexts = stage(anchored, "contexts")
    repeats = (
        contexts.drop("tags", "starts")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search.extend, _REPEATS_SCHEMA)
        .join(contexts.select("shard", "number", "tags", "starts"), ["shard", "number"])
    )
    deduped = by_shard.cogroup(stage(repeats, "repeats").groupBy("shard")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
    return shards.for_every_row(deduped).drop("tag")


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    max_hits: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def margin(self) -> int:
        """Number of words in a window outside its anchor."""
        return self.window - self.block

    def probe(self, shard: pa.Table) -> pa.Table:
        """Return the shard's rolling hashes, flagging those of fixed blocks as index entries."""
        words, offsets = split_words(shard["text"])
        hashes = mix(rolling_hashes(hash_words(words), self.block))
        lengths = np.diff(offsets)
        probe_counts = np.where(lengths >= self.window, lengths - self.block + 1, 0)
        is_fixed_block = concat_ranges(0, probe_counts) % self.block == 0
        shard_id = shard["shard"][0].as_py()
        return pack_hashes(
            shard_id,
            self.shards,
            hashes[concat_ranges(offsets[:-1], probe_counts)],
            is_fixed_block,
        )

    def contexts(self, shard: pa.Table, repeat_counts: pa.Table) -> pa.Table:
        """Extract the words around each hit that a window selected as its anchor."""
        words, offsets = split_words(shard["text"])
        anchors, leads, run_starts, lengths = self._anchored_runs(
            hash_words(words), offsets, repeat_counts
        )
        row_idx = np.searchsorted(offsets, run_starts, "right") - 1
        tags = shard["tag"].to_numpy()[row_idx]
        starts = run_starts - offsets[row_idx]

        tables = []
        for chunk in [*iter_row_slices(lengths_to_offsets(lengths), _SLICE_WORDS)] or [
            slice(0)
        ]:
            context_words = words.take(concat_ranges(run_starts[chunk], lengths[chunk]))
            contexts, context_ids = distinct(
                join_words(context_words, lengths_to_offsets(lengths[chunk]))
            )
            order = np.argsort(context_ids, kind="stable")
            group_offsets = run_offsets(context_ids[order])
            columns = {
                "anchor": anchors[chunk][order[group_offsets[:-1]]].view(np.int64),
                "lead": leads[chunk][order[group_offsets[:-1]]],
                "copies": np.diff(group_offsets),
                "context": contexts,
                "tags": build_list_array(tags[chunk][order], group_offsets),
                "starts": build_list_array(starts[chunk][order], group_offsets),
            }
            tables.append(pa.table(columns))
        table = pa.concat_tables(tables)
        table = table.append_column("shard", pa.repeat(shard["shard"][0], len(table)))
        return table.append_column("number", pa.array(np.arange(len(table))))

    def _anchored_runs(
        self, word_hashes: np.ndarray, offsets: np.ndarray, repeat_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, lead, start and length of each run of windows that share a hit."""
        hashes = mix(rolling_hashes(word_hashes, self.block))
        hits = look_up_repeat_counts(repeat_counts, self.shards, hashes)
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.window + 1, 0)
        )
        anchor_pos = sliding_argmin(
            np.where(hits, hashes >> 1, ~np.uint64(0)), self.margin + 1
        )[starts]
        has_anchor = hits[anchor_pos] > 0
        starts = starts[has_anchor]
        anchor_pos = anchor_pos[has_anchor]

        is_hot = hits[anchor_pos] > self.max_hits
        runs = run_offsets(anchor_pos, np.where(is_hot, starts, 0))
        starts = starts[runs[:-1]]
        anchor_pos = anchor_pos[runs[:-1]]
        is_hot = is_hot[runs[:-1]]
        anchors = hashes[anchor_pos]
        if is_hot.any():
            anchors[is_hot] = rolling_hashes(word_hashes, self.window)[starts[is_hot]]
        return anchors, anchor_pos - starts, starts, np.diff(runs) + self.window - 1

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans of each context covered by windows that also occur at another hit."""
        for table, _ in rebatch_by_group(batches, ["anchor"]):
            leads = table["lead"].to_numpy()
            is_repeated = self._repeated_windows(
                table["context"], leads, table["copies"].to_numpy()
            )
            run_starts, run_stops = find_true_runs(
                np.pad(is_repeated, ((0, 0), (0, 1))).ravel()
            )
            row_idx, starts = np.divmod(run_starts, self.margin + 2)
            starts += leads[row_idx] - self.margin
            spans = (
                table.select(["shard", "number"])
                .take(row_idx)
                .append_column("start", [starts])
            )
            stops = starts + (run_stops - run_starts) + self.window - 1
            yield from spans.append_column("stop", [stops]).to_batches()

    def _repeated_windows(
        self, contexts: pa.ChunkedArray, leads: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        """Return a mask of repeated windows: a row per hit, a column per window, leftmost first."""
        words, offsets = split_words(contexts)
        lengths = np.diff(offsets)
        num_hits = len(leads)
        margin = self.margin
        # Align hits on their anchor block; 0 pads positions outside the context.
        aligned = np.zeros((num_hits, self.window + margin), np.int32)
        aligned[
            offsets_to_row_indices(offsets), concat_ranges(margin - leads, lengths)
        ] = (distinct(words)[1] + 1)

        blocks = aligned[:, margin : self.window].ravel()
        block_ids = distinct(
            build_binary_array(blocks, self.block * np.arange(num_hits + 1))
        )[1]
        left_classes = _refine_classes(block_ids, aligned[:, :margin].T[::-1])
        right_classes = _refine_classes(block_ids, aligned[:, self.window :].T)
        is_repeated = (aligned[:, : margin + 1] > 0) & (
            aligned[:, self.window - 1 :] > 0
        )
        for shift in range(margin + 1):
            window_ids = distinct(
                left_classes[margin - shift] << 32 | right_classes[shift]
            )[1]
            is_repeated[:, shift] &= np.bincount(window_ids, copies)[window_ids] > 1
        return is_repeated


def _refine_classes(classes: np.ndarray, next_words: np.ndarray) -> list[np.ndarray]:
    """Return the hits' equivalence classes after extending them by 0, 1, 2, ... words."""
    refinements = [classes]
    for word in next_words:
        refinements.append(distinct(refinements[-1] << 32 | word)[1])
    return refinements


def _remove_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    tags, tag_offsets = unpack_list_array(repeats["tags"])
    context_starts = unpack_list_array(repeats["starts"])[0].to_numpy()
    repeat_idx = offsets_to_row_indices(tag_offsets)
    unique_tags, unique_idx, inverse = np.unique(
        shard["tag"].to_numpy(), return_index=True, return_inverse=True
    )
    words, offsets = split_words(shard["text"].take(unique_idx))
    removal = SpanRemoval(
        offsets,
        np.searchsorted(unique_tags, tags.to_numpy()),
        context_starts + repeats["start"].to_numpy()[repeat_idx],
        context_starts + repeats["stop"].to_numpy()[repeat_idx],
    )
    keep_mask, kept_offsets = removal.kept()
    columns = {
        "tag": unique_tags,
        "n_words": np.diff(offsets),
        "n_removed": removal.removed,
        "spans": removal.spans(),
        "kept": join_words(words.filter(keep_mask), kept_offsets),
    }
    return pa.table(columns).take(inverse).append_column("doc_id", shard["doc_id"])
