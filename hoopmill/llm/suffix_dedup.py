"""Remove repeated byte substrings using per-shard suffix arrays.

Texts are split into overlapping segments so that each window lies in exactly one, and the segments
are hash-partitioned into shards. A shard's suffix array and LCP array give its local repeats.

Cross-shard repeats are found without an all-pairs comparison of shards. A window's anchor is its
minimizer: the minimum-hash substring of a third of its length, which identical windows share. One
of the shards containing an anchor is its home shard, and the others send it their fragments with
that anchor. The home shard looks up these remote fragments in its suffix array by binary search.
Unmatched fragments may still match each other, so they are indexed next, until none remain.

An anchor too frequent for a single home shard is a hot key. Its fragments are deduplicated and
searched recursively as a separate corpus, using longer, more selective anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hoopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    build_binary_array,
    unpack_binary_array,
    byte_windows,
    distinct,
    unpack_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    iter_row_slices,
    sliding_argmin,
    small_batches,
)
from hoopmill.llm.corpus import row_key, estimate_shard_count
from hoopmill.llm.shards import shard_documents
from hoopmill.llm.spans import SPANS_SCHEMA, SpanRemoval, find_true_runs
from hoopmill.llm.suffix_array import (
    MAX_BYTES,
    compute_lcp,
    find_strings,
    build_suffix_array,
)
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import stage

# This byte never occurs in valid UTF-8, so no window can match across a segment boundary.
_SEPARATOR = b"\xff"
_SEGMENT_COLUMNS = ["doc_id", "tag", "start", "content"]
_ANCHORS_SCHEMA = "shard long, segment long, anchor long, first int, windows int"
_FRAGMENTS_SCHEMA = "home long, doc_id long, tag long, start long, content binary"
_REPEATS_SCHEMA = "doc_id long, tag long, start long, stop long"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept binary"
)
_NEEDLE_BATCH_SIZE = 1 << 15
_EXPANSION_FACTOR = 12


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 200,
    skew_threshold: int = 2000,
    shard_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document, and matching is done
    against the original input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as 0-based UTF-8 byte offsets, and the ``kept`` bytes, which may start or end
    mid-character. An anchor that occurs more than ``skew_threshold`` times is treated as a hot key;
    this changes the query plan but not the result.

    Null or empty texts have no bytes. Rows with null or duplicate ids are separate documents, so
    duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= window <= shard_bytes <= MAX_BYTES // 4:
        raise ValueError(f"1 <= window <= shard_bytes <= {MAX_BYTES // 4} has to hold")
    shards = shard_documents(docs, shard_bytes)
    content = expr("binary(text) AS content")
    rows = shards.rows.select("doc_id", "tag", expr("0L AS start"), content)
    repeats = _find_repeated_spans(
        rows, shards.count, window, 2 * window // 3 + 1, skew_threshold, shard_bytes
    )
    spans = repeats.groupBy(row_key()).agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    joined = shards.corpus.select(row_key(), content).join(spans, "key", "left")
    return joined.select(
        "key.doc_id", "content", coalesce("spans", array()).alias("spans")
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    rows: DataFrame,
    num_shards: int,
    window: int,
    num_candidates: int,
    skew_threshold: int,
    shard_bytes: int,
) -> DataFrame:
    """Find spans covered by repeated windows. A row's ``content`` begins at ``start`` in its text.

    Each window selects its anchor from ``num_candidates`` positions, so fewer candidates mean a
    longer anchor.
    """
    segments = _split_into_segments(rows, window, max(1, shard_bytes // 16), num_shards)
    by_shard = segments.groupBy("shard")

    def extract_fragments(selected_routes: DataFrame) -> DataFrame:
        return by_shard.cogroup(selected_routes.groupBy("shard")).applyInArrow(
            lambda local, shard_routes: _pieces(local, shard_routes, window),
            _FRAGMENTS_SCHEMA,
        )

    anchors = segments.select("shard", "segment", "content").mapInArrow(
        lambda batches: _compute_anchors(batches, window, num_candidates),
        _ANCHORS_SCHEMA,
    )
    routes = stage(_route_anchors(stage(anchors, "anchors"), skew_threshold), "routes")
    remote_fragments = extract_fragments(routes.filter("home IS NOT NULL"))
    shard_repeats = by_shard.cogroup(remote_fragments.groupBy("home")).applyInArrow(
        lambda local, remote: _find_shard_repeats(
            local, remote, window, 2 * shard_bytes
        ),
        _REPEATS_SCHEMA,
    )
    if routes.filter("home IS NULL").isEmpty():
        return stage(shard_repeats, "repeats")

    skewed_fragments = extract_fragments(routes.filter("home IS NULL"))
    combined = stage(
        shard_repeats.unionByName(skewed_fragments, allowMissingColumns=True), "repeats"
    )
    skewed_repeats = _find_skewed_repeats(
        combined.filter("content IS NOT NULL"),
        window,
        num_candidates,
        skew_threshold,
        shard_bytes,
    )
    return skewed_repeats.unionByName(
        combined.filter("content IS NULL").select(skewed_repeats.columns)
    )


def _find_skewed_repeats(
    fragments: DataFrame,
    window: int,
    num_candidates: int,
    skew_threshold: int,
    shard_bytes: int,
) -> DataFrame:
    """Mark duplicate fragments as fully repeated, then search distinct ones for partial repeats."""
    first_location = F.min(struct("doc_id", "tag", "start")).alias("place")
    deduped = fragments.groupBy("content").agg(
        first_location, count("*").alias("copies")
    )
    deduped = stage(deduped.select("place.*", "content", "copies"), "crowded")
    duplicate_spans = fragments.join(
        deduped.filter("copies > 1"), "content", "left_semi"
    ).selectExpr("doc_id", "tag", "start", "start + octet_length(content) AS stop")
    if num_candidates == 1:
        return duplicate_spans
    next_num_candidates = -(-num_candidates // _EXPANSION_FACTOR)
    num_shards = estimate_shard_count(deduped, octet_length("content"), shard_bytes)
    return duplicate_spans.unionByName(
        _find_repeated_spans(
            deduped,
            num_shards,
            window,
            next_num_candidates,
            skew_threshold,
            shard_bytes,
        )
    )


def _split_into_segments(
    rows: DataFrame, window: int, windows_per_segment: int, num_shards: int
) -> DataFrame:
    """Split rows to spread long texts across shards. ``segment`` is an id within its ``shard``."""
    last_start = octet_length("content") - window
    segment_structs = transform(
        sequence(lit(0), last_start, lit(windows_per_segment)),
        lambda start: struct(
            (col("start") + start).alias("start"),
            substring("content", start + 1, windows_per_segment + window - 1).alias(
                "content"
            ),
        ),
    )
    segments = rows.filter(last_start >= 0).select(
        "doc_id", "tag", inline(segment_structs)
    )
    shard = pmod(xxhash64("start", "tag", "doc_id"), lit(num_shards))
    return segments.withColumns(
        {"shard": shard, "segment": xxhash64("doc_id", "tag", "start")}
    )


def _compute_anchors(
    batches: Iterator[pa.RecordBatch], window: int, num_candidates: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row for each run of consecutive windows that share an anchor."""
    anchor_length = window - num_candidates + 1
    for batch in small_batches(batches, "content", 1 << 16):
        data, offsets = unpack_binary_array(batch["content"])
        hashes = rolling_hashes(data, anchor_length) * GOLDEN_RATIO_64
        anchor_pos = sliding_argmin(hashes, num_candidates)
        anchor_pos[
            concat_ranges(offsets[1:] - window + 1, np.full(len(batch), window - 1))
        ] = -1
        runs = run_offsets(anchor_pos)
        in_bounds = anchor_pos[runs[:-1]] >= 0
        run_starts = runs[:-1][in_bounds]
        window_counts = np.diff(runs)[in_bounds]
        row_idx = np.searchsorted(offsets, run_starts, "right") - 1

        # Periodic text repeats the same fragment. Its shard detects that locally, so emit one copy.
        fingerprints = mix((row_idx << 32 | window_counts).view(np.uint64))
        for shift in range(0, 2 * num_candidates + anchor_length, anchor_length):
            fingerprints = mix(
                fingerprints
                + hashes[
                    run_starts + np.minimum(shift, window_counts + num_candidates - 2)
                ]
            )
        unique_idx = np.sort(np.unique(fingerprints, return_index=True)[1])
        columns = {
            "shard": batch["shard"].take(row_idx[unique_idx]),
            "segment": batch["segment"].take(row_idx[unique_idx]),
            "anchor": hashes[anchor_pos[run_starts[unique_idx]]].view(np.int64),
            "first": (run_starts - offsets[row_idx])[unique_idx].astype(np.int32),
            "windows": window_counts[unique_idx].astype(np.int32),
        }
        yield pa.record_batch(columns)


def _route_anchors(anchors: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the runs to shuffle, with their destination shard ``home`` (null for hot anchors)."""
    shard_priority = shiftleft(F.hash("anchor", "shard").cast("long"), 32) + col(
        "shard"
    )
    home_shard = when(
        count("*") <= skew_threshold, F.min(shard_priority).bitwiseAND(0xFFFFFFFF)
    )
    assignments = aggregate_with_separate_shuffle(
        anchors, ["anchor"], home_shard.alias("home"), count("*").alias("runs")
    )
    routes = anchors.join(assignments.filter("runs > 1"), "anchor").filter(
        "home IS DISTINCT FROM shard"
    )
    return routes.select("shard", "segment", "first", "windows", "home")


def _pieces(segments: pa.Table, routes: pa.Table, window: int) -> pa.Table:
    """Extract a shard's outgoing fragments, deduplicated since it finds local repeats itself."""
    row_idx = pc.index_in(routes["segment"], segments["segment"]).to_numpy()
    data, offsets = unpack_binary_array(segments["content"])
    starts = routes["first"].to_numpy()
    lengths = routes["windows"].to_numpy() + window - 1
    fragments = pa.LargeListViewArray.from_arrays(
        offsets[row_idx] + starts, lengths, data
    )
    contents, content_ids = distinct(
        build_binary_array(fragments.flatten().to_numpy(), lengths_to_offsets(lengths))
    )
    unique_idx = np.unique(content_ids, return_index=True)[1]
    return pa.table(
        {
            "home": routes["home"].take(unique_idx),
            "doc_id": segments["doc_id"].take(row_idx[unique_idx]),
            "tag": segments["tag"].take(row_idx[unique_idx]),
            "start": (segments["start"].to_numpy()[row_idx] + starts)[unique_idx],
            "content": contents,
        }
    )


def _find_shard_repeats(
    local: pa.Table, remote: pa.Table, window: int, max_index_bytes: int
) -> pa.Table:
    rows = pa.concat_tables(
        [table.select(_SEGMENT_COLUMNS) for table in (local, remote)],
        promote_options="default",
    )
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(rows["content"], b"", _SEPARATOR)
    )
    starts, stops = find_true_runs(
        find_repeated_windows(data, offsets, len(local), window, max_index_bytes)
    )
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    base_offsets = rows["start"].to_numpy()[row_idx] - offsets[row_idx]
    spans = (
        rows.select(["doc_id", "tag"])
        .take(row_idx)
        .append_column("start", [base_offsets + starts])
    )
    return spans.append_column("stop", [base_offsets + stops + window - 1])


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    num_local: int,
    window: int,
    max_index_bytes: int,
) -> np.ndarray:
    """Return a mask of the positions where a repeated window starts.

    Each segment must end with the separator. The first ``num_local`` segments are indexed first,
    and no suffix array covers more than ``max_index_bytes`` bytes.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = byte_windows(data, f"S{window}")
    window_counts = lengths - window
    is_repeated = np.zeros(len(data), bool)
    pending = np.arange(len(starts))
    while len(pending):
        num_indexed = next(
            iter_row_slices(
                lengths_to_offsets(lengths[pending[: num_local or None]]),
                max_index_bytes,
            )
        ).stop
        indexed = pending[:num_indexed]
        pending = pending[num_indexed:]
        num_local = 0
        source_pos = concat_ranges(starts[indexed], lengths[indexed])
        shard = _IndexedShard(data.take(source_pos), window)
        is_repeated[
            source_pos[shard.own_repeats(lengths_to_offsets(lengths[indexed]))]
        ] = True

        has_unmatched = np.zeros(len(pending), bool)
        for chunk in iter_row_slices(
            lengths_to_offsets(window_counts[pending]), _NEEDLE_BATCH_SIZE
        ):
            runs = lengths_to_offsets(window_counts[pending[chunk]])
            positions = concat_ranges(starts[pending[chunk]], np.diff(runs))
            matches = shard.find(windows, positions, runs)
            is_repeated[positions[matches >= 0]] = is_repeated[
                source_pos[matches[matches >= 0]]
            ] = True
            has_unmatched[chunk] = row_sums(~is_repeated[positions], runs) > 0
        pending = pending[has_unmatched]
    return is_repeated


class _IndexedShard:
    """A byte buffer indexed by its suffix array."""

    def __init__(self, data: np.ndarray, window: int):
        self._data, self._window = data, window
        self._strings = byte_windows(data, f"S{window}")[:-1]
        self._order = build_suffix_array(data)

    def own_repeats(self, offsets: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that fit in a segment and repeat in this shard."""
        predecessors, lcp = compute_lcp(self._data, self._order)
        repeats = np.flatnonzero(lcp >= self._window)
        repeats = repeats[
            repeats + self._window < offsets[np.searchsorted(offsets, repeats, "right")]
        ]
        return np.concatenate([repeats, predecessors[repeats]])

    def find(
        self, windows: np.ndarray, places: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Return the position in this shard of each window in ``windows[places]``, or -1 if absent.

        Positions within a run must be consecutive. If a run's first and last windows overlap and
        both match, so do all those in between, which then need no search.
        """
        counts = np.diff(runs)
        first_matches = find_strings(
            self._strings, self._order, windows[places[runs[:-1]]]
        )
        last_windows = self._strings[
            np.minimum(first_matches + counts, len(self._strings)) - 1
        ]
        is_full_match = (
            (first_matches >= 0)
            & (counts <= self._window)
            & (last_windows == windows[places[runs[1:] - 1]])
        )
        matches = concat_ranges(first_matches, counts)
        needs_search = np.repeat(~is_full_match, counts)
        matches[needs_search] = find_strings(
            self._strings, self._order, windows[places[needs_search]]
        )
        return matches


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "content", 4 << 20):
        data, offsets = unpack_binary_array(batch["content"])
        spans, span_offsets = unpack_list_array(batch["spans"])
        starts, stops = (bound.to_numpy() for bound in spans.flatten())
        removal = SpanRemoval(
            offsets, offsets_to_row_indices(span_offsets), starts, stops
        )
        keep_mask, kept_offsets = removal.kept()
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": removal.removed,
            "spans": removal.spans(),
            "kept": build_binary_array(data[keep_mask], kept_offsets),
        }
        yield pa.record_batch(columns)
