"""Exact substring deduplication: remove every passage that repeats in a corpus, using a blockwise suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Identical windows are adjacent in a suffix array,
so it is enough to route them to the same block:

1. A window's *anchor* is its minimizer, the substring with the smallest hash, so identical windows share an anchor.
   Consecutive windows with the same anchor form a *run*, and the text covered by a run is a *segment*.
2. A run whose anchor occurs only once cannot contain a repeat and is skipped. The remaining segments
   are deduplicated, so each is shuffled once along with its copy count.
3. Segments are partitioned into blocks by anchor. Each block's suffixes are sorted with a difference cover
   (`suffix_sort`), and adjacent suffixes are compared.
4. An anchor with more text than fits in a block is skewed (the `crowded` column). Its segments are processed
   recursively with longer anchors. At the last level the anchor is the whole window and has a single segment.

Identical texts and segments are detected by their 128-bit digests.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.llm.arrays import (
    flatten_binary,
    offsets_to_parent_indices,
    split_batches,
)
from fleetvitals.llm.frames import (
    doc_id,
    with_arrow_batch_limit,
    lean_staging,
    let,
    restore_columns_with_text,
    alias_passthrough_columns,
    text_bytes,
)
from fleetvitals.llm.suffix_sort import SuffixSorter
from fleetvitals.operators.skew import splittable_join
from fleetvitals.sources.staging import Staging, materialize

MIN_BYTES = 400
# Fifty words of prose average about 300 bytes; this lower threshold also catches passages with short words.
FIFTY_WORDS_BYTES = 200
BLOCK_BYTES = 1 << 20

_RUN_WINDOWS = 1024
_HASH_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_SCHEMA = "key binary, start int, windows int, anchor long, segment binary, copies long, recurs boolean"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, and matches never cross document boundaries. Returns one row per input row with
    `doc_id`, `n_bytes`, the maximal removed `spans` (zero-based byte `start`, exclusive `end`) and the `kept` bytes.
    `reported_spans` uses `report_bytes` as the threshold if that is smaller; it does not affect what is removed.

    Null text is treated as empty. Long texts are processed in full, with their segments spread across blocks. Ids
    are not used for matching, so they may be null or duplicated; a duplicate row counts as another copy of its text.
    Other columns are ignored, and empty input produces empty output. `block_bytes` is the target maximum amount of
    text that a task sorts at once; it does not affect the result.
    """
    return _with_repeated_spans(
        docs, [doc_id()], min_bytes, block_bytes, report_bytes
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "spans",
        let(text_bytes(), lambda data: _remove_spans(data, col("spans")))
        .cast("binary")
        .alias("kept"),
        "reported_spans",
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated substrings from `text` as in `remove_repeats`, preserving all input columns.

    A partially covered UTF-8 character is removed entirely. Documents that lose all their text are dropped.
    Documents without repeats are returned unchanged, even if their text is null or empty.
    """
    has_no_repeats = size("spans") == 0
    remaining_text = let(
        text_bytes(),
        lambda data: _remove_spans(data, _align_spans_to_utf8(data, col("spans"))),
    )
    df = _with_repeated_spans(
        docs, alias_passthrough_columns(docs), min_bytes, block_bytes
    )
    df = with_columns_evaluated_once(
        df, rest=when(has_no_repeats, col("text")).otherwise(remaining_text)
    )
    return df.where(has_no_repeats | (col("rest") != "")).select(
        *restore_columns_with_text(docs, col("rest"))
    )


def _with_repeated_spans(
    docs: DataFrame,
    passthrough_cols: list[Column],
    min_bytes: int,
    block_bytes: int,
    report_bytes: int | None = None,
) -> DataFrame:
    """Return each document's `passthrough_cols` and `text`, with the `spans` to remove and the `reported_spans`."""
    min_length = min(min_bytes, report_bytes or min_bytes)
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    keyed_docs = with_arrow_batch_limit(docs).select(
        *passthrough_cols, "text", _content_hash_key(text_bytes())
    )
    texts = keyed_docs.select(
        "key", lit(1).cast("long").alias("copies"), text_bytes().alias("data")
    )
    spans = _find_repeated_spans(texts, min_length, block_bytes).withColumn(
        "reported_spans", col("spans")
    )
    if min_length < min_bytes:
        spans = spans.drop("spans").join(
            _find_longer_repeated_spans(texts, spans, min_bytes, block_bytes),
            "key",
            "left",
        )
    coalesced_cols = {
        name: coalesce(name, array()) for name in ("spans", "reported_spans")
    }
    return splittable_join(keyed_docs, spans, ["key"], "left").withColumns(
        coalesced_cols
    )


def _content_hash_key(data: Column) -> Column:
    return unhex(substring(sha2(data, 256), 1, 32)).alias("key")


def _find_repeated_spans(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return the `key` of each text containing a repeat and the maximal `spans` covered by its repeated windows."""
    with lean_staging(texts.sparkSession) as stage:
        repeats = _find_repeated_windows(
            texts, length, min(64, length // 2), block_bytes, stage
        )
        byte_spans = transform(
            "stretches",
            lambda window_range: window_range.withField(
                "end", window_range.end + length - 1
            ),
        )
        return materialize(
            repeats.select("key", _merge_spans(byte_spans).alias("spans"))
        )


def _find_longer_repeated_spans(
    texts: DataFrame, shorter_spans: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Run `_find_repeated_spans` for a greater length, scanning only `shorter_spans`, which contain all such repeats."""
    candidates = shorter_spans.select(
        "key",
        F.filter("spans", lambda span: span.end - span.start >= length).alias("spans"),
    )

    def extract_passages(data: Column) -> Column:
        def extract_passage(span: Column) -> Column:
            passage_bytes = substring(data, span.start + 1, span.end - span.start)
            return struct(span.start.alias("offset"), passage_bytes.alias("data"))

        return transform("spans", extract_passage)

    with lean_staging(texts.sparkSession) as stage:
        candidate_texts = splittable_join(
            texts, candidates.where("size(spans) > 0"), ["key"]
        )
        passages = candidate_texts.select(
            col("key").alias("owner"),
            "copies",
            inline(let(col("data"), extract_passages)),
        )
        passages = stage(passages.withColumn("key", _content_hash_key(col("data"))))
        repeats = _find_repeated_spans(
            passages.select("key", "copies", "data"), length, block_bytes
        )
        with_offsets = splittable_join(
            passages.select("key", "owner", "offset").distinct(), repeats, ["key"]
        )
        with_offsets = with_offsets.select(
            col("owner").alias("key"), "offset", inline("spans")
        )
        return materialize(
            with_offsets.groupBy("key").agg(
                sort_array(collect_list(_shift_span_by_offset())).alias("spans")
            )
        )


def _shift_span_by_offset() -> Column:
    return struct(
        *[(col("offset") + col(name)).alias(name) for name in ("start", "end")]
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_bytes: int, block_bytes: int, stage: Staging
) -> DataFrame:
    """For texts (`key`, `copies`, `data`), return each `key` with its maximal ranges of repeated windows (`stretches`)."""
    runs = stage(
        texts.mapInArrow(partial(_find_runs, length, anchor_bytes), _RUN_SCHEMA)
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs").cast("long")).alias("sightings")
    )
    candidate_runs = stage(
        splittable_join(
            runs, anchor_counts.where("sightings > 1"), ["anchor"], "left_semi"
        )
    )

    segments = stage(_deduplicate_segments(candidate_runs, length))
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum("size").alias("load"), count("*").alias("segments")
    )
    skewed_anchors = anchor_sizes.where(
        (col("load") > block_bytes) & (col("segments") > 1) & lit(anchor_bytes < length)
    )
    segments = stage(
        _fetch_segment_bytes(
            splittable_join(segments, skewed_anchors, ["anchor"], "left"), texts
        )
    )
    bytes_by_skew = dict(segments.groupBy("crowded").agg(F.sum("size")).collect())

    def process_block(block: pa.Table) -> pa.Table:
        return _find_repeats_in_block(block, length)

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_id = pmod(
        xxhash64("anchor"),
        lit(max(bytes_by_skew.get(False, 0) // block_bytes + 1, 2 * num_partitions)),
    )
    blocks = segments.where("NOT crowded").select(
        block_id.alias("block"), "key", "copies", "data"
    )
    repeats = blocks.groupBy("block").applyInArrow(
        process_block, "key binary, start int, end int"
    )
    if True in bytes_by_skew:
        next_anchor_bytes = length - (length - anchor_bytes) // 8
        skewed_segments = segments.where("crowded").select("key", "copies", "data")
        skewed_repeats = _find_repeated_windows(
            skewed_segments, length, next_anchor_bytes, block_bytes, stage
        )
        repeats = repeats.unionByName(skewed_repeats.select("key", inline("stretches")))
    segment_locations = candidate_runs.select(
        "segment", "key", col("start").alias("offset")
    )
    with_offsets = splittable_join(
        segment_locations, repeats.withColumnRenamed("key", "segment"), ["segment"]
    )
    return with_offsets.groupBy("key").agg(
        _merge_spans(sort_array(collect_set(_shift_span_by_offset()))).alias(
            "stretches"
        )
    )


def _deduplicate_segments(runs: DataFrame, length: int) -> DataFrame:
    """Return one row per distinct segment, with its total copy count and one source location."""
    location = struct("key", "start", (col("windows") + length - 1).alias("size"))
    segments = runs.groupBy("segment", "anchor").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    return segments.select("segment", "anchor", "copies", "place.*")


def _fetch_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the bytes of each segment. Segments are grouped by text so that each text is joined only once."""
    fields = [
        col("segment").alias("key"),
        "anchor",
        "copies",
        "size",
        col("load").isNotNull().alias("crowded"),
    ]
    segments_by_text = segments.groupBy("key").agg(
        collect_list(struct("start", *fields)).alias("wanted")
    )

    def with_bytes(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "data", substring(data, segment.start + 1, segment.size)
            ),
        )

    source_texts = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
    )
    return source_texts.select(inline(let(col("data"), with_bytes))).drop("start")


def _sliding_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) steps. Operands of `combine` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor position differs from the previous window's, and the hashes of those anchors."""
    positions, hashes, prev_anchor_pos = [], [], -1
    position_mask = np.uint64((1 << (_HASH_CHUNK_SIZE + length).bit_length()) - 1)
    for chunk_start in range(0, len(data) - length + 1, _HASH_CHUNK_SIZE):
        chunk_hashes = _sliding_reduce(
            data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + length - 1]
            + np.uint64(1),
            anchor_bytes,
            _mix_hashes,
        )
        packed = chunk_hashes & ~position_mask | np.arange(
            len(chunk_hashes), dtype=np.uint64
        )
        anchor_positions = (
            _sliding_reduce(packed, length - anchor_bytes + 1, np.minimum)
            & position_mask
        ).view(np.int64)
        changes = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_anchor_pos - chunk_start) != 0
        )
        positions.append(chunk_start + changes)
        hashes.append(chunk_hashes[anchor_positions[changes]].view(np.int64))
        prev_anchor_pos = chunk_start + anchor_positions[-1]
    return np.concatenate(positions), np.concatenate(hashes)


def _find_runs(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs. `recurs` is true if the anchor occurs more than once within the run."""
    max_run_windows = _RUN_WINDOWS if anchor_bytes < length else 1
    for batch in split_batches(batches, "data", (length - anchor_bytes + 16) << 12):
        batch = batch.filter(np.diff(flatten_binary(batch["data"])[1]) >= length)
        if not len(batch):
            continue
        data, offsets = flatten_binary(batch["data"])
        changes, anchors = _find_anchor_changes(data, length, anchor_bytes)
        window_stops = offsets[1:] - length + 1
        boundaries = np.unique(
            np.concatenate(
                [changes[1:][anchors[1:] != anchors[:-1]], offsets[:-1], window_stops]
            )
        )
        split_points = [
            np.arange(boundaries[run], boundaries[run + 1], max_run_windows)
            for run in np.flatnonzero(np.diff(boundaries) > max_run_windows)
        ]
        boundaries = np.unique(np.concatenate([boundaries, *split_points]))
        text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_stops[text_indices]
        text_indices, starts, stops = (
            text_indices[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
        )
        first_change = np.searchsorted(changes, starts, "right") - 1
        view = memoryview(data)
        digests = [
            xxh3_128_digest(view[start : stop + length - 1])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "start": (starts - offsets[text_indices]).astype(np.int32),
                "windows": (stops - starts).astype(np.int32),
                "anchor": anchors[first_change],
                "segment": pa.array(digests, pa.binary()),
                "copies": batch["copies"].take(text_indices),
                "recurs": np.searchsorted(changes, stops) - first_change > 1,
            }
        )


def _find_repeats_in_block(segments: pa.Table, length: int) -> pa.Table:
    """Sort a block's suffixes and return the ranges of windows that occur more than once, counting segment copies."""
    data, offsets = flatten_binary(segments["data"].combine_chunks())
    segment_indices = offsets_to_parent_indices(offsets)
    copies = segments["copies"].to_numpy()
    window_starts = np.flatnonzero(
        np.arange(len(data)) + length <= offsets[1:][segment_indices]
    )
    sorter = SuffixSorter(data)
    is_repeated = np.zeros(len(data), bool)
    for suffixes in filter(len, sorter.sorted_buckets(window_starts)):
        window_ids = np.append(
            0, np.cumsum(~sorter.agree(suffixes[:-1], suffixes[1:], length))
        )
        is_repeated[suffixes] = (
            np.bincount(window_ids, copies[segment_indices[suffixes]]) > 1
        )[window_ids]
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    return pa.table(
        {
            "key": segments["key"].take(segment_indices[starts]),
            "start": (starts - offsets[segment_indices[starts]]).astype(np.int32),
            "end": (ends - offsets[segment_indices[starts]]).astype(np.int32),
        }
    )


def _merge_spans(sorted_spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted, with no span nested inside another."""

    def merge(spans: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return coalesce(
                get(spans, index).end < get(spans, index + 1).start, lit(True)
            )

        first_spans = F.filter(spans, lambda _, index: has_gap_after(index - 1))
        last_spans = F.filter(spans, lambda _, index: has_gap_after(index))
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last.end),
        )

    return let(sorted_spans, merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans` into a string, without validating it as UTF-8."""
    starts = array_prepend(transform(spans, lambda span: span.end), 0)
    ends = array_append(transform(spans, lambda span: span.start), F.length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "")


def _align_spans_to_utf8(data: Column, spans: Column) -> Column:
    """Widen spans so that both ends fall on UTF-8 character boundaries."""

    def snap_to_boundary(
        position: Column, direction: int, max_steps: int = 3
    ) -> Column:
        is_continuation_byte = substring(data, position + 1, lit(1)).between(
            b"\x80", b"\xbf"
        )
        return (
            when(
                is_continuation_byte,
                snap_to_boundary(position + direction, direction, max_steps - 1),
            ).otherwise(position)
            if max_steps
            else position
        )

    def widen_span(span: Column) -> Column:
        return struct(
            greatest(snap_to_boundary(span.start, -1), lit(0)).alias("start"),
            snap_to_boundary(span.end, 1).alias("end"),
        )

    return transform(spans, widen_span)
