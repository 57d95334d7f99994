"""Exact substring deduplication using suffix arrays over hash buckets of the corpus."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import arrays
from findling.llm.frames import select_id_and_text, deduplicate_by_id
from findling.llm.repeats import find_duplicate_entries
from findling.llm.scratch import ScratchTables, stored
from findling.llm.suffix_sort import compute_lcp_array, sort_suffixes
from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, measure

# Anchors with more windows than this across distinct segments are split using longer anchors.
HOT_ANCHOR_WINDOWS = 500_000

_BUCKET_BYTES = 1024 * 1024
_SEGMENT_WINDOWS = 256
_HASH_BATCH_SIZE = 32768

# Encode (doc_id, start) as a single number with the same sort order. A number allows hash
# aggregation, whereas a struct would force a sort-based aggregation.
_MAX_START_OFFSETS = 2**31
_GLOBAL_POSITION_SQL = f"CAST(doc_id AS decimal(19)) * {_MAX_START_OFFSETS} + start"


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 100,
    hot_anchor_windows: int = HOT_ANCHOR_WINDOWS,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs earlier.

    Occurrences are ordered by document id, then byte offset. Windows are compared on the original
    input, may overlap and never cross documents. Returns ``doc_id``, ``n_bytes``, the maximal
    ``removed`` ranges as ``(start, end)`` and the ``kept`` bytes, which are binary because a range
    may end inside a multibyte character.

    A window's anchor is its minimizer (the minimum hash of its shorter substrings), so identical
    windows share an anchor. Consecutive windows with the same anchor form a segment. Segments with
    a repeated anchor are bucketed by anchor, after deduplicating them and splitting hot anchors
    using longer ones. In each bucket, a suffix array makes identical windows adjacent and the LCP
    array groups them to find each first occurrence. Hashes are used only for partitioning; matches
    are determined by comparing bytes.

    Null text is treated as empty. Rows are deduplicated by id, keeping the maximum text. Rows with
    a null id cannot be ordered and are returned intact. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = deduplicate_by_id(select_id_and_text(documents)).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    with ScratchTables() as scratch:
        shared_segments = scratch.keep(_find_shared_segments(texts_with_id, length))
        segments = scratch.keep(
            _with_segment_bytes(texts_with_id, shared_segments, length)
        )
        levels = _deduplicate_segments(segments, length, hot_anchor_windows, scratch)
        first_ranges = _find_first_window_ranges(levels, length)
        boundaries = measure(
            _find_duplicate_boundaries(shared_segments, first_ranges), stored
        )
    return lookup_join(texts, boundaries, "doc_id", "left", salt_by="text").mapInArrow(
        lambda batches: (
            _cut(batch, length) for batch in arrays.split_text_batches(batches)
        ),
        "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary",
    )


def split_by_anchor(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split texts into segments, returning each one's anchor, text index, start and window count."""
    data, offsets = arrays.to_byte_buffer(texts)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    boundaries, minimizers = _find_segment_boundaries(data, length, anchor_length)
    starts = np.union1d(boundaries, offsets[:-1][window_counts > 0])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx] + window_counts[text_idx]
    )

    segment_counts = np.maximum(-(-(ends - starts) // _SEGMENT_WINDOWS), 0)
    run_idx = arrays.owners(segment_counts)
    starts = starts[run_idx] + _SEGMENT_WINDOWS * arrays.concat_ranges(
        0, segment_counts
    )
    anchors = arrays.mix64(minimizers[np.searchsorted(boundaries, starts, "right") - 1])
    counts = np.minimum(ends[run_idx] - starts, _SEGMENT_WINDOWS)
    return anchors, text_idx[run_idx], starts - offsets[text_idx[run_idx]], counts


def _anchor_lengths(length: int) -> list[int]:
    """Return ascending anchor lengths up to the full window; shorter ones give fewer segments."""
    return sorted({max(1, length * percent // 100) for percent in (32, 64, 88, 100)})


def _find_segment_boundaries(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each segment.

    A segment starts where the anchor changes and where it first recurs within a run. A run that
    repeats itself therefore has two segments, so its anchor is detected as a duplicate.
    """
    boundaries = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    width = min(anchor_length, 8)
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        chunk = data[start : start + _HASH_BATCH_SIZE + length]
        hashes = arrays.sliding_uint64(chunk)[: len(chunk) - width + 1] << np.uint64(
            64 - 8 * width
        )
        hashes = _widen_windows(
            arrays.mix64(hashes), width, anchor_length, _combine_hashes
        )
        minima = _widen_windows(
            hashes, anchor_length, length, np.minimum, overlap=anchor_length - 1
        )
        changed = arrays.run_start_mask(minima)
        splits = np.flatnonzero(
            changed | np.append(False, hashes[: len(minima) - 1] == minima[1:])
        )
        splits = splits[changed[splits] | np.roll(changed[splits], 1)]
        # A chunk's first window was already processed as the last window of the previous chunk.
        splits = splits[1:] if start else splits
        boundaries.append(start + splits)
        minimizers.append(minima[splits])
    return np.concatenate(boundaries), np.concatenate(minimizers)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine, overlap: int = 0
) -> np.ndarray:
    """Combine sliding-window values over ``width`` bytes into values over ``target_width``."""
    while width < target_width:
        step = min(width - overlap, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (first >> 29)) * arrays.GOLDEN_GAMMA + second


def _find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's segments with a repeated anchor; only these can contain duplicates."""
    anchor_length = _anchor_lengths(length)[0]

    def extract_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        anchors, text_idx, starts, window_counts = split_by_anchor(
            batch["text"], length, anchor_length
        )
        return anchors, batch["doc_id"].to_numpy()[text_idx], starts, window_counts

    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    estimated_entries = 2 * corpus_bytes // (length - anchor_length + 2)
    return (
        find_duplicate_entries(
            texts, extract_entries, ["doc_id", "start", "windows"], estimated_entries
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, windows, fingerprint))) AS segments"
            )
        )
    )


def _with_segment_bytes(
    texts: DataFrame, shared_segments: DataFrame, length: int
) -> DataFrame:
    """Attach segment bytes via a sort-merge join, as the segment list is too large to broadcast."""
    segment_sql = (
        "struct(one.start AS start, one.fingerprint AS anchor,"
        f" substring(text, int(one.start) + 1, int(one.windows) + {length - 1}) AS text)"
    )
    return texts.join(shared_segments.hint("merge"), "doc_id").selectExpr(
        "doc_id", f"inline(transform(segments, one -> {segment_sql}))"
    )


def _deduplicate_segments(
    segments: DataFrame, length: int, hot_threshold: int, scratch: ScratchTables
) -> list[SizedFrame]:
    """Keep each segment's first occurrence, and split hot anchors with longer ones to cut skew."""
    levels = []
    for next_anchor_length in [*_anchor_lengths(length)[1:], None]:
        distinct = scratch.measure(_keep_first_occurrences(segments))
        scratch.drop(segments)
        window_count = F.sum(F.length("text") - length + 1).alias("windows")
        anchor_sizes = distinct.frame.groupBy("anchor").agg(window_count)
        hot_anchors = scratch.measure(
            anchor_sizes.filter(F.col("windows") > hot_threshold).select("anchor")
        )
        if not (hot_anchors.rows and next_anchor_length):
            return [*levels, distinct]
        cold_segments, hot_segments = (
            lookup_join(distinct.frame, hot_anchors, "anchor", how, salt_by="text")
            for how in ("anti", "semi")
        )
        levels.append(distinct.derive(cold_segments))
        segments = _resegment(hot_segments, length, next_anchor_length)


def _keep_first_occurrences(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor", "text")
        .agg(F.expr(f"min({_GLOBAL_POSITION_SQL}) AS place"))
        .selectExpr(
            "anchor",
            "text",
            "place",
            f"bigint(pmod(place, {_MAX_START_OFFSETS})) AS start",
        )
        .selectExpr(
            f"(place - start) DIV {_MAX_START_OFFSETS} AS doc_id",
            "start",
            "anchor",
            "text",
        )
    )


def _resegment(segments: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def resegment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, arrays.SLICE_BYTES // length):
            data, offsets = arrays.to_byte_buffer(batch["text"])
            anchors, text_idx, starts, window_counts = split_by_anchor(
                batch["text"], length, anchor_length
            )
            sizes = window_counts + length - 1
            segment_bytes = data[
                arrays.concat_ranges(offsets[text_idx] + starts, sizes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "start": batch["start"].to_numpy()[text_idx] + starts,
                    "anchor": anchors.view(np.int64),
                    "text": arrays.to_binary_array(
                        segment_bytes, arrays.lengths_to_offsets(sizes)
                    ),
                }
            )

    return segments.mapInArrow(
        resegment_batches, "doc_id long, start long, anchor long, text binary"
    )


def _find_first_window_ranges(levels: list[SizedFrame], length: int) -> DataFrame:
    """Return the ``start`` and ``end`` of each range of first-occurrence windows."""

    def find_first_occurrences(bucket: pa.Table) -> pa.Table:
        # Sort so that the lowest buffer offset among identical windows is the first occurrence.
        bucket = bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = arrays.to_byte_buffer(bucket["text"], ending=b"\x00\xff")
        is_window = np.zeros(len(data), bool)
        is_window[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length - 1)] = (
            True
        )
        suffix_array = sort_suffixes(data, is_window, length)
        group_starts = np.flatnonzero(
            compute_lcp_array(data, suffix_array, length) < length
        )
        is_first = np.zeros(len(data), bool)
        is_first[np.minimum.reduceat(suffix_array, group_starts)] = True

        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = bucket["start"].to_numpy()[segment_idx] - offsets[segment_idx]
        doc_ids = bucket["doc_id"].take(segment_idx)
        return pa.table(
            {"doc_id": doc_ids, "start": starts + shift, "end": ends + shift}
        )

    segments = reduce(DataFrame.unionByName, (level.frame for level in levels))
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism,
        sum(level.column_bytes["text"] for level in levels) // _BUCKET_BYTES,
    )
    return (
        segments.selectExpr(
            f"pmod(anchor >> 1, {num_buckets}) AS bucket", "doc_id", "start", "text"
        )
        .groupBy("bucket")
        .applyInArrow(find_first_occurrences, "doc_id long, start long, end long")
    )


def _find_duplicate_boundaries(
    shared_segments: DataFrame, first_ranges: DataFrame
) -> DataFrame:
    """Return each document's duplicate window ranges as alternating start and end offsets.

    Duplicates are the windows in shared segments that are not first occurrences, so their
    boundaries are the offsets where an odd number of input ranges start or end.
    """
    candidate_ranges = shared_segments.selectExpr(
        "doc_id", "inline(segments)"
    ).selectExpr("doc_id", "start", "start + windows AS end")
    return (
        candidate_ranges.unionByName(first_ranges)
        .repartition("doc_id")
        .selectExpr("doc_id", "explode(array(start, end)) AS edge")
        .groupBy("doc_id", "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(edge)) AS edges"))
    )


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Expand duplicate window ranges to byte ranges and remove them from the text."""
    data, offsets = arrays.to_byte_buffer(batch["text"])
    text_idx = arrays.owners(
        batch["edges"].value_lengths().fill_null(0).to_numpy() // 2
    )
    starts, ends = batch["edges"].flatten().to_numpy().reshape(-1, 2).T
    ends = ends + length - 1
    is_new_span = arrays.run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    bounds = np.column_stack([starts, ends]) + offsets[text_idx, None]
    run_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_counts = np.bincount(text_idx, minlength=len(batch))
    sizes = np.diff(offsets)
    kept_sizes = sizes - arrays.sum_runs(ends - starts, span_counts)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "removed": arrays.to_list_array(
                arrays.to_struct_array(start=starts, end=ends), span_counts
            ),
            "kept": arrays.to_binary_array(
                kept_bytes, arrays.lengths_to_offsets(kept_sizes)
            ),
        }
    )
