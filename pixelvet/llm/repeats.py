"""Exact substring deduplication using a distributed suffix array.

A window is the first ``min_bytes`` bytes of a suffix. Suffixes are bucketed by the anchor of their
window, so equal windows always share a bucket, and adjacent suffixes are shuffled together as one text
fragment. Each bucket's suffix array is built by deep-shallow sorting.

1. Count anchors without shuffling their text. A bucket with a single run needs no sorting.
2. Extract the fragments of all other buckets and deduplicate them, keeping an occurrence count.
3. Split oversized buckets using progressively longer anchors, up to the whole window.
4. Mark a window as unique if it differs from both suffix array neighbours and its fragment occurs once.

Only unique windows are joined back. Each belongs to one document, so no step fans out over a group of
duplicates. The documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.llm.anchors import find_anchor_runs
from pixelvet.llm.batches import (
    group_start_mask,
    iter_chunk_slices,
    flatten_bytes,
    map_batches,
    concat_ranges,
    to_utf8_bytes,
)
from pixelvet.llm.spans import SPANS_TYPE, complement_spans, extract_span_bytes, span
from pixelvet.llm.suffix_sort import sort_suffixes
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.operators.resident import PartitionPinnedTable
from pixelvet.runtime import stage

# Buckets with more suffixes than this are split using longer anchors.
MAX_BUCKET_SUFFIXES = 1 << 16
_SORT_BATCH_SIZE = 1 << 16

_RUN_SCHEMA = (
    "anchor BIGINT, occurrences BIGINT, place BIGINT, start BIGINT, size BIGINT"
)
_FRAGMENT_SCHEMA = (
    "anchor BIGINT, content BINARY, copies BIGINT, place BIGINT, start BIGINT"
)
_UNIQUE_RUN_SCHEMA = "place BIGINT, start BIGINT, size BIGINT"


def find_repeats(
    documents: DataFrame, min_bytes: int = 200, text: str = "text"
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte spans covered by duplicate windows of ``min_bytes`` bytes.

    Every occurrence is marked, including the first, whether in the same document or another. Matches may
    overlap but never cross document boundaries. Remove the spans with ``spans.text_outside_spans`` or
    ``spans.bytes_outside_spans``.

    Each row is a separate document regardless of its other columns, so duplicate rows match each other.
    Null, empty and short texts get no spans, and long texts are not truncated. All columns are preserved,
    except that an existing ``repeated_spans`` column is replaced. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    table = PartitionPinnedTable(documents.drop("repeated_spans"))
    content = to_utf8_bytes(F.col("row")[text])
    num_windows = F.length(content) - min_bytes + 1
    anchor_lengths = _get_anchor_lengths(min_bytes)

    unique_by_anchor = stage(
        _merge_runs_by_document(
            _find_unique_anchor_runs(
                table.rows.select("place", content.alias("content")),
                min_bytes,
                anchor_lengths[0],
            )
        )
    )
    candidate_spans = F.transform(
        _candidate_window_starts(num_windows),
        lambda start_range: span(start_range.start, start_range.stop + min_bytes - 1),
    )
    candidates = table.attach(unique_by_anchor).select(
        "place", "row", candidate_spans.alias("open")
    )
    extracted = candidates.select(
        "place",
        extract_span_bytes(content, F.col("open")).alias("content"),
        F.col("open.start").alias("start"),
    )
    fragments = extracted.select(
        "place",
        F.inline(F.arrays_zip("content", "start")),
        F.lit(1).cast("bigint").alias("copies"),
    )

    buckets = (
        _bucket_fragments(fragments, min_bytes, anchor_lengths)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unique_by_sort = _merge_runs_by_document(
        map_batches(
            buckets, partial(_find_unique_windows, min_bytes), _UNIQUE_RUN_SCHEMA
        )
    )
    unique_ranges = F.sort_array(F.flatten(F.collect_list("unique"))).alias("unique")
    with_unique_ranges = table.attach(
        unique_by_anchor.unionByName(unique_by_sort).groupBy("place").agg(unique_ranges)
    )
    repeated = with_unique_ranges.select(
        "row", _candidate_window_starts(num_windows).alias("starts")
    )
    return repeated.select(
        "row.*", _windows_to_spans(F.col("starts"), min_bytes).alias("repeated_spans")
    )


def _get_anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, from a quarter of the window to the full window."""
    max_offsets = [window * 3 // 4]
    while max_offsets[-1]:
        max_offsets.append(max_offsets[-1] // 6)
    return [window - max_offset for max_offset in max_offsets]


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's window start ranges into ``unique``, merging adjacent runs."""
    start_ranges = F.sort_array(
        F.collect_list(span(F.col("start"), F.col("start") + F.col("size")))
    ).alias("starts")
    grouped = runs.repartition("place").groupBy("place").agg(start_ranges)
    return grouped.select(
        "place", _windows_to_spans(F.col("starts"), 1).alias("unique")
    )


def _candidate_window_starts(num_windows: Column) -> Column:
    """Return the start ranges of a document's windows that are not known to be unique."""
    return complement_spans(
        F.coalesce("unique", F.array().cast(SPANS_TYPE)), num_windows
    )


def _windows_to_spans(start_ranges: Column, window: int) -> Column:
    """Return the maximal spans covered by windows starting in the ascending ``start_ranges``."""

    def can_merge(left: Column, right: Column) -> Column:
        return F.coalesce(left.stop + window - 1 >= right.start, F.lit(False))

    first_ranges = F.filter(
        start_ranges,
        lambda current, index: ~can_merge(F.get(start_ranges, index - 1), current),
    )
    last_ranges = F.filter(
        start_ranges,
        lambda current, index: ~can_merge(current, F.get(start_ranges, index + 1)),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: span(first.start, last.stop + window - 1),
    )


def _find_unique_anchor_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the runs whose anchor is selected exactly once in the corpus."""

    def iter_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in find_anchor_runs(batch["content"], window, gram):
                columns = [
                    runs.anchor,
                    runs.occurrences,
                    batch["place"].take(runs.row),
                    runs.start,
                    runs.size,
                ]
                yield pa.record_batch(
                    columns, ["anchor", "occurrences", "place", "start", "size"]
                )

    location_aggs = [F.min(name).alias(name) for name in ("place", "start", "size")]
    anchor_counts = (
        map_batches(texts, iter_run_batches, _RUN_SCHEMA)
        .groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"), *location_aggs)
    )
    return anchor_counts.filter("n = 1").select("place", "start", "size")


def _bucket_fragments(
    fragments: DataFrame, window: int, anchor_lengths: list[int]
) -> DataFrame:
    """Split and deduplicate fragments into buckets of bounded size, preserving every window.

    ``place`` and ``start`` identify a fragment's source only when ``copies`` is 1.
    """
    aggs = (
        F.sum("copies").alias("copies"),
        F.min("place").alias("place"),
        F.min("start").alias("start"),
    )
    completed_buckets = []
    for gram in anchor_lengths:
        split_fragments = map_batches(
            fragments, partial(_split_at_anchors, window, gram), _FRAGMENT_SCHEMA
        )
        deduplicated = stage(split_fragments.groupBy("anchor", "content").agg(*aggs))
        bucket_sizes = deduplicated.groupBy("anchor").agg(
            F.sum(F.length("content") - window + 1).alias("suffixes")
        )
        skewed_anchors = broadcast_if_small(
            bucket_sizes.filter(F.col("suffixes") > MAX_BUCKET_SUFFIXES).select(
                "anchor"
            )
        )
        if gram == window or skewed_anchors.isEmpty():
            break
        completed_buckets.append(deduplicated.join(skewed_anchors, "anchor", "anti"))
        fragments = deduplicated.join(skewed_anchors, "anchor", "semi")
    return reduce(DataFrame.unionByName, completed_buckets, deduplicated)


def _split_at_anchors(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        view, source_offsets = memoryview(data), batch["start"].to_numpy()
        for runs in find_anchor_runs(batch["content"], window, gram):
            starts = offsets[runs.row] + runs.start
            stops = starts + runs.size + window - 1
            content = pa.array(
                [
                    view[start:stop].tobytes()
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ]
            )
            source_columns = (
                batch["copies"].take(runs.row),
                batch["place"].take(runs.row),
                source_offsets[runs.row] + runs.start,
            )
            yield pa.record_batch(
                [runs.anchor, content, *source_columns],
                ["anchor", "content", "copies", "place", "start"],
            )


def _rebatch_by_bucket(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments so that no bucket is split across batches. Input must be sorted by anchor."""
    remainder = None
    for batch in filter(len, batches):
        buffered = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(group_start_mask(buffered["anchor"].to_numpy()))
        bucket_sizes = np.add.reduceat(
            pc.binary_length(buffered["content"]).to_numpy() - window + 1, bucket_starts
        )
        for chunk in iter_chunk_slices(bucket_sizes[:-1], _SORT_BATCH_SIZE):
            yield buffered[bucket_starts[chunk.start] : bucket_starts[chunk.stop]]
        remainder = buffered[bucket_starts[-1] :]
    if remainder is not None:
        yield remainder


def _find_unique_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fragments in _rebatch_by_bucket(window, batches):
        data, offsets = flatten_bytes(fragments["content"])
        window_counts = np.diff(offsets) - window + 1
        bucket_sizes = np.add.reduceat(
            window_counts,
            np.flatnonzero(group_start_mask(fragments["anchor"].to_numpy())),
        )
        suffixes = concat_ranges(offsets[:-1], window_counts)
        suffix_array, is_tied = sort_suffixes(data, suffixes, bucket_sizes, window)

        has_duplicate = np.zeros(len(data), bool)
        has_duplicate[suffix_array] = is_tied | np.append(is_tied[1:], False)
        is_unique = ~has_duplicate[suffixes] & np.repeat(
            fragments["copies"].to_numpy() == 1, window_counts
        )
        unique_suffixes = suffixes[is_unique]
        fragment_indices = np.repeat(np.arange(len(window_counts)), window_counts)[
            is_unique
        ]
        run_starts = np.flatnonzero(
            group_start_mask(
                fragment_indices, unique_suffixes - np.arange(len(unique_suffixes))
            )
        )
        rows = fragment_indices[run_starts]
        source_offsets = (
            fragments["start"].to_numpy()[rows]
            + unique_suffixes[run_starts]
            - offsets[rows]
        )
        columns = [
            fragments["place"].take(rows),
            source_offsets,
            np.diff(run_starts, append=len(unique_suffixes)),
        ]
        yield pa.record_batch(columns, ["place", "start", "size"])
