"""Column expressions for building byte spans and extracting or removing them from text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spans are ascending and disjoint. Each is a half-open range [start, stop) of zero-based UTF-8 byte offsets.
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def span(start: Column, stop: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"), stop.cast("bigint").alias("stop")
    )


def total_span_bytes(spans: Column | str) -> Column:
    """Return the total number of bytes covered by ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, byte_span: acc + byte_span.stop - byte_span.start,
    )


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the non-empty ranges of ``[0, size)`` not covered by the ascending ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["start"], F.array(size))
    return F.filter(F.zip_with(starts, stops, span), lambda gap: gap.start < gap.stop)


def extract_span_bytes(content: Column, spans: Column) -> Column:
    """Return the byte slice of ``content`` for each span."""
    return _map_spans(content, spans, _slice)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the exact bytes of ``text`` outside ``spans``, even if a span splits a multi-byte character."""
    return _concat_slices(
        extract_span_bytes(
            text.cast("binary"), complement_spans(spans, F.octet_length(text))
        )
    ).cast("binary")


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, including partially covered characters. Null text returns null."""
    slices = _map_spans(
        text.cast("binary"),
        complement_spans(spans, F.octet_length(text)),
        _slice_whole_characters,
    )
    return F.when(F.size(spans) > 0, _concat_slices(slices)).otherwise(text)


def _slice(content: Column, start: Column, stop: Column) -> Column:
    return F.substring(content, start + 1, stop - start)


def _slice_whole_characters(content: Column, start: Column, stop: Column) -> Column:
    def find_char_boundary(offset: Column, step: int) -> Column:
        # A UTF-8 character has at most three continuation bytes, each in the range 0x80-0xBF.
        candidates = [offset + step * distance for distance in range(3)]
        boundaries = (
            F.when(
                ~_slice(content, pos, pos + 1).between(F.lit(b"\x80"), F.lit(b"\xbf")),
                pos,
            )
            for pos in candidates
        )
        return F.coalesce(*boundaries, offset + step * 3)

    return _slice(content, find_char_boundary(start, 1), find_char_boundary(stop, -1))


def _concat_slices(slices: Column) -> Column:
    return F.concat_ws("", slices.cast("array<string>"))


def _map_spans(
    content: Column, spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``slice_fn`` to each span, binding ``content`` to a lambda variable first to avoid a copy per span."""

    def slice_all(bound_content: Column, bound_spans: Column) -> Column:
        return F.transform(
            bound_spans,
            lambda byte_span: slice_fn(bound_content, byte_span.start, byte_span.stop),
        )

    return F.zip_with(F.array(content), F.array(spans), slice_all)[0]
