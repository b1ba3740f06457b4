"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two fingerprints within a given Hamming distance are within a smaller radius in at least one segment
(Norouzi, Punjani and Fleet, 2012), so the distinct fingerprints are indexed once per segment. Each
fingerprint probes every key in a small Hamming ball around its segment value, and the candidates are
verified over all 64 bits.

Each index is sharded by the leading bits of its segment. Spark enumerates the flips of those bits and
shuffles the fingerprint to the resulting shards; each shard's task enumerates the remaining flips.
Skewed shards are split into tiles, and each tile emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.llm.batches import (
    chunk_udf,
    iter_chunk_slices,
    concat_ranges,
    to_utf8_bytes,
)
from pixelvet.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from pixelvet.operators.joins import broadcast_if_small, salted_lookup_join
from pixelvet.operators.resident import PartitionPinnedTable
from pixelvet.runtime import pin

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Text is tokenized in chunks of about this many bytes, regardless of its total length.
STRETCH_BYTES = 1 << 16
_WHITESPACE_PATTERN = re.compile(rb"\s")
# Target number of fingerprints per shard, and the threshold for tiling its entry or probe side.
SHARD_ROWS = 1_024
TILE_SIDE = 8_192
_PAIRS_AT_ONCE = 1 << 19
# Approximate costs of a shard lookup and of shuffling a fingerprint to a shard, relative to verifying one candidate.
_LOOKUP_COST, _VISIT_COST = 16, 400


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``key`` in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no match is missed.
    Null, empty and blank texts have fingerprint zero, which is matched like any other. Texts are never
    truncated, and duplicate rows are all returned. Null keys are excluded from the minimum, so
    ``component_id`` is null only if every key in the component is null. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprinted = documents.select(
        F.col(key).alias("label"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    grouped = group_fingerprints(fingerprinted, max_distance)
    return grouped.select(
        F.col("label").alias(key),
        "fingerprint",
        F.col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest key is kept, with nulls last and ties broken by read order. The texts are
    never shuffled.
    """
    table = PartitionPinnedTable(documents)
    row = F.col("row")
    label = F.struct(
        row[key].isNull().alias("unnamed"), row[key].alias("key"), "place"
    ).alias("label")
    fingerprinted = table.rows.select(
        label, fingerprint(row[text], shingle_words).alias("fingerprint")
    )
    duplicates = group_fingerprints(fingerprinted, max_distance).filter(
        "label.place != smallest.place"
    )
    flagged = table.attach(
        duplicates.select("label.place", F.lit(True).alias("is_copy"))
    )
    return flagged.filter(F.isnull("is_copy")).select("row.*")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles. A text shorter than ``shingle_words`` words forms one shingle.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(content, shingle_words) for content in texts.to_pylist()],
            pa.int64(),
        )

    return chunk_udf(lambda: hash_texts, "BIGINT")(to_utf8_bytes(text))


def group_fingerprints(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add ``smallest``, the minimum label in the connected component, to each (``label``, ``fingerprint``) row."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"max_distance must lie between 0 and {FINGERPRINT_BITS // 4 - 1}."
        )
    fingerprinted = pin(fingerprinted)
    deduplicated = pin(
        fingerprinted.groupBy("fingerprint").agg(F.min("label").alias("label"))
    )
    roots = connected_components(
        _build_similarity_edges(deduplicated.select("fingerprint"), max_distance)
    )
    joined = deduplicated.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = pin(joined.withColumn("root", F.coalesce("root", "fingerprint")))
    min_labels = with_roots.groupBy("root").agg(F.min("label").alias("smallest"))
    label_lookup = salted_lookup_join(
        with_roots, min_labels, ["root"], ["fingerprint"]
    ).select("fingerprint", "smallest")
    return salted_lookup_join(fingerprinted, label_lookup, ["fingerprint"], ["label"])


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` fingerprint bits starting at bit ``shift``, searched within Hamming ``radius``.

    The leading ``shard_bits`` bits identify the shard.
    """

    shift: int
    width: int
    radius: int
    shard_bits: int

    @property
    def key_bits(self) -> int:
        return self.width - self.shard_bits

    def shard(self, fingerprint_col: str) -> Column:
        shifted = F.shiftrightunsigned(fingerprint_col, self.shift + self.key_bits)
        return shifted.bitwiseAND((1 << self.shard_bits) - 1)

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self.shift) & ((1 << self.key_bits) - 1)


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segment layout with the lowest estimated cost; larger inputs favour fewer, wider segments.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so no layout misses a match.
    """

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [(total + part) // num_parts for part in range(num_parts)]

    def build_layout(num_segments: int) -> list[Segment]:
        widths = split_evenly(FINGERPRINT_BITS, num_segments)
        exclusive_radii = split_evenly(
            max(max_distance + 1, num_segments), num_segments
        )
        shard_bits = (num_fingerprints // SHARD_ROWS).bit_length()
        specs = zip(accumulate(widths, initial=0), widths, exclusive_radii)
        return [
            Segment(shift, width, exclusive_radius - 1, min(shard_bits, width))
            for shift, width, exclusive_radius in specs
        ]

    def ball_size(bits: int, radius: int) -> int:
        return sum(math.comb(bits, flips) for flips in range(radius + 1))

    def estimate_cost(segment: Segment) -> float:
        num_lookups, num_shard_probes = (
            ball_size(bits, segment.radius)
            for bits in (segment.width, segment.shard_bits)
        )
        return num_shard_probes * _VISIT_COST + num_lookups * (
            _LOOKUP_COST + num_fingerprints / 2**segment.width
        )

    layouts = map(build_layout, range(2, max(max_distance // 2 + 1, 2) + 1))
    return min(layouts, key=lambda segments: sum(map(estimate_cost, segments)))


def hamming_ball(bits: int, radius: int) -> list[int]:
    """Return every mask of ``bits`` bits with at most ``radius`` bits set."""
    bit_combinations = (
        positions
        for flips in range(radius + 1)
        for positions in combinations(range(bits), flips)
    )
    return [sum(1 << bit for bit in positions) for positions in bit_combinations]


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(content, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])


def _iter_shingles(content: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks, carrying over the last ``width - 1`` words to span chunk boundaries."""
    words, start, is_short = [], 0, True
    while start < len(content):
        whitespace = _WHITESPACE_PATTERN.search(content, start + STRETCH_BYTES)
        stop = whitespace.start() if whitespace else len(content)
        words = (
            words[max(len(words) - width + 1, 0) :]
            + content[start:stop].lower().split()
        )
        if len(words) >= width:
            is_short = False
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
        start = stop
    if is_short and words:
        yield [b" ".join(words)]


def _build_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges over distinct ``fingerprints`` with the same connectivity as all pairs within ``max_distance``."""
    segments = plan_segments(fingerprints.count(), max_distance)
    probes = _build_shard_probes(fingerprints, segments)
    is_entry = F.col("flips") == 0
    grid_sizes = probes.groupBy("segment", "shard").agg(
        F.greatest(F.ceil(F.count_if(is_entry) / TILE_SIDE), F.lit(1)).alias("rows"),
        F.ceil(F.count("*") / TILE_SIDE).alias("columns"),
    )
    skewed_shards = broadcast_if_small(grid_sizes.filter("columns > 1"))
    with_grid_sizes = probes.join(skewed_shards, ["segment", "shard"], "left").fillna(
        1, ["rows", "columns"]
    )

    # Replicate each entry across one row of its shard's tile grid, and each probe across one column.
    row, column = (
        F.pmod(F.xxhash64("fingerprint", F.lit(axis)), F.col(axis))
        for axis in ("rows", "columns")
    )
    row_tiles = F.transform(
        F.expr("sequence(0, columns - 1)"), lambda index: row * F.col("columns") + index
    )
    column_tiles = F.transform(
        F.expr("sequence(0, rows - 1)"), lambda index: index * F.col("columns") + column
    )
    tiles = F.when(is_entry, F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    tiled = with_grid_sizes.withColumn("tile", F.explode(tiles)).select(
        *probes.columns,
        "tile",
        (is_entry & (F.expr("tile div columns") == row)).alias("is_entry"),
        (F.expr("tile % columns") == column).alias("is_probe"),
    )
    search = partial(_search_tile, segments, max_distance)
    return tiled.groupBy("segment", "shard", "tile").applyInArrow(
        lambda tile: search(tile), EDGE_SCHEMA
    )


def _build_shard_probes(
    fingerprints: DataFrame, segments: Sequence[Segment]
) -> DataFrame:
    """Return the shards each fingerprint probes, with the number of flipped shard bits in ``flips``.

    Fingerprints only probe their own or lower-numbered shards, since each edge only needs to be found once.
    """
    hamming_balls = [
        F.struct(
            segment.shard("fingerprint").alias("home"),
            F.lit(np.array(hamming_ball(segment.shard_bits, segment.radius))).alias(
                "ball"
            ),
        )
        for segment in segments
    ]
    per_segment = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*hamming_balls)).alias("segment", "start")
    )
    masks = per_segment.select(
        "fingerprint", "segment", "start.home", F.explode("start.ball").alias("mask")
    )
    probes = masks.withColumn("shard", F.expr("home ^ mask")).filter("shard <= home")
    return probes.select(
        "segment", "shard", "fingerprint", F.bit_count("mask").alias("flips")
    )


def _search_tile(
    segments: Sequence[Segment], max_distance: int, tile: pa.Table
) -> pa.Table:
    segment = segments[tile["segment"][0].as_py()]
    fingerprints, flips, is_entry, is_probe = (
        tile[name].to_numpy()
        for name in ("fingerprint", "flips", "is_entry", "is_probe")
    )
    entries = fingerprints[is_entry][np.argsort(segment.keys(fingerprints[is_entry]))]
    nodes = roots = np.empty(0, np.int64)
    for shard_flips in range(segment.radius + 1):
        for probe, entry in _iter_candidate_pairs(
            segment,
            entries,
            fingerprints[is_probe & (flips == shard_flips)],
            segment.radius - shard_flips,
        ):
            distance = np.bitwise_count((probe ^ entry).view(np.uint64))
            is_match = (distance > 0) & (distance <= max_distance)
            if is_match.any():
                nodes, roots = compute_star_edges(
                    np.concatenate([nodes, probe[is_match]]),
                    np.concatenate([roots, entry[is_match]]),
                )
    return pa.table({"node": nodes, "root": roots})


def _iter_candidate_pairs(
    segment: Segment, entries: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of (probe, entry) pairs with keys within ``radius``. Entries must be sorted by key."""
    entry_keys = segment.keys(entries)
    masks = np.array(hamming_ball(segment.key_bits, radius))
    for probe_chunk in iter_chunk_slices(
        np.full(len(probes), len(masks)), _PAIRS_AT_ONCE
    ):
        repeated_probes = np.repeat(probes[probe_chunk], len(masks))
        lookup_keys = (segment.keys(probes[probe_chunk])[:, None] ^ masks).ravel()
        match_starts = np.searchsorted(entry_keys, lookup_keys)
        match_counts = (
            np.searchsorted(entry_keys, lookup_keys, side="right") - match_starts
        )
        for chunk in iter_chunk_slices(match_counts, _PAIRS_AT_ONCE):
            yield np.repeat(repeated_probes[chunk], match_counts[chunk]), entries[
                concat_ranges(match_starts[chunk], match_counts[chunk])
            ]
