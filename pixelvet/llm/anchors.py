"""Anchor keys for text windows: identical windows always share an anchor, and adjacent windows usually do.

A window's anchor is its n-gram with the lowest hash, also known as its minimizer (Roberts et al.,
2004). It depends only on the window's contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pixelvet.llm.batches import group_start_mask, flatten_bytes
from pixelvet.llm.suffix_sort import to_uint64_words

# Number of windows hashed at a time, regardless of text length.
STRIDE = 1 << 16
# Periodic text repeats the same anchor indefinitely, so split runs after about this many windows.
_MAX_RUN_LENGTH = 1 << 10
# An odd multiplier that mixes bits well: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    A run covers ``size`` windows of the text at index ``row``, beginning at byte offset ``start``.
    ``occurrences`` counts the positions of the anchor in the run. If it is 1, all windows in the run
    are distinct, because each has the anchor at a different offset.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    texts: pa.Array, window_size: int, ngram_size: int
) -> Iterator[AnchorRuns]:
    """Group all ``window_size``-byte windows of ``texts`` into runs by their ``ngram_size``-byte anchors."""
    data, offsets = flatten_bytes(texts)
    last_start = offsets[1:] - window_size
    boundaries = np.unique(np.concatenate([offsets, last_start + 1]))
    for base in range(0, len(data) - window_size + 1, STRIDE):
        hashes = _hash_ngrams(data[base : base + STRIDE + window_size - 1], ngram_size)
        min_indices = _sliding_argmin(hashes, window_size - ngram_size + 1)
        is_start = group_start_mask(min_indices)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(min_indices)]))
            ]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(min_indices))
        rows = np.searchsorted(offsets, starts + base, side="right") - 1
        in_bounds = starts + base <= last_start[rows]
        if not in_bounds.any():
            continue

        anchors = hashes[min_indices[starts[in_bounds]]].view(np.int64)
        rows = rows[in_bounds]
        sizes = sizes[in_bounds]
        starts = starts[in_bounds] + base - offsets[rows]
        first_idx = np.flatnonzero(
            group_start_mask(rows, anchors, starts // _MAX_RUN_LENGTH)
        )
        occurrences = np.diff(first_idx, append=len(rows))
        yield AnchorRuns(
            rows[first_idx],
            starts[first_idx],
            np.add.reduceat(sizes, first_idx),
            anchors[first_idx],
            occurrences,
        )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at each position by repeatedly combining hashes of shorter n-grams."""
    width = min(ngram_size, 8)
    hashes = _mix_hashes(
        to_uint64_words(data)[: len(data) - width + 1] >> np.uint64(64 - 8 * width)
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width += step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= _HASH_MULTIPLIER
    return mixed


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each window, comparing high bits only and taking the first on ties."""
    index_mask = np.uint64((1 << (STRIDE + window_size).bit_length()) - 1)
    packed_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        width += step
    return (packed_keys & index_mask).view(np.int64)
