"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets within a single task.

Multikey quicksort orders suffixes by their first ``SHALLOW_DEPTH`` bytes. Groups that remain tied have
long common prefixes, which make quicksort slow, so they are sorted with blind tries instead. Each NumPy
step is vectorized over all active groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixelvet.llm.batches import group_start_mask, concat_ranges, sizes_to_offsets

SHALLOW_DEPTH = 16
# Quicksort compares this many bytes as one symbol.
_WORD_SIZE_BYTES = 8
_COMPARE_BATCH_SIZE = 1 << 12


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` of ``data`` by the first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the concatenated per-bucket suffix arrays
    and a mask of the entries that share their first ``depth`` bytes with the previous entry in their bucket.
    """
    order = suffixes.copy()
    is_tied = np.zeros(len(suffixes), bool)
    shallow_depth = min(
        SHALLOW_DEPTH, (depth - 1) // _WORD_SIZE_BYTES * _WORD_SIZE_BYTES
    )
    starts, sizes = _multikey_quicksort(
        data, order, sizes_to_offsets(bucket_sizes)[:-1], bucket_sizes, shallow_depth
    )
    if len(starts):
        _blind_trie_sort(
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
            order,
            is_tied,
            starts,
            sizes,
        )
    return order, is_tied


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset into a uint64 that preserves lexicographic order, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(_WORD_SIZE_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _multikey_quicksort(
    data: np.ndarray,
    order: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort groups of ``order`` in place by their first ``max_depth`` bytes, and return the groups still tied.

    Each group is partitioned into suffixes whose symbol is less than, equal to or greater than the pivot.
    Only the equal partition advances to the next symbol.
    """
    words = to_uint64_words(data)
    rng = np.random.default_rng(0)
    depths = np.zeros(len(starts), np.int64)
    tied_starts, tied_sizes = [], []
    while True:
        needs_deep_sort = (sizes > 1) & (depths >= max_depth)
        is_active = (sizes > 1) & (depths < max_depth)
        tied_starts.append(starts[needs_deep_sort])
        tied_sizes.append(sizes[needs_deep_sort])
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(starts):
            return np.concatenate(tied_starts), np.concatenate(tied_sizes)

        offsets = sizes_to_offsets(sizes)
        suffixes = order[concat_ranges(starts, sizes)]
        symbols = words[suffixes + np.repeat(depths, sizes)]
        pivots = np.repeat(symbols[offsets[:-1] + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_increment in (
            (symbols < pivots, 0),
            (symbols == pivots, _WORD_SIZE_BYTES),
            (symbols > pivots, 0),
        ):
            indices = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(indices, offsets))
            order[concat_ranges(starts, counts)] = suffixes[indices]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))


def _blind_trie_sort(
    tails: np.ndarray,
    order: np.ndarray,
    is_tied: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Sort groups of ``order`` in place by blind trie leaf order, marking suffixes that share a leaf as tied.

    A blind trie stores no text: each branch is identified by its node depth and one byte. Each iteration
    adds a full path to every trie. One suffix per group is chosen as a leaf, and a single comparison with
    it determines where each other suffix branches off that leaf's path. Suffixes on the same branch form
    a subtrie, which becomes a group in the next iteration. An in-order traversal visits branches with a
    lower byte while descending to the leaf, and those with a higher byte while ascending.
    """
    length = tails.shape[1]
    rng = np.random.default_rng(0)
    while len(starts):
        positions = concat_ranges(starts, sizes)
        suffixes = order[positions]
        leaves = np.repeat(order[starts + rng.integers(sizes)], sizes)
        node_depth = _common_prefix_lengths(tails, suffixes, leaves)
        matches_leaf = node_depth == length
        branch_offset = np.minimum(node_depth, length - 1)
        branch_byte = tails[suffixes, branch_offset]
        traversal_rank = np.where(
            branch_byte > tails[leaves, branch_offset],
            2 * length - node_depth,
            node_depth,
        )
        branch_key = (
            np.repeat(np.arange(len(starts)), sizes) * (2 * length + 1) + traversal_rank
        ) << 8 | branch_byte

        sort_indices = np.argsort(branch_key, kind="stable")
        is_group_start = group_start_mask(branch_key[sort_indices])
        matches_leaf = matches_leaf[sort_indices]
        order[positions] = suffixes[sort_indices]
        is_tied[positions] = matches_leaf & ~is_group_start
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(positions))
        is_subtrie = (sizes > 1) & ~matches_leaf[group_starts]
        starts = positions[group_starts[is_subtrie]]
        sizes = sizes[is_subtrie]


def _common_prefix_lengths(
    tails: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.full(len(left), tails.shape[1])
    distinct_pairs = np.flatnonzero(left != right)
    for start in range(0, len(distinct_pairs), _COMPARE_BATCH_SIZE):
        pairs = distinct_pairs[start : start + _COMPARE_BATCH_SIZE]
        mismatches = tails[left[pairs]] != tails[right[pairs]]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pairs] = np.where(
            mismatches[np.arange(len(pairs)), first_mismatch],
            first_mismatch,
            tails.shape[1],
        )
    return lengths
