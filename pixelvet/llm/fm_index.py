"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard.

All methods are vectorized, so every benchmark n-gram is searched in a single batch.
"""

from __future__ import annotations

import numpy as np

from pixelvet.llm.batches import group_start_mask, sizes_to_offsets

# Suffix array sampling interval: only text positions that are multiples of this are stored.
SAMPLE_RATE = 16


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A symbol sequence that supports rank queries using one bit vector per tree level.

    Each level's nodes are stored contiguously, left children first, so no pointers are needed. The tree
    branches on the least significant bit first, so the leaves end up sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            left = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus equal symbols before each position.

        If ``symbols`` is omitted, the symbol at each position is used.
        """
        for level, (bits, left_size) in enumerate(self._levels):
            goes_right = (
                bits.get(positions) if symbols is None else symbols >> level & 1
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, left_size + ones, positions - ones)
        return positions


class FmIndex:
    """A full-text index over positive integer symbols. It stores neither the text nor the full suffix array."""

    def __init__(self, text: np.ndarray):
        terminated = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each pattern ``symbols[start:start + size]`` and return its first row and row count."""
        rows = np.tile([[0], [self._size]], len(starts))
        active, suffix_length = np.arange(len(starts)), 0
        while len(active):
            suffix_length += 1
            next_symbols = symbols[starts[active] + sizes[active] - suffix_length]
            rows[:, active] = self._transform.sorted_rank(rows[:, active], next_symbols)
            active = active[
                (rows[0, active] < rows[1, active]) & (sizes[active] > suffix_length)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique 0 sentinel."""
    size = len(text)
    suffix_array = np.arange(size)
    unresolved = np.arange(size)
    rank, prefix_length = text.astype(np.int64), 1
    while len(unresolved):
        tied = suffix_array[unresolved]
        keys = rank[tied] << 32 | rank[np.minimum(tied + prefix_length, size - 1)]
        order = np.argsort(keys)
        is_group_start = group_start_mask(keys[order])
        suffix_array[unresolved] = tied = tied[order]
        rank[tied] = np.maximum.accumulate(unresolved * is_group_start)
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffix_array
