"""An FM-index over a sequence of integer symbols, with batched pattern search."""

from __future__ import annotations

import numpy as np

from shipmeter.llm.arrays import lengths_to_offsets, change_mask


class FMIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, plus a sampled suffix array.

    Every `sampling`-th text position is stored. Symbols must be positive; 0 is the end sentinel.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _suffix_array(text)
        self._size = len(text)
        self._transform = _WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sampling == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first suffix rank and occurrence count of each matching pattern.

        A negative symbol never matches.
        """
        active_rows = np.flatnonzero((patterns >= 0).all(axis=1))
        bounds = np.tile([[0], [self._size]], len(active_rows))
        for column in reversed(range(patterns.shape[1])):
            bounds = self._transform.sorted_rank(patterns[active_rows, column], bounds)
            has_match = bounds[0] < bounds[1]
            active_rows = active_rows[has_match]
            bounds = bounds[:, has_match]
        return active_rows, bounds[0], bounds[1] - bounds[0]

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix rank by LF-mapping back to a sampled position."""
        positions = np.empty(len(ranks), np.int64)
        pending = np.arange(len(ranks))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(ranks)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(ranks[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            ranks = self._transform.sorted_place(ranks[~is_sampled])
            steps += 1
        return positions


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def follow(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits through a stable partition of zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class _WaveletTree:
    """One bit vector per level, least significant bit first, so the leaves are in sorted order."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the symbols smaller than each given symbol, plus equal ones before its position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.follow(symbols >> level & 1, positions)
        return np.where(symbols >> len(self._levels), 0, positions)

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of each position's symbol after a stable sort (the LF mapping)."""
        for bit_vector in self._levels:
            positions = bit_vector.follow(bit_vector.get(positions), positions)
        return positions


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys = text.astype(np.int64) << 31 | np.roll(text, -1)
    prefix_length = 2
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_run_start = change_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = ranks[order[tied]] * size + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order
