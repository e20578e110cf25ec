"""NumPy helpers shared by the operators."""

from __future__ import annotations

import numpy as np

# Number of consecutive values that share one galloping search cursor.
_LANE = 8


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor; the first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(change_mask(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of small non-negative integers using the much faster plain sort."""
    index_bits = len(keys).bit_length()
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash every complete n-gram of `width` input hashes spaced `stride` apart."""
    count = max(len(hashes) - (width - 1) * stride, 0)
    combined = hashes[:count].copy()
    for offset in range(stride, width * stride, stride):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + count]
    return mix64(combined)


def ngram_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment index of each n-gram of `width` elements within one segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), owners(counts)


def intersect_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in two strictly increasing integer arrays.

    Each value of the shorter array is located in the longer one by galloping search from the
    previous value's position. To vectorize this, the shorter array is split into lanes that advance
    in lockstep.
    """
    if len(left) > len(right):
        return intersect_indices(right, left)[::-1]
    padded = np.append(right, np.iinfo(np.int64).max)
    indices = np.empty(len(left), np.int64)
    indices[::_LANE] = np.searchsorted(right, left[::_LANE])
    for offset in range(1, min(_LANE, len(left))):
        targets = left[offset::_LANE]
        indices[offset::_LANE] = _galloping_search(
            padded, targets, indices[offset - 1 :: _LANE][: len(targets)]
        )
    matches = np.flatnonzero((padded[indices] == left) & (indices < len(right)))
    return matches, indices[matches]


def _galloping_search(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Find each target's lower bound from its start index, by exponential then binary search."""
    low, high, step = starts.copy(), starts.copy(), 1
    pending = np.flatnonzero(values[high] < targets)
    while len(pending):
        low[pending] = high[pending] + 1
        high[pending] = np.minimum(high[pending] + step, len(values) - 1)
        pending = pending[values[high[pending]] < targets[pending]]
        step = 2 * step
    pending = np.flatnonzero(low < high)
    while len(pending):
        mid = (low[pending] + high[pending]) >> 1
        is_below = values[mid] < targets[pending]
        low[pending[is_below]], high[pending[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        pending = pending[low[pending] < high[pending]]
    return low
