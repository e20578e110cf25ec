"""Word shingling, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shipmeter.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    ngram_hashes,
    mix64,
    owners,
    concat_ranges,
    stable_argsort,
)
from shipmeter.llm.words import split_words

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class LSHBanding:
    """A `bands` x `rows` MinHash signature layout. Texts that match on any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_permutations: int
    ) -> LSHBanding:
        """Return the most selective banding that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_permutations, 0, -1):
            for bands in range(1, max_permutations // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_permutations} permutations cannot reach a recall of {recall}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity matches on at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the band hashes, with one row per text and one column per band."""
        n_permutations = self.bands * self.rows
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        offsets = lengths_to_offsets(counts)[:-1]
        permuted = np.empty_like(values)
        minhashes = np.empty((n_permutations, len(counts)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minhashes[i] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), offsets
            )
        band_hashes = mix64(np.arange(self.bands, dtype=np.uint64))[:, None]
        for row in minhashes.reshape(self.rows, self.bands, -1):
            band_hashes = mix64(band_hashes ^ row)
        return band_hashes.T


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, including duplicates, and the count for each text.

    A text with fewer than `width` words, including an empty one, produces a single shingle.
    """
    words = split_words(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, 1)
    return ngram_hashes(padded, width)[concat_ranges(offsets[:-1], counts)], counts


def deduplicate_shingles(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `(shingle, text index)` pairs as two arrays, sorted by shingle."""
    order = stable_argsort(np.unique(shingles, return_inverse=True)[1])
    shingles = shingles[order]
    text_ids = owners(counts)[order]
    is_first = change_mask(shingles) | change_mask(text_ids)
    return shingles[is_first], text_ids[is_first]


def jaccard_matrix(
    shingles: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarity of the `left` and `right` texts' shingle sets."""
    shingles, text_ids = deduplicate_shingles(shingles, counts)
    shingle_ids = np.cumsum(change_mask(shingles))
    set_sizes = np.bincount(text_ids, minlength=len(counts))

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(change_mask(shingle_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]
    intersection = np.zeros((len(left), len(right)))
    splits = np.flatnonzero(change_mask(columns // _SHINGLES_PER_PRODUCT))[1:]
    for rows, cols in zip(
        np.split(text_ids, splits), np.split(columns % _SHINGLES_PER_PRODUCT, splits)
    ):
        incidence = np.zeros((len(counts), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)
