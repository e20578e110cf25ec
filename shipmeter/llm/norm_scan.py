"""Exact top-k inner product search within one shard of integer vectors, with upper-bound pruning.

Vectors are scanned in descending norm order. By Cauchy-Schwarz, a query can stop early once its
norm times the next vector's norm is below its k-th best score. Until then, both sides are rotated
onto the shard's singular vectors, which preserves inner products and concentrates them in the
leading dimensions. The partial inner product over those dimensions, plus the product of the
residual norms, is an upper bound on the score. Only pairs whose bound reaches the threshold are
scored, using integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shipmeter.llm.arrays import run_starts

# Tolerance added to every bound, relative to the product of two norms. Well above rounding error.
BOUND_TOLERANCE = 1e-10

# Bounds are checked after these fractions of the dimensions, until at most one pair in
# `_FEW_CANDIDATES_THRESHOLD` remains.
_PRUNING_STAGES = (0.25, 0.5, 0.75, 0.875, 1)
_FEW_CANDIDATES_THRESHOLD = 128

# Tiles fit in a core's cache. The first tiles are narrow, to establish a useful k-th score early.
_QUERIES_PER_TILE = 256
_FIRST_TILE, _WIDEST_TILE = 16, 512
_SCORING_BATCH_VALUES = 1 << 20


class TopKResults:
    """Running top-k `scores` and `ids` per query. Slots not yet `found` hold the initial cutoff."""

    def __init__(self, to_beat: np.ndarray, id_to_beat: np.ndarray, k: int) -> None:
        self.scores = np.repeat(to_beat[:, None], k, axis=1)
        self.ids = np.repeat(id_to_beat[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored pairs into the top k, ranking by descending score and then ascending id."""
        k = self.ids.shape[1]
        affected = np.unique(query_idx)
        found = np.append(self.found[affected], np.ones(len(ids), bool))
        scores = np.append(self.scores[affected], scores)
        ids = np.append(self.ids[affected], ids)
        query_idx = np.append(np.repeat(affected, k), query_idx)
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]
        self.found[affected] = found[top_k]


class _RotatedVectors:
    """Vectors rotated onto a basis and split into `parts`, with residual norms in `rests`."""

    def __init__(self, vectors: np.ndarray, basis: np.ndarray) -> None:
        rotated = vectors @ basis.T
        splits = sorted(
            {int(np.ceil(fraction * len(basis))) for fraction in _PRUNING_STAGES}
        )
        self.exact = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.parts = [
            rotated[:, start:end].copy() for start, end in pairwise([0, *splits])
        ]
        self.rests = [np.linalg.norm(rotated[:, split:], axis=1) for split in splits]


class NormSortedShard:
    """Search index over a non-empty shard. `scored` counts the pairs that were not pruned."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floats = vectors.astype(np.float64)
        order = np.lexsort((ids, -np.linalg.norm(floats, axis=1)))
        # The Gram matrix has the same right singular vectors, and is usually far smaller.
        svd_input = floats.T @ floats if floats.shape[0] > floats.shape[1] else floats
        self._basis = np.linalg.svd(svd_input, full_matrices=False).Vh
        self._ids = ids[order]
        self._vectors = _RotatedVectors(vectors[order], self._basis)
        self.scored = 0

    def search(
        self, queries: np.ndarray, top_k: TopKResults, query_ids: np.ndarray | None
    ) -> None:
        """Update `top_k` with this shard's vectors, excluding self-matches given `query_ids`."""
        rotated = _RotatedVectors(queries, self._basis)
        tolerance = BOUND_TOLERANCE * rotated.lengths * self._vectors.lengths[0]
        for start in range(0, len(queries), _QUERIES_PER_TILE):
            active = np.arange(start, min(start + _QUERIES_PER_TILE, len(queries)))
            for tile in self._tiles():
                cutoff = top_k.scores[active, -1] - tolerance[active]
                can_improve = (
                    rotated.lengths[active] * self._vectors.lengths[tile.start]
                    >= cutoff
                )
                active = active[can_improve]
                cutoff = cutoff[can_improve]
                if not len(active):
                    break
                # A vector that would lose the tie-break must score 1 more, which prunes duplicates.
                required = cutoff[:, None] + (self._ids[tile] >= top_k.ids[active, -1:])
                rows, columns = self._survivors(rotated, active, tile, required)
                if query_ids is not None:
                    not_self = query_ids[rows] != self._ids[columns]
                    rows, columns = rows[not_self], columns[not_self]
                if len(rows):
                    top_k.offer(
                        rows, self._scores(rotated, rows, columns), self._ids[columns]
                    )

    def _tiles(self) -> Iterator[slice]:
        start = 0
        while start < len(self._ids):
            end = start + min(max(start, _FIRST_TILE), _WIDEST_TILE)
            yield slice(start, end)
            start = end

    def _survivors(
        self,
        queries: _RotatedVectors,
        rows: np.ndarray,
        tile: slice,
        required: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs in a tile whose upper bound reaches the `required` score."""
        for stage, (part, residual) in enumerate(
            zip(self._vectors.parts, self._vectors.rests)
        ):
            required -= queries.parts[stage][rows] @ part[tile].T
            candidates = required <= np.outer(
                queries.rests[stage][rows], residual[tile]
            )
            row_mask = candidates.any(axis=1)
            if not row_mask.all():
                rows = rows[row_mask]
                required = required[row_mask]
                candidates = candidates[row_mask]
            if (
                np.count_nonzero(candidates) * _FEW_CANDIDATES_THRESHOLD
                <= candidates.size
            ):
                break
        row_idx, columns = np.nonzero(candidates)
        return rows[row_idx], tile.start + columns

    def _scores(
        self, queries: _RotatedVectors, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products. Intermediate overflow is harmless if the final sum fits."""
        self.scored += len(rows)
        scores = []
        batch_size = 1 + _SCORING_BATCH_VALUES // queries.exact.shape[1]
        may_overflow = queries.lengths[rows].max() * self._vectors.lengths[0] >= 2.0**62
        for start in range(0, len(rows), batch_size):
            left = queries.exact[rows[start : start + batch_size]]
            right = self._vectors.exact[columns[start : start + batch_size]]
            scores.append(np.vecdot(left, right))
            if (
                may_overflow
                and (np.vecdot(left.astype(object), right) != scores[-1]).any()
            ):
                raise OverflowError(
                    "an inner product exceeds 64 bits; quantise more coarsely"
                )
        return np.concatenate(scores)
