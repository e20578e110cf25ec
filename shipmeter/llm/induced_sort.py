"""External-memory suffix and LCP array construction, based on Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise. An
*LMS* (leftmost S-type) suffix directly follows an L-type one. The sorted LMS suffixes seed the
induced sort: an ascending pass orders the L-type suffixes, and a descending pass the S-type ones.
LMS suffixes are sorted by naming the LMS substrings and recursively sorting the reduced string.

Each pass drains a disk-backed priority queue of `(priority, position, LCP)` tuples, where LCP is
the longest common prefix length. Each popped suffix pushes its predecessor in the text, with an LCP
derived from the suffixes popped in between. Tuples are processed in vectorized blocks, and large
per-position arrays are memory-mapped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain, starmap

import numpy as np

from shipmeter.llm import spill
from shipmeter.llm.arrays import change_mask, stable_argsort

# Suffix positions in sorted order, and the LCP of each with the previous suffix in that order.
Block = tuple[np.ndarray, np.ndarray]

_UNKNOWN = -1

# Memory per tuple used by the intermediate arrays of one block.
_BYTES_PER_TUPLE = 256


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, memory_bytes: int
) -> Iterator[Block]:
    """Yield all suffixes of `symbols` in descending order, as blocks of positions and LCPs.

    Symbols must be less than `alphabet_size`. LCPs are capped at `max_lcp`.
    """
    if len(symbols):
        yield from _RecursionLevel(symbols, alphabet_size, max_lcp, memory_bytes).sort()


class _RecursionLevel:
    """One level of the recursion. A suffix's key is twice its first symbol, plus 1 if S-type."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, max_lcp: int, memory_bytes: int
    ) -> None:
        self._symbols = symbols
        self._size = len(symbols)
        self._max_prefix = max_lcp
        self._memory_bytes = memory_bytes
        self._block = max(memory_bytes // _BYTES_PER_TUPLE, 16)
        self._top_key = 2 * alphabet_size - 1
        self._integer = np.int32 if max(self._size, self._top_key) < 2**31 else np.int64
        self._keys = self._classify()
        self._edges = self._band_edges()

    def sort(self) -> Iterator[Block]:
        lms = self._find_seeds()
        return self._induce(
            (), self._sorted_seeds(lms) if len(lms) else (), measured=True
        )

    def _zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        return spill.zeros(length, dtype, self._memory_bytes // 8)

    def _slices(self, length: int) -> list[slice]:
        return [
            slice(i, min(i + self._block, length))
            for i in range(0, length, self._block)
        ]

    def _classify(self) -> np.ndarray:
        keys = self._zeros(self._size, np.min_scalar_type(self._top_key))
        next_symbol, next_is_s_type = -1, False
        for chunk in reversed(self._slices(self._size)):
            symbols = self._symbols[chunk].astype(np.int64)
            diffs = np.append(
                np.diff(symbols, append=next_symbol), 1 if next_is_s_type else -1
            )
            nonzero = np.flatnonzero(diffs)
            is_s_type = np.repeat(diffs[nonzero] > 0, np.diff(nonzero, prepend=-1))[:-1]
            keys[chunk] = 2 * symbols + is_s_type
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
        return keys

    def _band_edges(self) -> np.ndarray:
        """Range-partition the keys into bands with a single key or under one block of suffixes."""
        counts = self._zeros(self._top_key + 1, np.int64)
        for chunk in self._slices(self._size):
            np.add.at(counts, self._keys[chunk].astype(np.int64), 1)
        edges, offset = [[self._top_key + 1]], 0
        for chunk in self._slices(len(counts)):
            totals = offset + np.cumsum(counts[chunk])
            is_frequent = counts[chunk] >= self._block // 8
            is_band_start = (
                change_mask((totals - counts[chunk]) // (self._block // 2))
                | is_frequent
            )
            is_band_start[1:] |= is_frequent[:-1]
            edges.append(chunk.start + np.flatnonzero(is_band_start))
            offset = totals[-1]
        return np.sort(np.concatenate(edges))

    def _seeds_among(self, positions: np.ndarray) -> np.ndarray:
        after_l_type = positions.compress(
            (self._keys.take(positions - 1) & 1 == 0) & (positions > 0)
        )
        return after_l_type.compress(self._keys.take(after_l_type) & 1)

    def _find_seeds(self) -> np.ndarray:
        lms = self._zeros(self._size // 2, self._integer)
        count = 0
        for chunk in self._slices(self._size - 1):
            is_s_type = self._keys[chunk.start : chunk.stop + 1] & 1
            positions = chunk.start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])
            lms[count : count + len(positions)] = positions
            count += len(positions)
        return lms[:count]

    def _sorted_seeds(self, lms: np.ndarray) -> Iterator[Block]:
        """Yield LMS suffixes in ascending order, extending the LCPs of the reduced string."""
        names, n_distinct = self._name_stretches(lms)
        if n_distinct < len(lms):
            # Each name covers at least two symbols, so the LCP cap can be halved.
            reduced_suffixes = sort_suffixes(
                names, n_distinct, -(-self._max_prefix // 2), self._memory_bytes
            )
            sorted_blocks = self._reversed(reduced_suffixes, len(lms))
        else:
            order = self._zeros(len(lms), self._integer)
            for chunk in self._slices(len(lms)):
                order[names[chunk]] = np.arange(chunk.start, chunk.stop)
            sorted_blocks = (
                (order[chunk], np.zeros_like(order[chunk]))
                for chunk in self._slices(n_distinct)
            )

        del names
        last_position = self._size
        for indices, reduced_lcps in sorted_blocks:
            positions = lms[indices].astype(np.int64)
            base_lcps = np.minimum(
                lms[indices + reduced_lcps] - positions, self._max_prefix
            )
            previous = np.append(last_position, positions[:-1])
            last_position = positions[-1]
            extensions = self._compare(
                self._symbols,
                previous + base_lcps,
                positions + base_lcps,
                self._max_prefix - base_lcps,
            )
            yield positions, base_lcps + extensions

    def _name_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names."""
        names = self._zeros(len(lms), self._integer)
        n_distinct = 0
        last_position = self._size
        chunks = self._slices(len(lms))
        unsorted = (lms[chunk] for chunk in chunks)
        for positions, _ in self._induce(unsorted, (), measured=False):
            positions = self._seeds_among(positions)
            if len(positions):
                indices = np.empty(len(positions), np.int64)
                text_order = stable_argsort(positions)
                indices[text_order] = np.searchsorted(lms, positions[text_order])
                ends = np.where(
                    indices + 1 < len(lms),
                    lms.take(indices + 1, mode="clip"),
                    self._size,
                )
                lengths = ends - positions + 1
                previous = np.append(last_position, positions[:-1])
                is_new = (
                    self._compare(self._keys, previous, positions, lengths) < lengths
                )
                names[indices] = n_distinct + np.cumsum(is_new)
                n_distinct = n_distinct + int(is_new.sum())
                last_position = positions[-1]
        for chunk in chunks:
            names[chunk] = n_distinct - names[chunk]
        return names, n_distinct

    def _induce(
        self,
        unsorted_lms: Iterable[np.ndarray],
        sorted_lms: Iterable[Block],
        measured: bool,
    ) -> Iterator[Block]:
        """Yield all suffixes in descending order, as far as the given LMS order determines it."""
        last_suffix = np.array([self._size - 1])
        ascending = self._sweep(
            chain([last_suffix], unsorted_lms), sorted_lms, False, measured
        )
        l_type = (
            tuples[1:].compress(tuples[0] & 1 == 0, axis=1) for tuples in ascending
        )
        for tuples in self._sweep(
            (), self._reversed(l_type, self._size), True, measured
        ):
            yield tuples[1], tuples[2]

    def _reversed(self, blocks: Iterable[Block], capacity: int) -> Iterator[Block]:
        positions = self._zeros(capacity, self._integer)
        lcps = self._zeros(capacity + 1, np.min_scalar_type(self._max_prefix))
        count = 0
        for block_positions, block_lcps in blocks:
            positions[count : count + len(block_positions)] = block_positions
            lcps[count : count + len(block_positions)] = block_lcps
            count += len(block_positions)
        for chunk in self._slices(count):
            yield positions[:count][::-1][chunk], lcps[: count + 1][::-1][chunk]

    def _sweep(
        self,
        unsorted: Iterable[np.ndarray],
        presorted: Iterable[Block],
        descending: bool,
        measured: bool,
    ) -> Iterator[np.ndarray]:
        """Yield the input suffixes and those they induce, in order, as blocks of tuples.

        `presorted` suffixes are enqueued lazily, when the pass reaches them. A descending pass
        inverts the keys, so the suffixes to induce have even priorities in both directions.
        LCPs are computed only if `measured` is true.
        """
        edges = self._top_key + 1 - self._edges[::-1] if descending else self._edges
        queue = spill.SpillQueue(
            edges, self._integer, self._memory_bytes // 2, self._block
        )

        def enqueue(positions: np.ndarray, lcps: np.ndarray | int = _UNKNOWN) -> int:
            tuples = self._tuples(
                self._priorities(positions, descending), positions, lcps
            )
            queue.push(tuples)
            return tuples[0, -1]

        with closing(queue):
            for positions in unsorted:
                enqueue(
                    positions[stable_argsort(self._priorities(positions, descending))]
                )
            loader, loaded_priority, last_position = (
                starmap(enqueue, presorted),
                0,
                self._size,
            )
            while True:
                while loaded_priority < queue.next_limit():
                    loaded_priority = next(loader, math.inf)
                if not queue:
                    return
                band, tuples = queue.pop()
                min_priority = edges[band]
                if edges[band + 1] - min_priority > 1:
                    min_priority = edges[band + 1]
                    tuples = self._complete_band(tuples, min_priority, descending)
                priorities, positions, lcps = tuples
                if measured:
                    unknown = np.flatnonzero(
                        (lcps == _UNKNOWN) | change_mask(priorities)
                    )
                    previous = np.where(unknown, positions[unknown - 1], last_position)
                    lcps[unknown] = self._compare(
                        self._symbols, previous, positions[unknown], self._max_prefix
                    )
                    last_position = positions[-1]
                queue.push(
                    self._predecessors(tuples, min_priority, descending, measured)
                )
                yield tuples

    def _tuples(
        self,
        priorities: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray | int = _UNKNOWN,
    ) -> np.ndarray:
        tuples = np.empty((3, len(positions)), self._integer)
        tuples[0], tuples[1], tuples[2] = priorities, positions, lcps
        return tuples

    def _priorities(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        keys = self._keys.take(positions).astype(self._integer)
        return self._top_key - keys if descending else keys

    def _predecessors(
        self, tuples: np.ndarray, min_priority: int, descending: bool, measured: bool
    ) -> np.ndarray:
        """Return the tuples induced by a block that have a priority of at least `min_priority`.

        The LCP of two adjacent induced suffixes is 1 plus the minimum LCP between their sources.
        It is left unknown for the first suffix of each priority, whose neighbour is in another block.
        """
        _, positions, lcps = tuples
        priorities = self._priorities(positions - 1, descending)
        sources = np.flatnonzero(
            (priorities & 1 == 0) & (priorities >= min_priority) & (positions > 0)
        )
        sources = sources[stable_argsort(priorities[sources])]
        induced = self._tuples(priorities.take(sources), positions.take(sources) - 1)
        if measured:
            non_first = np.flatnonzero(~change_mask(induced[0]))
            downcast_lcps = lcps.astype(np.min_scalar_type(self._max_prefix))
            min_lcps = _range_minima(
                downcast_lcps, sources[non_first - 1] + 1, sources[non_first] + 1
            )
            induced[2, non_first] = np.minimum(min_lcps, self._max_prefix - 1) + 1
        return induced

    def _complete_band(
        self, tuples: np.ndarray, limit: int, descending: bool
    ) -> np.ndarray:
        """Extend a multi-priority band with the suffixes induced within it, then sort it."""
        layers, parents, count = [], [], tuples.shape[1]
        positions, offset = tuples[1], 0
        while len(positions):
            priorities = self._priorities(positions - 1, descending)
            in_band = np.flatnonzero(
                (priorities & 1 == 0) & (priorities < limit) & (positions > 0)
            )
            positions = positions[in_band] - 1
            layers.append(self._tuples(priorities[in_band], positions))
            parents.append(offset + in_band)
            offset, count = count, count + len(in_band)

        induced = np.concatenate(layers, axis=1)
        if induced.size:
            induced = induced.take(
                _argsort_chains(tuples[0], induced[0], np.concatenate(parents)), axis=1
            )
            tuples = np.concatenate([tuples, induced], axis=1)
        return tuples.take(stable_argsort(tuples[0]), axis=1)

    def _compare(
        self,
        values: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray | int,
    ) -> np.ndarray:
        """Return the LCP of `values` at each pair of positions, capped at `limits`."""
        limits = np.minimum(limits, self._size - np.maximum(left, right))
        lengths, pending = np.zeros(len(left), np.int64), np.flatnonzero(limits > 0)
        offset = 0
        while len(pending):
            # Compare one value at a time while many pairs remain, and wider windows as they finish.
            steps = np.arange(offset, offset + max(min(2048 // len(pending), 256), 1))[
                :, None
            ]
            left_values, right_values = (
                values.take(side[pending] + steps, mode="clip")
                for side in (left, right)
            )
            equal = left_values == right_values
            n_matched = (
                np.logical_and.accumulate(equal).sum(axis=0)
                if len(steps) > 1
                else equal[0]
            )
            lengths[pending] += n_matched
            offset += len(steps)
            pending = pending[(n_matched == len(steps)) & (limits[pending] > offset)]
        return np.minimum(lengths, np.maximum(limits, 0))


def _argsort_chains(
    roots: np.ndarray, induced: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Argsort the `induced` priorities, breaking ties by their ancestors using pointer doubling.

    `parents` indexes into `roots` followed by `induced`. On ties, roots sort first, in input order.
    """
    is_root = parents < len(roots)
    used_roots = parents[is_root]
    pointers = np.where(
        is_root, np.cumsum(is_root) - 1, parents - len(roots) + len(used_roots)
    )
    pointers = np.append(np.arange(len(used_roots)), pointers)
    tiebreakers = np.append(used_roots, np.full(len(induced), len(roots)))
    keys = (
        np.append(roots[used_roots], induced).astype(np.int64) * (len(roots) + 1)
        + tiebreakers
    )
    while True:
        distinct, ranks = np.unique(keys, return_inverse=True)
        if len(distinct) == len(keys):
            return stable_argsort(ranks[len(used_roots) :])
        keys = ranks * len(keys) + ranks[pointers]
        pointers = pointers[pointers]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:end]` range, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )
