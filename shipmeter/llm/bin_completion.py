"""Bin packing by bin completion (Korf, 2002 and 2003), starting from best fit decreasing.

The search fills one bin at a time, always the one containing the largest remaining item. It
branches on the undominated completions of that bin, and prunes a branch once its accumulated waste
rules out improving on the best known packing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, accounting for unfillable space beside large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carryover += small_sizes.pop()
        waste += max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack `sizes`, each from 1 to `capacity`, into the fewest bins found within `max_steps`.

    Every item is always packed. The result is optimal if the search ends before the step limit.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    while len(best) > min_bins:
        search = _SearchState(sizes, capacity, max_steps)
        improved = search.within((len(best) - 1) * capacity - sum(sizes))
        if improved is None:
            break
        best, max_steps = improved, search.steps_left
    return best


class _SearchState:
    """Search state that tracks unpacked items as counts per size and a bitset of available sizes."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.steps_left = max_steps
        self._capacity = capacity
        self._counts = Counter(sizes)
        self._present = sum(1 << size for size in self._counts)

    def within(self, allowed_waste: int) -> list[Bin] | None:
        """Search depth first for a packing with at most `allowed_waste` unused capacity."""
        bins: list[Bin] = []
        stack = [(self._completions(allowed_waste), allowed_waste)]
        while stack and self.steps_left > 0:
            completions, waste_budget = stack[-1]
            del bins[len(stack) - 1 :]
            completed_bin = next(completions, None)
            if completed_bin is None:
                stack.pop()
                continue
            bins.append(completed_bin)
            if not self._present:
                return bins
            waste_budget -= self._capacity - sum(completed_bin)
            stack.append((self._completions(waste_budget), waste_budget))
        return None

    def _completions(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, in progressively wider waste ranges.

        A bin's items remain marked as packed until the generator is resumed.
        """
        largest = self._largest(self._capacity)
        free_space = self._capacity - largest
        self._take(largest)
        min_waste = 0
        waste_limit = min(allowed_waste, free_space)
        while min_waste <= waste_limit:
            max_waste = min(min_waste + min_waste // 2, waste_limit)
            for subset in self._subsets(free_space - min_waste, max_waste - min_waste):
                if not self._dominated(subset, free_space - sum(subset)):
                    yield [largest, *subset]
            min_waste = max_waste + 1
        self._put_back(largest)

    def _subsets(self, target: int, slack: int) -> Iterator[list[int]]:
        """Yield each item multiset with a sum from `target - slack` to `target`, large items first."""
        subset: list[int] = []
        limit = target
        if target <= slack:
            yield subset
        while self.steps_left > 0:
            size = self._next_size(min(limit, target), target, slack)
            if size:
                self.steps_left -= 1
                self._take(size)
                subset.append(size)
                target, limit = target - size, size
                if target <= slack:
                    yield subset
            elif subset:
                size = subset.pop()
                self._put_back(size)
                target, limit = target + size, size - 1
            else:
                return

    def _next_size(self, limit: int, target: int, slack: int) -> int:
        """Return the largest size up to `limit` that could reach `target` with smaller items, or 0."""
        size = self._largest(limit)
        if not size or size >= target - slack:
            return size
        smallest = (self._present & -self._present).bit_length() - 1
        size = self._largest(min(size, target - smallest))
        return size if size * (target // smallest) >= target - slack else 0

    def _dominated(self, subset: list[int], waste: int) -> bool:
        """Return whether an unpacked item can be added, or replace items of no greater total size.

        Such a swap never worsens the packing. Swapping two equal items is a no-op and is excluded.
        """
        single_sizes = multi_sums = 0
        for size in subset:
            multi_sums |= (single_sizes | multi_sums) << size
            single_sizes |= 1 << size
        larger_sizes = (1 | single_sizes | multi_sums) << 1
        span = 1
        while span < waste:
            step = min(span, waste - span)
            larger_sizes = larger_sizes | larger_sizes << step
            span = span + step
        return bool(
            self._present & (multi_sums | larger_sizes if waste else multi_sums)
        )

    def _largest(self, limit: int) -> int:
        """Return the largest remaining size that is at most `limit`, or 0 if there is none."""
        return (self._present & ((2 << limit) - 1) | 1).bit_length() - 1

    def _take(self, size: int) -> None:
        self._counts[size] -= 1
        if not self._counts[size]:
            self._present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self._counts[size] += 1
        self._present |= 1 << size
