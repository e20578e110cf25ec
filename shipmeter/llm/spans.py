"""Interval operations on half-open spans `(start, end)` within a text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def subtract_spans(spans: Sequence[Span], excluded: Sequence[Span]) -> list[Span]:
    """Subtract the disjoint `excluded` spans from the disjoint `spans`, which must contain them."""
    starts = sorted([*(start for start, _ in spans), *(end for _, end in excluded)])
    ends = sorted([*(end for _, end in spans), *(start for start, _ in excluded)])
    return [(start, end) for start, end in zip(starts, ends) if start < end]


def slice_outside_spans(sequence: Sequence, spans: Sequence[Span]) -> list[Sequence]:
    """Return the slices of `sequence` not covered by the disjoint `spans`."""
    return [
        sequence[start:end]
        for start, end in subtract_spans([(0, len(sequence))], spans)
    ]


def total_length(spans: Iterable[Span]) -> int:
    """Return the total length of disjoint spans."""
    return sum(end - start for start, end in spans)
