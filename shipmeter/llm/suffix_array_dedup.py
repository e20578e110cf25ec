"""Remove all occurrences of long duplicate byte strings from a corpus, using suffix arrays.

Anchors (see `repeats`) route all occurrences of a string to the same shard. The shard's suffix
array is built by external induced sorting, and adjacent suffixes with a sufficiently long common
prefix are duplicates.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipmeter.llm import spill
from shipmeter.llm.corpus import Columns, Corpus, as_bytes, as_columns
from shipmeter.llm.induced_sort import sort_suffixes
from shipmeter.llm.repeats import (
    ByteWindows,
    Fragment,
    find_candidate_runs,
    removed_spans,
    with_duplicate_matches,
)
from shipmeter.llm.spans import SPANS_TYPE, Span, slice_outside_spans, total_length

# State of each shard offset: no full window fits in the fragment, or the window starting there
# occurs once, or more than once.
_NO_WINDOW, _ONCE, _AGAIN = 0, 1, 2

# Serialized fragment metadata: document key, first window, copy count, and span in the shard.
_ENTRY = struct.Struct("<qiiiqq")

# Fragments take several times their raw size as Python objects, so this many batches fill the
# memory budget.
_BATCHES_IN_MEMORY = 8


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 8 << 20,
    memory_bytes: int = 16 << 20,
    max_anchor_runs: int = 4096,
) -> DataFrame:
    """Remove every window of `min_bytes` consecutive bytes that occurs more than once.

    Text is encoded as UTF-8. All occurrences are removed, including the first. They may overlap or
    share a document, never cross document boundaries, and are matched against the original input.

    Adds `n_bytes`, `n_removed`, the maximal `removed_spans`, and `kept_bytes`, which is binary
    because a span may end inside a multi-byte character. Null text is treated as empty, and
    duplicate rows count as a single occurrence.

    A shard may be far larger than `memory_bytes`. Its text then spills to the task's local disk, as
    do the sort's arrays and queues, which take about ten times the shard size. `shard_bytes`,
    `memory_bytes` and `max_anchor_runs` affect performance only, never the result.
    """
    corpus = Corpus(documents)
    windows = ByteWindows(min_bytes, max(min_bytes // 5, 1))
    candidate_runs = find_candidate_runs(corpus, windows)
    index_shard = partial(unique_windows, min_bytes, memory_bytes)
    n_batches = math.ceil(_BATCHES_IN_MEMORY * shard_bytes / memory_bytes)
    matches = with_duplicate_matches(
        corpus,
        candidate_runs,
        windows,
        index_shard,
        shard_bytes,
        max_anchor_runs,
        portions=n_batches,
    )
    return corpus.annotate(
        partial(_rewrite, windows),
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
        matches,
    )


def unique_windows(
    min_bytes: int, memory_bytes: int, pieces: Iterable[Fragment]
) -> Iterator[tuple[Fragment, Span]]:
    """Yield the spans of windows that occur exactly once in a shard, each with its fragment.

    `pieces` is consumed in a single pass, and the fragment objects are not retained.
    """
    text_buffer = spill.SpillBuffer(memory_bytes)
    entry_buffer = spill.SpillBuffer(memory_bytes // _BATCHES_IN_MEMORY)
    for document, first_window, copies, content in pieces:
        entry_buffer.append(
            _ENTRY.pack(*document, first_window, copies, *text_buffer.append(content))
        )
    text = text_buffer.finish()
    entries = entry_buffer.finish()
    window_states = spill.zeros(len(text), np.uint8, memory_bytes)
    for *_, copies, start, end in _ENTRY.iter_unpack(entries):
        window_states[start : end - min_bytes + 1] = copies

    # Group suffixes that start with the same window. A group may continue into the next block.
    group_id, last_position, last_group_id = 0, 0, -1
    for positions, lcp in sort_suffixes(text, 256, min_bytes, memory_bytes):
        group_ids = group_id + np.cumsum(lcp < min_bytes)
        group_id = group_ids[-1]
        has_window = window_states[positions] != _NO_WINDOW
        positions = np.append(last_position, positions[has_window])
        group_ids = np.append(last_group_id, group_ids[has_window])
        pair_indices = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        window_states[positions[pair_indices]] = window_states[
            positions[pair_indices + 1]
        ] = _AGAIN
        last_position = positions[-1]
        last_group_id = group_ids[-1]

    for *document, first_window, copies, start, end in _ENTRY.iter_unpack(entries):
        if copies == _ONCE:
            fragment = Fragment(
                tuple(document), first_window, copies, text[start:end].tobytes()
            )
            is_unique = np.concatenate(
                [[False], window_states[start:end] == _ONCE, [False]]
            )
            boundaries = np.flatnonzero(is_unique[1:] != is_unique[:-1]).tolist()
            yield from (
                (fragment, span) for span in zip(boundaries[::2], boundaries[1::2])
            )


def _rewrite(windows: ByteWindows, block: pa.RecordBatch) -> Columns:
    results = (
        (
            len(text),
            total_length(spans),
            spans,
            b"".join(slice_outside_spans(text, spans)),
        )
        for text, spans in zip(as_bytes(block["text"]), removed_spans(block, windows))
    )
    return as_columns(results, "n_bytes", "n_removed", "removed_spans", "kept_bytes")
