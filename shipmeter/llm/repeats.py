"""Shard a corpus so that identical windows are co-located and each shard can be indexed alone.

A window is a fixed number of consecutive units (words or bytes). Its *anchor* is its minimizer:
the shorter n-gram within it that has the smallest hash. Identical windows have the same anchor,
and adjacent windows usually share one, so a text splits into a few *runs* of windows.

1. Shuffle only the anchors. A run whose anchor is unique in the corpus cannot contain a duplicate.
2. The remaining runs are *candidates*. Extract each as a *fragment* and send it to the shard of the
   passage where its anchor first occurs. There, deduplicate fragments and merge adjacent ones.
   Fragments of hot anchors are deduplicated up front, then re-anchored with longer n-grams while
   too many distinct ones share an anchor. A frequently repeated passage therefore does not skew
   any shard, and only the few windows at its boundaries are split off.
3. Index each shard to find the windows to *retain*, and remove all other candidates. This avoids
   sending a result back to every copy of a passage.

Hashes only determine partitioning. A collision adds a false candidate, which the index retains.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.llm.arrays import change_mask, ngram_hashes, mix64, concat_ranges
from shipmeter.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Columns,
    Corpus,
    as_bytes,
    as_columns,
    as_tuples,
    blocks,
    document_keys,
    map_blocks,
    map_partitions,
)
from shipmeter.llm.spans import Span, merge_spans, subtract_spans
from shipmeter.llm.words import concat_texts, sliding_uint64, split_words
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.sketches import KeyBloomFilter
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint

# Compute anchors in small blocks for CPU cache locality, and pre-aggregate them over large blocks.
_HASH_BLOCK_BYTES = 128 << 10
_AGGREGATION_BLOCK_BYTES = 8 << 20

# Anchors that first occur in the same passage (this many window lengths of one text) share a shard
# key. An anchor with more than _SHARED_SHARD_KEY_RUNS runs gets a dedicated shard key instead.
_WINDOWS_PER_SHARD_KEY = 8
_SHARED_SHARD_KEY_RUNS = 256

# Number of retained spans per batch returned to Spark.
_CLEARED_ROWS = 2048

# Each re-anchoring round divides the gap between window length and n-gram length by this factor.
_NARROWING_FACTOR = 4

_FRAGMENT_SCHEMA = f"anchor long, {KEY_SCHEMA}, first int, copies int, content binary"

DocumentKey = tuple[int, int]


@dataclass(frozen=True)
class Windows(ABC):
    """Sliding windows of `length` units, anchored by n-grams of `gram` units."""

    length: int
    gram: int
    separator: ClassVar[bytes]

    def __post_init__(self) -> None:
        if not 0 < self.gram <= self.length:
            raise ValueError("a gram must fit a window")

    def with_longer_grams(self) -> Windows:
        """Return a copy with the same window length and longer, more selective anchors."""
        return replace(
            self, gram=self.length - (self.length - self.gram) // _NARROWING_FACTOR
        )

    @abstractmethod
    def hash_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash at each unit of the concatenated texts, and the text boundaries."""

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def join(self, units: Sequence) -> bytes:
        """Join units into a text."""


class WordWindows(Windows):
    """Windows over words delimited by ASCII whitespace."""

    separator = b" "

    def hash_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return ngram_hashes(words.hashes(), self.gram), words.bounds

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, units: Sequence[bytes]) -> bytes:
        return self.separator.join(units)


class ByteWindows(Windows):
    """Windows over bytes. N-grams are hashed in 8-byte chunks, from both ends if bytes remain."""

    separator = b""

    def hash_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = concat_texts(texts)
        if self.gram < 8:
            return mix64(sliding_uint64(data) << 8 * (8 - self.gram)), bounds
        num_chunks, remainder = divmod(self.gram, 8)
        hashes = ngram_hashes(mix64(sliding_uint64(data)), num_chunks, 8)
        return ngram_hashes(hashes, 2, remainder) if remainder else hashes, bounds

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, units: bytes) -> bytes:
        return units


class AnchorRun(NamedTuple):
    """Consecutive windows of a document that share an anchor and start at units `[first, end)`."""

    first: int
    end: int
    anchor: int
    home: int
    crowded: bool


class Fragment(NamedTuple):
    """The content of consecutive windows, with its first occurrence and number of `copies`."""

    document: DocumentKey
    first: int
    copies: int
    content: bytes


# Distinct fragments keyed by (shard key, anchor, content).
_FragmentsByKey = dict[tuple[int, int, bytes], Fragment]

# Takes a shard's fragments and yields (fragment, span of window offsets) for the windows to retain.
ShardIndex = Callable[[Iterable[Fragment]], Iterable[tuple[Fragment, Span]]]

# Takes a document's units and runs, and filters out windows already known to be removed.
RunFilter = Callable[[DocumentKey, Sequence, list[AnchorRun]], Iterable[AnchorRun]]


def find_candidate_runs(corpus: Corpus, windows: Windows) -> DataFrame:
    """Return the `KEY`, `first`, `end` and `anchor` of every run whose anchor is not unique.

    Rows also have the anchor's shard key (`home`), count (`total`) and first-run flag (`is_origin`).
    """
    # Sort so that a retried task produces the same blocks.
    runs = map_blocks(
        corpus.keyed.select(*KEY, "text").sortWithinPartitions(*KEY),
        partial(_extract_anchor_occurrences, windows),
        f"{KEY_SCHEMA}, first int, end int, anchor long, sightings int",
        _AGGREGATION_BLOCK_BYTES,
    )
    # An anchor's first run in a block carries the block's count. Its repeats are always candidates,
    # so they are salted across partitions and get their anchor's stats from a skew-tolerant join.
    is_repeat = F.col("sightings") == 0
    salt = F.when(is_repeat, F.hash(*KEY, "first"))
    by_anchor = Window.partitionBy("anchor", "lane")
    position = F.struct(*KEY, "first")
    # Repartition explicitly, or the window's shuffle would carry `position` and its source columns.
    salted = runs.withColumn("lane", salt).repartition("anchor", "lane")
    counted = salted.select(
        *runs.columns,
        F.sum("sightings").over(by_anchor).alias("total"),
        F.max("sightings").over(by_anchor).alias("most"),
        F.min(position).over(by_anchor).alias("origin"),
    )
    passage_hash = _hash_origin_passage(windows)
    shard_key = F.when(F.col("total") > _SHARED_SHARD_KEY_RUNS, F.hash("anchor")).when(
        ~is_repeat, passage_hash
    )
    candidates = checkpoint(
        counted.filter(F.col("total") != 1)
        .withColumns(
            {"home": shard_key, "is_origin": ~is_repeat & (position == F.col("origin"))}
        )
        .drop("origin")
    )
    anchor_stats = candidates.filter("is_origin AND most > 1").select(
        "anchor", "home", "total"
    )
    repeats = lookup_join(
        candidates.filter(is_repeat).drop("home", "total"), anchor_stats, ["anchor"]
    )
    return candidates.filter(~is_repeat).unionByName(repeats).drop("sightings", "most")


def with_duplicate_matches(
    corpus: Corpus,
    candidates: DataFrame,
    windows: Windows,
    index: ShardIndex,
    shard_bytes: int,
    max_anchor_runs: int,
    screen: RunFilter | None = None,
    portions: int = 1,
) -> DataFrame:
    """Add the columns that `removed_spans` needs. Both uses of the texts share one shuffle.

    Each shard is streamed to the index in `portions` chunks, each in corpus order. Only texts
    containing a hot anchor (more than `max_anchor_runs` runs) are shuffled a second time.
    """
    flagged_runs = candidates.withColumn("crowded", F.col("total") > max_anchor_runs)
    documents = _join_candidate_runs(corpus.keyed, flagged_runs, "left")
    fragments = _extract_fragments(documents, windows, screen, crowded=False)
    unique_spans = []
    hot_runs = flagged_runs.filter("crowded")
    if not hot_runs.isEmpty():
        texts = KeyBloomFilter(hot_runs, KEY).screen(corpus.keyed.select(*KEY, "text"))
        hot_fragments = _extract_fragments(
            _join_candidate_runs(texts, hot_runs, "inner"),
            windows,
            screen,
            crowded=True,
        )
        reanchored = _split_hot_anchors(hot_fragments, windows, max_anchor_runs)
        fragments = fragments.unionByName(
            reanchored.filter("total > 1").select(*fragments.columns)
        )
        unique_spans.append(reanchored.filter("total = 1").select(*KEY, "first", "end"))
    indexed_spans = map_partitions(
        fragments.repartition("home").sortWithinPartitions("home", "anchor"),
        partial(judge_shards, windows, index, shard_bytes, portions),
        f"{KEY_SCHEMA}, first int, end int",
    )
    retained = union_all(indexed_spans, *unique_spans)
    spans = retained.groupBy(*KEY).agg(
        F.collect_list(F.struct("first", "end")).alias("cleared")
    )
    return documents.join(spans.hint("merge"), KEY, "left")


def judge_shards(
    windows: Windows,
    index: ShardIndex,
    shard_bytes: int,
    portions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the window spans that `index` retains. Input must be sorted by shard key and anchor."""
    chunks = map(
        partial(_merge_overlapping_fragments, windows),
        _batch_fragments(batches, shard_bytes // portions),
    )
    for first_chunk in chunks:
        shard = chain(first_chunk, chain.from_iterable(islice(chunks, portions - 1)))
        retained = (
            (*fragment.document, fragment.first + start, fragment.first + end)
            for fragment, (start, end) in index(shard)
        )
        while rows := list(islice(retained, _CLEARED_ROWS)):
            yield as_columns(rows, *KEY, "first", "end")


def removed_spans(block: pa.RecordBatch, windows: Windows) -> Iterator[list[Span]]:
    """For each `with_duplicate_matches` row, yield the merged spans of non-retained windows."""
    for runs, retained in zip(as_tuples(block["runs"]), as_tuples(block["cleared"])):
        duplicates = subtract_spans(
            merge_spans(run[:2] for run in runs), merge_spans(retained)
        )
        yield merge_spans(
            (start, end + windows.length - 1) for start, end in duplicates
        )


def _hash_origin_passage(windows: Windows) -> Column:
    passage_index = F.floor(
        F.col("origin.first") / (_WINDOWS_PER_SHARD_KEY * windows.length)
    )
    return F.hash(*(f"origin.{name}" for name in KEY), passage_index)


def _join_candidate_runs(
    texts: DataFrame, candidates: DataFrame, how: str
) -> DataFrame:
    runs = candidates.groupBy(*KEY).agg(
        F.collect_set(F.struct(*AnchorRun._fields)).alias("runs")
    )
    return texts.join(runs.hint("merge"), KEY, how)


def _extract_fragments(
    documents: DataFrame, windows: Windows, screen: RunFilter | None, crowded: bool
) -> DataFrame:
    """Extract fragments from hot-anchor runs if `crowded` is true, otherwise from the other runs."""
    slice_block = partial(_slice_fragments, windows, screen, crowded)
    return map_blocks(
        documents,
        slice_block,
        f"home int, {_FRAGMENT_SCHEMA}",
        _AGGREGATION_BLOCK_BYTES,
    )


def _split_hot_anchors(
    pieces: DataFrame, windows: Windows, max_fragments: int
) -> DataFrame:
    """Deduplicate and re-anchor fragments until at most `max_fragments` share an anchor.

    Adds each anchor's shard key (`home`) and count (`total`). A total of 1 means the windows up to
    `end` are unique. Identical windows share an anchor at any n-gram length, so stay co-located.
    """
    completed = []
    pieces = pieces.withColumns({"end": F.lit(None).cast("int"), "sightings": F.lit(2)})
    while True:
        pieces = checkpoint(_deduplicate_fragments(pieces))
        anchor_counts = pieces.groupBy("anchor").count()
        hot_anchors = checkpoint(
            anchor_counts.filter(F.col("count") > max_fragments).select("anchor")
        )
        if windows.gram == windows.length or hot_anchors.isEmpty():
            break
        flagged = lookup_join(
            pieces, hot_anchors.withColumn("crowded", F.lit(True)), ["anchor"], "left"
        )
        completed.append(flagged.filter("crowded IS NULL").drop("crowded"))
        windows = windows.with_longer_grams()
        pieces = map_blocks(
            flagged.filter("crowded").withColumnRenamed("content", "text"),
            partial(_reanchor_fragments, windows),
            f"{_FRAGMENT_SCHEMA}, end int, sightings int",
            _HASH_BLOCK_BYTES,
        )
    by_anchor = Window.partitionBy("anchor")
    dedicated_shard_key = F.when(
        F.col("total") > _SHARED_SHARD_KEY_RUNS, F.hash("anchor")
    )
    return (
        union_all(*completed, pieces)
        .withColumn(
            "total", F.sum(F.col("sightings") * F.col("copies")).over(by_anchor)
        )
        .withColumn("origin", F.min(F.struct(*KEY, "first")).over(by_anchor))
        .withColumn(
            "home", dedicated_shard_key.otherwise(_hash_origin_passage(windows))
        )
    )


def _deduplicate_fragments(pieces: DataFrame) -> DataFrame:
    """Deduplicate fragments across tasks, with the same merge rule as `_upsert_fragment`."""
    position = F.struct(*KEY, "first", "end")
    copies = F.when(F.min(position) == F.max(position), F.max("copies")).otherwise(2)
    merged = pieces.groupBy("anchor", "content", "sightings").agg(
        F.min(position).alias("place"), copies.alias("copies")
    )
    return merged.select("*", "place.*").drop("place")


def _extract_anchor_occurrences(windows: Windows, block: pa.RecordBatch) -> Columns:
    run_arrays, row_offset = [], 0
    for sub_block in blocks([block], _HASH_BLOCK_BYTES):
        rows, *rest = _find_anchor_runs(windows, sub_block["text"])
        run_arrays.append((rows + row_offset, *rest))
        row_offset += sub_block.num_rows
    rows, starts, ends, anchors, weights = map(np.concatenate, zip(*run_arrays))
    _, first_indices, inverse = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    occurrences = np.zeros(len(anchors), np.int32)
    occurrences[first_indices] = np.bincount(inverse, weights)
    return {
        **{name: block[name].take(rows) for name in KEY},
        "first": starts,
        "end": ends,
        "anchor": anchors.view(np.int64),
        "sightings": occurrences,
    }


def _find_anchor_runs(windows: Windows, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each run's row, start, end, anchor and weight (2 if it repeats its anchor, else 1)."""
    hashes, bounds = windows.hash_grams(texts)
    grams_per_window = windows.length - windows.gram + 1
    num_windows = max(bounds[-1] - windows.length + 1, 0)
    positions = _sliding_argmin(hashes, grams_per_window)[:num_windows]
    start_limits = np.maximum(bounds[1:] - windows.length + 1, bounds[:-1])
    is_run_start = np.append(change_mask(hashes[positions]), True)
    is_run_start[np.minimum(np.append(bounds, start_limits), num_windows)] = True

    # Split runs longer than `grams_per_window` to that length. They only occur in periodic text.
    run_bounds = np.flatnonzero(is_run_start)
    num_parts = -(-np.diff(run_bounds) // grams_per_window)
    starts = np.repeat(run_bounds[:-1], num_parts) + grams_per_window * concat_ranges(
        np.zeros_like(num_parts), num_parts
    )
    ends = np.append(starts, num_windows)[1:]
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    weights = 1 + (positions[starts] != positions[ends - 1])
    return (
        rows,
        starts - bounds[rows],
        ends - bounds[rows],
        hashes[positions[starts]],
        weights,
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum, comparing only the high 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.view(np.int64) & 0xFFFFFFFF


def _reanchor_fragments(windows: Windows, block: pa.RecordBatch) -> Columns:
    """Split each fragment into one fragment per anchor run, reading its content from `text`."""
    rows, starts, ends, anchors, occurrences = _find_anchor_runs(windows, block["text"])
    units = [windows.split(text) for text in as_bytes(block["text"])]
    spans = zip(rows.tolist(), starts.tolist(), (ends + windows.length - 1).tolist())
    offsets = block["first"].to_numpy()[rows]
    return {
        **{name: block[name].take(rows) for name in (*KEY, "copies")},
        "anchor": anchors.view(np.int64),
        "first": offsets + starts,
        "end": offsets + ends,
        "content": [windows.join(units[row][start:end]) for row, start, end in spans],
        "sightings": occurrences,
    }


def _slice_fragments(
    windows: Windows, screen: RunFilter | None, crowded: bool, block: pa.RecordBatch
) -> Columns:
    overlap = windows.length - 1
    fragments: _FragmentsByKey = {}
    rows = zip(document_keys(block), as_bytes(block["text"]), as_tuples(block["runs"]))
    for document, text, run_tuples in rows:
        if not (
            runs := [
                run
                for run in map(AnchorRun._make, sorted(run_tuples))
                if run.crowded == crowded
            ]
        ):
            continue
        units = windows.split(text)
        for run in screen(document, units, runs) if screen else runs:
            fragment = Fragment(
                document,
                run.first,
                1,
                windows.join(units[run.first : run.end + overlap]),
            )
            _upsert_fragment(fragments, run.home, run.anchor, fragment)
    output_rows = (
        (*key[:2], *fragment.document, *fragment[1:])
        for key, fragment in fragments.items()
    )
    return as_columns(output_rows, "home", "anchor", *KEY, *Fragment._fields[1:])


def _upsert_fragment(
    pieces: _FragmentsByKey, shard_key: int, anchor: int, fragment: Fragment
) -> None:
    """Insert a fragment, or merge it with an existing duplicate. `copies` is capped at 2."""
    existing = pieces.setdefault((shard_key, anchor, fragment.content), fragment)
    if existing != fragment:
        pieces[shard_key, anchor, fragment.content] = Fragment(
            *min(existing[:2], fragment[:2]), 2, fragment.content
        )


def _batch_fragments(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[list[Fragment]]:
    """Yield chunks of distinct fragments from sorted rows, never splitting an anchor across chunks."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_numpy().tolist() for name in ("home", "anchor")),
            document_keys(batch),
            *(batch[name].to_numpy().tolist() for name in ("first", "copies")),
            batch["content"].to_pylist(),
        )
    )
    chunk, size = [], 0
    for (shard_key, anchor), group in groupby(rows, itemgetter(0, 1)):
        fragments: _FragmentsByKey = {}
        for row in group:
            _upsert_fragment(fragments, shard_key, anchor, Fragment(*row[2:]))
        chunk += fragments.values()
        size += sum(len(content) for _, _, content in fragments)
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _merge_overlapping_fragments(
    windows: Windows, pieces: list[Fragment]
) -> list[Fragment]:
    """Sort fragments in corpus order and merge adjacent ones without repeating overlapping units."""
    overlap = windows.length - 1
    merged = []
    expected = None
    for fragment in sorted(pieces):
        units = windows.split(fragment.content)
        if fragment[:3] == expected:
            merged[-1][1].append(windows.join(units[overlap:]))
        else:
            merged.append((fragment, [fragment.content]))
        expected = (
            fragment.document,
            fragment.first + len(units) - overlap,
            fragment.copies,
        )
    return [
        fragment._replace(content=windows.separator.join(parts))
        for fragment, parts in merged
    ]
