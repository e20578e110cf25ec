"""Deduplicate lines shared by many documents, such as menus, signatures and licences.

Most lines are unique, and two Bloom filters prune them early. The hash space is partitioned into
slices, and a task streams each slice's hashes through a *seen* filter (`once`). Hashes already
present go into a *duplicate* filter (`twice`), which is the task's only output. Lines that match it
are shuffled in full and counted exactly, so false positives affect run time but not correctness. A
third filter, on the ids of affected documents, lets the other documents skip the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.arrays import mix64, run_starts
from shipmeter.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Columns,
    Corpus,
    as_bytes,
    as_columns,
    map_blocks,
    map_partitions,
)
from shipmeter.llm.grouping import with_group_aggregates
from shipmeter.operators.joins import salted_join
from shipmeter.operators.sketches import KeyBloomFilter
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint, shuffle_partitions

# Few lines repeat, so the duplicate filter needs fewer bits per corpus line.
_SEEN_BITS_PER_LINE = 16
_DUPLICATE_BITS_PER_LINE = 2
_BITS_PER_HASH = 5
_LINES_PER_SLICE = 1 << 24

# Large blocks reduce the shuffle, because each line hash is emitted at most twice per block.
_BLOCK_BYTES = 8 << 20

# (number of slices, 64-bit words per slice)
FilterShape = tuple[int, int]


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop each line that occurs in at least `min_documents` documents from all but one of them.

    Lines are split on `\\n` and compared by a normalized key: ASCII whitespace is trimmed and A-Z
    is lowercased. Lines with keys shorter than `min_chars` code points are never dropped. The
    document with the smallest (`keep="first"`) or largest (`keep="last"`) id keeps all its copies.

    Adds `kept_text`, `n_lines` and `dropped_lines` (zero-based line numbers). A null or empty text
    counts as one empty line, and duplicate rows count as one document. The duplicate filter uses
    two bits per line. It is broadcast if it fits in `max_filter_bytes` and joined otherwise, with
    the same result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    retained_key = {"first": F.min, "last": F.max}[keep](F.struct(*KEY)).alias("keeper")
    corpus = Corpus(documents)
    candidates = _find_duplicate_candidates(
        corpus.keyed.select(*KEY, "text"), min_chars, max_filter_bytes
    )
    duplicates = with_group_aggregates(
        checkpoint(candidates.distinct()),
        "line",
        retained_key,
        F.count("*").alias("documents"),
        having=F.col("documents") >= min_documents,
    )
    lines_to_drop = checkpoint(
        duplicates.filter(F.struct(*KEY) != F.col("keeper"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("numbers"))).alias("numbers"))
    )
    id_filter = KeyBloomFilter(lines_to_drop, ["_id"])
    matched_docs = id_filter.screen(corpus.keyed).join(
        lines_to_drop.hint("merge"), KEY, "left"
    )
    return corpus.annotate(
        _drop_lines,
        "kept_text string, n_lines long, dropped_lines array<int>",
        union_all(matched_docs, id_filter.rejects(corpus.keyed)),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with one row of `words` per slice. Each hash sets bits in one word."""

    words: np.ndarray

    @classmethod
    def empty(cls, width: int) -> BloomFilter:
        """Create an empty single-slice filter."""
        return cls(np.zeros((1, width), np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.words, *_get_bit_positions(hashes, self.words.shape))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        indices, masks = _get_bit_positions(hashes, self.words.shape)
        return self.words[indices] & masks == masks


def _get_bit_positions(
    hashes: np.ndarray, shape: FilterShape
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the `(slice, word)` index and the bitmask of each hash."""
    mixed_hashes = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (mixed_hashes >> 6 * bit & 63)
    return (_get_slice_index(hashes, shape[0]), hashes % shape[1]), masks


def _get_slice_index(hashes: np.ndarray, slices: int) -> np.ndarray:
    return (hashes >> 32) * slices >> 32


def _find_duplicate_candidates(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return each document's line keys that match the duplicate filter, with their line numbers."""
    shape, slices = _build_duplicate_filter(texts.select("text"), min_chars)
    if 8 * math.prod(shape) <= max_filter_bytes:
        words = np.zeros(shape, np.int64)
        slice_table = slices.toArrow()
        for slice_id, slice_words in zip(
            slice_table["slice"].to_pylist(), slice_table["words"]
        ):
            words[slice_id] = slice_words.values
        twice = texts.sparkSession.sparkContext.broadcast(
            BloomFilter(words.view(np.uint64))
        )
    else:
        words = slices.select("slice", F.posexplode("words").alias("word", "bits"))
        probes = map_blocks(
            texts,
            partial(_build_filter_probes, min_chars, shape),
            f"{KEY_SCHEMA}, hash long, slice int, word int, mask long",
        )
        hits = salted_join(
            checkpoint(probes), words.filter("bits != 0"), ["slice", "word"]
        )
        candidate_hashes = F.collect_set("hash").alias("suspected")
        texts = texts.join(
            hits.filter("bits & mask = mask").groupBy(*KEY).agg(candidate_hashes), KEY
        )
        twice = None
    schema = f"{KEY_SCHEMA}, line binary, numbers array<int>"
    return map_blocks(
        texts, partial(_extract_candidate_lines, min_chars, twice), schema
    )


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int
) -> tuple[FilterShape, DataFrame]:
    """Return the shape and slices of a Bloom filter of the lines found in two or more rows."""
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    n_lines = texts.agg(F.sum(n_newlines + 1)).first()[0] or 1
    slices = max(
        shuffle_partitions(texts.sparkSession), math.ceil(n_lines / _LINES_PER_SLICE)
    )
    once_width = math.ceil(n_lines * _SEEN_BITS_PER_LINE / 64 / slices)
    twice_width = math.ceil(n_lines * _DUPLICATE_BITS_PER_LINE / 64 / slices)

    hashes = map_blocks(
        texts,
        partial(_group_hashes_by_slice, min_chars, slices),
        "slice int, hashes array<long>",
        _BLOCK_BYTES,
    )
    return (slices, twice_width), map_partitions(
        hashes.repartition(slices, "slice"),
        partial(_build_filter_slices, once_width, twice_width),
        "slice int, words array<long>",
    )


def _extract_line_keys(
    block: pa.RecordBatch, min_chars: int
) -> tuple[list[tuple], np.ndarray]:
    """Return each row's distinct line keys as `(row, key, line numbers)`, and the key hashes.

    Keys shorter than `min_chars` are skipped.
    """
    entries = []
    for row, text in enumerate(as_bytes(block["text"])):
        line_numbers_by_key: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_numbers_by_key.setdefault(key, []).append(line_number)
        entries.extend((row, *item) for item in line_numbers_by_key.items())
    return entries, np.array(
        [xxhash.xxh3_64_intdigest(key) for _, key, _ in entries], np.uint64
    )


def _group_hashes_by_slice(
    min_chars: int, slices: int, block: pa.RecordBatch
) -> Columns:
    distinct, counts = np.unique(
        _extract_line_keys(block, min_chars)[1], return_counts=True
    )
    hashes = np.repeat(distinct, np.minimum(counts, 2))
    slice_ids = _get_slice_index(hashes, slices)
    offsets = run_starts(slice_ids)
    hash_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(hashes)), hashes.view(np.int64)
    )
    return {"slice": slice_ids[offsets], "hashes": hash_lists}


def _build_filter_slices(
    once_width: int, twice_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filters: dict[int, tuple[BloomFilter, BloomFilter]] = {}
    for batch in batches:
        slice_ids = batch["slice"].to_numpy()
        for slice_id in np.unique(slice_ids).tolist():
            if slice_id not in filters:
                filters[slice_id] = BloomFilter.empty(once_width), BloomFilter.empty(
                    twice_width
                )
            once, twice = filters[slice_id]
            slice_hashes = (
                batch["hashes"].filter(slice_ids == slice_id).flatten().to_numpy()
            )
            hashes, counts = np.unique(slice_hashes.view(np.uint64), return_counts=True)
            twice.add(hashes[(counts > 1) | once.may_hold(hashes)])
            once.add(hashes)
    for slice_id, (_, twice) in filters.items():
        yield {"slice": [slice_id], "words": [twice.words[0].view(np.int64)]}


def _build_filter_probes(
    min_chars: int, shape: FilterShape, block: pa.RecordBatch
) -> Columns:
    entries, hashes = _extract_line_keys(block, min_chars)
    (slice_ids, word_indices), masks = _get_bit_positions(hashes, shape)
    rows = np.array([row for row, _, _ in entries], np.int64)
    return {
        **{name: block[name].take(rows) for name in KEY},
        "hash": hashes.view(np.int64),
        "slice": slice_ids,
        "word": word_indices,
        "mask": masks.view(np.int64),
    }


def _extract_candidate_lines(
    min_chars: int, twice: Broadcast | None, block: pa.RecordBatch
) -> Columns:
    entries, hashes = _extract_line_keys(block, min_chars)
    if twice:
        is_candidate = twice.value.may_hold(hashes)
    else:
        is_candidate = np.isin(hashes.view(np.int64), block["suspected"].flatten())
    candidates = (entries[index] for index in np.flatnonzero(is_candidate))
    columns = as_columns(candidates, "row", "line", "numbers")
    rows = np.array(columns["row"], np.int64)
    return {**columns, **{name: block[name].take(rows) for name in KEY}}


def _drop_lines(block: pa.RecordBatch) -> Columns:
    results = []
    for text, line_numbers in zip(
        as_bytes(block["text"]), block["numbers"].to_pylist()
    ):
        lines, dropped = text.split(b"\n"), set(line_numbers or ())
        kept_text = b"\n".join(line for i, line in enumerate(lines) if i not in dropped)
        results.append((kept_text, len(lines), line_numbers or []))
    return as_columns(results, "kept_text", "n_lines", "dropped_lines")
