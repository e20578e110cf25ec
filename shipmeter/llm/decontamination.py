"""Detect benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark
phrases are located by backward search, and overlapping matches are merged into spans. Words are
dictionary-encoded rather than hashed, so matches are exact. The search does not shuffle documents.

A benchmark too large for a single broadcast is searched in parts. In that case the indexes are
built once, checkpointed to shared storage and reused for every part, and only the matches are kept.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    stable_argsort,
)
from shipmeter.llm.corpus import (
    Columns,
    Corpus,
    as_bytes,
    as_columns,
    as_tuples,
    map_blocks,
    map_partitions,
)
from shipmeter.llm.fm_index import FMIndex
from shipmeter.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    slice_outside_spans,
    total_length,
)
from shipmeter.llm.words import LETTER_RUNS, Words, split_words
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint

_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2

_FINDINGS = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, kept_text string"


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    max_benchmark_bytes: int = 4 << 20,
) -> DataFrame:
    """Find every occurrence of a `window`-word n-gram from a `benchmark` item (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items
    shorter than the window are matched in full, and items with no words are ignored. Adds
    `n_words`, `n_hit`, `hit_spans` (merged spans, as word offsets), `item_ids` (sorted distinct
    strings, with a null id as an empty string) and `kept_text` (the text with the spans removed).
    A null text has no words.

    The benchmark is broadcast in parts of about `max_benchmark_bytes`, based on its measured size.
    Each shard is indexed once, and the result does not depend on the number of parts.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), F.col("text").cast("string")
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("item_id", "text")))).first()[0] or 1
    )
    corpus = Corpus(documents)
    parts = math.ceil(benchmark_bytes / max_benchmark_bytes)
    if parts == 1:
        search = partial(_search_shard, _broadcast_phrases(items, window))
        return corpus.annotate(search, _FINDINGS, block_bytes=shard_bytes)

    rows = corpus.rows.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    indexes = map_blocks(
        rows.select("digest", "text"), _serialize_index, "shard binary", shard_bytes
    )
    hits = _search_indexes_by_digest(
        checkpoint(indexes), checkpoint(items), parts, window
    )
    return corpus.annotate(
        _apply_hits, _FINDINGS, lookup_join(rows, hits, ["digest"], "left")
    )


def _broadcast_phrases(items: DataFrame, window: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        _Phrases.of(items.toArrow(), window)
    )


def _search_indexes_by_digest(
    indexes: DataFrame, items: DataFrame, parts: int, window: int
) -> DataFrame:
    """Search the stored indexes for each part and aggregate `spans` and `items` by text digest."""
    part_hits = []
    schema = f"digest binary, spans {SPANS_TYPE}, items array<string>"
    for part in range(parts):
        is_in_part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part
        phrases = _broadcast_phrases(items.filter(is_in_part), window)
        part_hits.append(
            checkpoint(
                map_partitions(
                    indexes, partial(_search_stored_indexes, phrases), schema
                )
            )
        )
        phrases.unpersist()
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items")
    )
    return checkpoint(union_all(*part_hits).groupBy("digest").agg(*aggregations))


@dataclass(frozen=True)
class _SameLengthPhrases:
    """Distinct phrases of equal length. Phrase `i` occurs in `items[bounds[i]:bounds[i + 1]]`."""

    words: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _Phrases:
    """Phrases from benchmark items, with each word encoded as its index in `vocabulary`."""

    item_ids: list[str]
    vocabulary: pa.Array
    by_length: list[_SameLengthPhrases]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = split_words(items["text"], LETTER_RUNS, lower=True)
        encoded = words.to_arrow().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        by_length = []
        for length in np.unique(lengths[lengths > 0]):
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            positions = concat_ranges(words.bounds[:-1], counts)[:, None] + np.arange(
                length
            )
            unique_phrases, phrase_ids = np.unique(
                encoded.indices.to_numpy()[positions], axis=0, return_inverse=True
            )
            item_indices = owners(counts)[stable_argsort(phrase_ids)]
            by_length.append(
                _SameLengthPhrases(
                    unique_phrases,
                    item_indices,
                    lengths_to_offsets(np.bincount(phrase_ids)),
                )
            )
        return cls(items["item_id"].to_pylist(), encoded.dictionary, by_length)


class _ShardIndex:
    """A word-level FM-index over a shard of documents, with the vocabulary used to encode it."""

    def __init__(self, words: Words) -> None:
        encoded = words.to_arrow().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        self._index = FMIndex(np.insert(symbols, words.bounds[1:], _BETWEEN_DOCUMENTS))
        self._origins = lengths_to_offsets(words.counts + 1)
        self._vocabulary = encoded.dictionary

    def occurrences(self, phrases: _Phrases) -> tuple[dict[int, list], dict[int, set]]:
        """Return the matched spans and benchmark item ids, keyed by row index within the shard."""
        vocab_indices = pc.index_in(phrases.vocabulary, value_set=self._vocabulary)
        symbol_map = (
            pc.add(vocab_indices, _FIRST_WORD).fill_null(-1).to_numpy().astype(np.int32)
        )

        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for group in phrases.by_length:
            matched_phrases, ranks, counts = self._index.search(symbol_map[group.words])
            positions = self._index.locate(concat_ranges(ranks, counts))
            rows = np.searchsorted(self._origins, positions, "right") - 1
            for row, start in zip(
                rows.tolist(), (positions - self._origins[rows]).tolist()
            ):
                spans[row].append((start, start + group.words.shape[1]))
            for row, phrase_id in set(
                zip(rows.tolist(), np.repeat(matched_phrases, counts).tolist())
            ):
                item_indices = group.items[
                    group.bounds[phrase_id] : group.bounds[phrase_id + 1]
                ]
                item_ids[row].update(phrases.item_ids[i] for i in item_indices)
        return spans, item_ids


def _tokenize_shard(shard: pa.RecordBatch) -> Words:
    return split_words(shard["text"], LETTER_RUNS, lower=True)


def _search_shard(phrases: Broadcast, shard: pa.RecordBatch) -> Columns:
    words = _tokenize_shard(shard)
    return _build_match_columns(
        shard, words, *_ShardIndex(words).occurrences(phrases.value)
    )


def _serialize_index(shard: pa.RecordBatch) -> Columns:
    return {
        "shard": [
            pickle.dumps(
                (shard["digest"].to_pylist(), _ShardIndex(_tokenize_shard(shard)))
            )
        ]
    }


def _search_stored_indexes(
    phrases: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for serialized in (shard for batch in batches for shard in batch["shard"]):
        digests, index = pickle.loads(serialized.as_py())
        spans, item_ids = index.occurrences(phrases.value)
        hits = (
            (digests[row], merge_spans(spans[row]), sorted(item_ids[row]))
            for row in spans
        )
        yield as_columns(hits, "digest", "spans", "items")


def _apply_hits(block: pa.RecordBatch) -> Columns:
    spans = dict(enumerate(as_tuples(block["spans"])))
    item_ids = {
        row: set(ids or ()) for row, ids in enumerate(block["items"].to_pylist())
    }
    return _build_match_columns(block, _tokenize_shard(block), spans, item_ids)


def _build_match_columns(
    shard: pa.RecordBatch,
    words: Words,
    spans: Mapping[int, list],
    item_ids: Mapping[int, set],
) -> Columns:
    results = []
    for row, text in enumerate(as_bytes(shard["text"])):
        hits, word_offset, byte_offset = (
            merge_spans(spans[row]),
            words.bounds[row],
            words.text_bounds[row],
        )
        byte_spans = [
            (
                words.starts[word_offset + start] - byte_offset,
                words.ends[word_offset + end - 1] - byte_offset,
            )
            for start, end in hits
        ]
        results.append(
            (
                total_length(hits),
                hits,
                sorted(item_ids[row]),
                b"".join(slice_outside_spans(text, byte_spans)),
            )
        )
    columns = as_columns(results, "n_hit", "hit_spans", "item_ids", "kept_text")
    return {"n_words": words.counts, **columns}
