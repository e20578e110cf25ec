"""Measure vocabulary divergence between sources of the same language.

Each source's smoothed term frequencies are stored as integer shares of a fixed scale, so results
are exact and reproducible. Sources are compared by the L1 distance between their shares, without
building dense vectors. Their sorted arrays of term IDs and counts are cogrouped, and a galloping
search finds the shared terms. Terms in only one source are accounted for using that source's count
histogram, and terms absent from both all contribute the same amount.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.llm.arrays import intersect_indices, owners, run_starts, stable_argsort
from shipmeter.llm.corpus import (
    Columns,
    as_columns,
    blocks,
    map_cogroups,
    map_partitions,
)
from shipmeter.llm.words import split_words
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.ranking import top_n_per_group
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint, shuffle_partitions

GROUP_KEYS = ["lang", "source"]

# A term is a sequence of ASCII letters and non-ASCII characters.
_TERM_BYTES = bytes(
    byte >= 128 or chr(byte) in string.ascii_letters for byte in range(256)
)

# Bytes of text a task counts per block, and partial counts it buffers before merging and flushing.
_TEXT_BLOCK_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 1_500_000

_PAIR_TOTALS = ("shared", "only_source", "only_other", "distance")
_PAIR_COLUMNS = {
    **dict.fromkeys((*GROUP_KEYS, "other"), "string"),
    **dict.fromkeys(("vocabulary", "absent_gap", *_PAIR_TOTALS), "long"),
}


@dataclass(frozen=True)
class ShareSmoothing:
    """Additive smoothing: 1 + floor(scale * (count + prior) / (tokens + prior * vocabulary))."""

    scale: int = 1_000_000_000
    prior: int = 5

    def of(self, count: int, num_tokens: int, vocab_size: int) -> int:
        """Return the smoothed share of a term occurring `count` times, or 0 if there are no terms."""
        total = num_tokens + self.prior * vocab_size
        return 1 + self.scale * (count + self.prior) // total if total else 0

    def column(self, count_col: str, tokens_col: str) -> Column:
        """Return the smoothed share as a Column. Uses decimals as the product can overflow a long."""
        scaled = (F.col(count_col) + self.prior).cast("decimal(19,0)") * self.scale
        return 1 + F.call_function(
            "div", scaled, F.col(tokens_col) + self.prior * F.col("vocabulary")
        )


@dataclass(frozen=True)
class TermCounts:
    """The result of `count_terms`.

    `groups` has one row per `lang` and `source`, with its `tokens` and the language's `lang_tokens`
    and `vocabulary`. `counts` has one row per group and term, with its `count` and `lang_count`.
    """

    groups: DataFrame
    counts: DataFrame


def count_terms(documents: DataFrame, min_documents: int = 30) -> TermCounts:
    """Count terms per source, keeping those in at least `min_documents` documents of the language.

    ASCII letters are lowercased. A null `text`, `lang` or `source` is treated as an empty string.
    Groups without terms are kept, and duplicate rows count as separate documents. Texts are never
    truncated, other columns are ignored, and empty input produces no groups.
    """
    normalized = documents.select(
        *(
            F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n)
            for n in (*GROUP_KEYS, "text")
        )
    )
    schema = "lang string, source string, term binary, count long, documents long"
    by_term = Window.partitionBy("lang", "term")
    # Counts are pre-aggregated per task, so even the most frequent term is not a hot key.
    counts = checkpoint(
        map_partitions(normalized, _count_partition, schema)
        .repartition("lang", "term")
        .groupBy(*GROUP_KEYS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("row_id", F.monotonically_increasing_id())
        .select(
            *GROUP_KEYS,
            F.col("term").cast("string").alias("term"),
            "count",
            F.sum("count").over(by_term).alias("lang_count"),
            F.sum("documents").over(by_term).alias("lang_documents"),
            F.min("row_id").over(by_term).alias("term_id"),
            (F.min("row_id").over(by_term) == F.col("row_id")).alias("is_first"),
        )
        .filter(F.col("lang_documents") >= min_documents)
        .drop("lang_documents")
    )
    by_lang = Window.partitionBy("lang")
    groups = (
        union_all(counts, normalized.select(*GROUP_KEYS, F.lit(0).alias("count")))
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("count").alias("tokens"), F.count_if("is_first").alias("first_seen"))
        .select(
            *GROUP_KEYS,
            "tokens",
            F.sum("tokens").over(by_lang).alias("lang_tokens"),
            F.sum("first_seen").over(by_lang).alias("vocabulary"),
        )
    )
    return TermCounts(checkpoint(groups), counts)


def find_overrepresented_terms(
    terms: TermCounts, limit: int = 50, smoothing: ShareSmoothing = ShareSmoothing()
) -> DataFrame:
    """Return each group's top `limit` terms by `excess` of group share over language-wide share.

    `rank` starts at 1. Ties are broken by term in UTF-8 byte order.
    """
    counts = lookup_join(terms.counts, terms.groups, GROUP_KEYS)
    excess = smoothing.column("count", "tokens") - smoothing.column(
        "lang_count", "lang_tokens"
    )
    overrepresented = counts.select(
        *GROUP_KEYS, "term", "count", excess.alias("excess")
    ).filter("excess > 0")
    return top_n_per_group(
        overrepresented, GROUP_KEYS, [F.desc("excess"), F.asc("term")], limit, "rank"
    )


def compute_source_distances(
    terms: TermCounts,
    smoothing: ShareSmoothing = ShareSmoothing(),
    block_terms: int = 32_768,
    band_size: int = 8,
) -> DataFrame:
    """Compute the L1 `distance` from each group to every `other` source in the same language.

    `rank` starts at 1 for the largest distance, with ties broken by name in UTF-8 byte order. The
    language's terms are also counted as `shared`, `only_source`, `only_other` and `absent`.

    Each unordered pair is compared once. The last two parameters only affect performance: the
    vocabulary is split into blocks of about `block_terms` terms, and all pairs between two bands of
    `band_size` sources share a task, so each array is shuffled once per band instead of per pair.
    """
    arrays = _build_sparse_arrays(terms, block_terms, band_size)
    replicated = arrays.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), "last_band"))
    )
    tile_cols = {
        "low": F.least("band", "partner"),
        "high": F.greatest("band", "partner"),
    }
    keys = ["lang", "block", *tile_cols]
    num_partitions = shuffle_partitions(arrays.sparkSession)
    lower, upper = (
        replicated.filter(condition)
        .withColumns(tile_cols)
        .repartition(num_partitions, *keys)
        for condition in ("band <= partner", "band > partner")
    )

    def compare_tile(left_table: pa.Table, right_table: pa.Table) -> Columns:
        # Row order is arbitrary. Sort so a pair has the same aggregation key in every block.
        left, right = (
            list(_iter_term_profiles(table.sort_by("source"), smoothing))
            for table in (left_table, right_table)
        )
        pairs = product(left, right) if right else combinations(left, 2)
        return as_columns(
            (profile.against(other) for profile, other in pairs), *_PAIR_COLUMNS
        )

    schema = ", ".join(map(" ".join, _PAIR_COLUMNS.items()))
    absent_count = (
        F.col("vocabulary")
        - F.col("shared")
        - F.col("only_source")
        - F.col("only_other")
    )
    pair_cols = "source", "other", "only_source", "only_other"
    swapped_cols = map(
        Column.alias,
        map(F.col, ("other", "source", "only_other", "only_source")),
        pair_cols,
    )
    rank_window = Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("distance"), "other")
    return (
        map_cogroups(lower, upper, keys, compare_tile, schema)
        .groupBy(*GROUP_KEYS, "other", "vocabulary", "absent_gap")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_TOTALS))
        .select(
            "lang",
            F.inline(F.array(F.struct(*pair_cols), F.struct(*swapped_cols))),
            "shared",
            absent_count.alias("absent"),
            (F.col("distance") + absent_count * F.col("absent_gap")).alias("distance"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
    )


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    partial_counts: list[pa.Table] = []
    for block in blocks(batches, _TEXT_BLOCK_BYTES):
        partial_counts.append(_count_block(block))
        if sum(map(len, partial_counts)) >= _MAX_BUFFERED_COUNTS:
            yield from _merge_partial_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_partial_counts(partial_counts)


def _merge_partial_counts(partial_counts: list[pa.Table]) -> Iterator[Columns]:
    grouped = pa.concat_tables(partial_counts).group_by(
        [*GROUP_KEYS, "term"], use_threads=False
    )
    for batch in grouped.aggregate(
        [("count", "sum"), ("documents", "sum")]
    ).to_batches():
        yield {name.removesuffix("_sum"): batch[name] for name in batch.schema.names}


def _count_block(block: pa.RecordBatch) -> pa.Table:
    """Compute term and document frequencies per group with one sort of packed (term, row) keys."""
    num_rows = block.num_rows
    lang_ids, source_ids = (
        block[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
    )
    group_ids = lang_ids.astype(np.int64) * num_rows + source_ids
    sort_order = stable_argsort(group_ids)
    block, group_ids = block.take(sort_order), group_ids[sort_order]

    words = split_words(block["text"], _TERM_BYTES, lower=True)
    encoded = words.to_arrow().dictionary_encode()
    packed_keys = encoded.indices.to_numpy().astype(np.int64) * num_rows + owners(
        words.counts
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    term_ids, rows = np.divmod(packed_keys, num_rows)
    starts = run_starts(
        term_ids * num_rows + np.searchsorted(group_ids, group_ids)[rows]
    )
    return pa.table(
        {
            **{name: block[name].take(rows[starts]) for name in GROUP_KEYS},
            "term": encoded.dictionary.cast(pa.binary()).take(term_ids[starts]),
            "count": np.add.reduceat(counts, starts),
            "documents": np.diff(starts, append=len(packed_keys)),
        }
    )


def _build_sparse_arrays(
    terms: TermCounts, block_terms: int, band_size: int
) -> DataFrame:
    """Build sorted term ID and count arrays per group and vocabulary `block`, even if empty."""
    by_lang = Window.partitionBy("lang")
    groups = terms.groups.select(
        *GROUP_KEYS,
        "tokens",
        "vocabulary",
        F.floor((F.row_number().over(by_lang.orderBy("source")) - 1) / band_size).alias(
            "band"
        ),
        F.floor((F.count("*").over(by_lang) - 1) / band_size).alias("last_band"),
        (F.floor(F.col("vocabulary") / block_terms) + 1).alias("blocks"),
    )
    entries = (
        lookup_join(terms.counts, groups.select(*GROUP_KEYS, "blocks"), GROUP_KEYS)
        .groupBy(*GROUP_KEYS, F.pmod(F.xxhash64("term_id"), "blocks").alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("entries")
        )
        .select(*GROUP_KEYS, "block", "entries.term_id", "entries.count")
    )
    group_blocks = groups.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return checkpoint(
        group_blocks.join(entries.hint("merge"), [*GROUP_KEYS, "block"], "left")
    )


@dataclass(frozen=True)
class _TermProfile:
    """A group's sparse term vector for one block. Term `i` has the share `levels[level_of[i]]`."""

    lang: str
    source: str
    vocabulary: int
    absent_share: int
    term_ids: np.ndarray
    levels: np.ndarray
    level_of: np.ndarray
    level_sizes: np.ndarray

    def against(self, other: _TermProfile) -> tuple:
        """Return the pair's `_PAIR_COLUMNS` row. The distance excludes terms absent from both."""
        indices, other_indices = intersect_indices(self.term_ids, other.term_ids)
        shares = self._shares(indices)
        other_shares = other._shares(other_indices)
        distance = (
            np.abs(shares - other_shares).sum()
            + self._one_sided(shares, other.absent_share)
            + other._one_sided(other_shares, self.absent_share)
        )
        absent_gap = abs(self.absent_share - other.absent_share)
        shared_count = len(indices)
        exclusive_counts = (
            len(self.term_ids) - shared_count,
            len(other.term_ids) - shared_count,
        )
        return (
            self.lang,
            self.source,
            other.source,
            self.vocabulary,
            absent_gap,
            shared_count,
            *exclusive_counts,
            distance,
        )

    def _shares(self, indices: np.ndarray) -> np.ndarray:
        return self.levels[self.level_of[indices]]

    def _one_sided(self, matched_shares: np.ndarray, absent_share: int) -> int:
        """Sum the distance of exclusive terms: treat all as unmatched, then subtract the matches."""
        total = np.abs(self.levels - absent_share) @ self.level_sizes
        return total - np.abs(matched_shares - absent_share).sum()


def _iter_term_profiles(
    arrays: pa.Table, smoothing: ShareSmoothing
) -> Iterator[_TermProfile]:
    for row_index, row in enumerate(
        arrays.select([*GROUP_KEYS, "tokens", "vocabulary"]).to_pylist()
    ):
        term_ids, counts = (
            arrays[name].slice(row_index, 1).combine_chunks().flatten().to_numpy()
            for name in ("term_id", "count")
        )
        distinct_counts, *histogram = np.unique(
            counts, return_inverse=True, return_counts=True
        )
        absent_share, *levels = (
            smoothing.of(count, row["tokens"], row["vocabulary"])
            for count in [0, *distinct_counts.tolist()]
        )
        metadata = row["lang"], row["source"], row["vocabulary"]
        yield _TermProfile(
            *metadata, absent_share, term_ids, np.array(levels, np.int64), *histogram
        )
