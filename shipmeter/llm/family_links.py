"""Exact near-duplicate link counts within families, computed from each member's diff to the core.

The intersection of two members is the core minus the shingles missing from either, and their union
is the core plus the extra shingles of both. Each shingle that is missing from both, or extra in
both, adds one to the intersection size and subtracts one from the union size. The diffs are
therefore enough to compute the Jaccard similarity of the full sets.

1. Tight members are all linked to each other, so they are counted without being compared.
2. An extra shingle unique to one member only affects its set size. Dropping these leaves a diff
   *pattern*, and members with the same pattern are compared once. Pages that fill a template with
   unique values produce few patterns, regardless of the number of pages.
3. Patterns are much smaller than texts, so many more fit in a tile. Each cell of loose patterns is
   compared with every cell in its family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    stable_argsort,
)
from shipmeter.llm.corpus import KEY, KEY_SCHEMA, Columns, map_groups
from shipmeter.llm.grouping import with_group_aggregates
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint

# A pattern takes one slot plus one per this many marks, bounding a cell's patterns and shingles.
_MARKS_PER_PLACE = 32

# Batch size, in slots, for comparing one cell of a tile against the other.
_PLACES_PER_STEP = 128

# Shingles in over 1/N of the patterns are matched by matrix product, the rest by inverted index.
_COMMON_ONE_IN = 32


def link_families(members: DataFrame, threshold: float, cell_size: int) -> DataFrame:
    """Return partial link counts within each family as rows of key, `n_near` and `root`.

    `members` is the checkpointed output of `find_families`, with `n_copies` added. Summing a key's
    `n_near` gives the row count of the other texts linked to it, and its roots span its cluster.
    """
    member_patterns = checkpoint(_with_diff_patterns(members))
    representative = F.min(
        F.struct(*member_patterns.drop("pattern", "n_copies").columns)
    ).alias("first")
    patterns = member_patterns.groupBy("pattern").agg(
        representative, F.sum("n_copies").alias("n_rows")
    )
    tile_links = checkpoint(
        map_groups(
            _replicate_to_tiles(
                checkpoint(patterns.select("pattern", "n_rows", "first.*")), cell_size
            ),
            ["family", "low", "high"],
            partial(_compare_tile, threshold),
            f"pattern binary, {KEY_SCHEMA}, n_near long, inward boolean, root struct<{KEY_SCHEMA}>",
        )
    )
    pattern_links = tile_links.groupBy("pattern", F.struct(*KEY).alias("root")).agg(
        F.sum("n_near").alias("n_near"), F.bool_or("inward").alias("inward")
    )
    n_other_rows = F.col("n_near") - F.when(
        F.col("inward"), F.col("n_copies")
    ).otherwise(0)
    member_links = lookup_join(
        member_patterns[[*KEY, "n_copies", "pattern"]],
        checkpoint(pattern_links),
        ["pattern"],
    )
    return checkpoint(
        union_all(
            _link_tight_members(members),
            member_links.select(*KEY, n_other_rows.alias("n_near"), "root"),
            tile_links.select(*KEY, F.lit(0).alias("n_near"), "root"),
        )
    )


def _link_tight_members(members: DataFrame) -> DataFrame:
    tight_members = with_group_aggregates(
        members.filter("tight").select(*KEY, "n_copies", "family"),
        "family",
        F.sum("n_copies").alias("n_rows"),
        F.min(F.struct(*KEY)).alias("root"),
    )
    return tight_members.select(
        *KEY, (F.col("n_rows") - F.col("n_copies")).alias("n_near"), "root"
    )


def _with_diff_patterns(members: DataFrame) -> DataFrame:
    """Add `marks`, the diff shingles that other members may share, and their `pattern` hash."""
    extras = members.select(*KEY, F.explode("extra").alias("shingle"))
    doc_freq = F.count("*").alias("holders")
    repeated_extras = with_group_aggregates(
        extras, "shingle", doc_freq, having=F.col("holders") > 1
    )
    shared_by_member = repeated_extras.groupBy(*KEY).agg(
        F.sort_array(F.collect_list("shingle")).alias("shared")
    )
    diffs = members.join(shared_by_member.hint("merge"), KEY, "left").select(
        *KEY,
        "n_copies",
        "family",
        "core_size",
        "tight",
        F.size("missing").alias("n_missing"),
        F.size("extra").alias("n_extra"),
        F.concat("missing", F.coalesce("shared", F.array())).alias("marks"),
    )
    pattern_json = F.to_json(F.struct("family", "n_missing", "n_extra", "marks"))
    return diffs.withColumn("pattern", F.unhex(F.sha2(pattern_json, 256)))


def _replicate_to_tiles(patterns: DataFrame, cell_size: int) -> DataFrame:
    """Replicate each pattern to every tile of its `cell`, numbering a family's loose cells first."""
    is_tight, slots = F.col("tight"), F.col("places")
    with_cell_counts = with_group_aggregates(
        patterns.withColumn("places", F.floor(F.size("marks") / _MARKS_PER_PLACE) + 1),
        "family",
        *(
            F.ceil(F.sum(F.when(condition, slots).otherwise(0)) / cell_size).alias(name)
            for name, condition in {"n_loose": ~is_tight, "n_tight": is_tight}.items()
        ),
    )
    n_loose = F.col("n_loose")
    n_tight = F.col("n_tight")
    pattern_hash = F.xxhash64("pattern")
    cell = F.when(is_tight, n_loose + F.pmod(pattern_hash, n_tight)).otherwise(
        F.pmod(pattern_hash, n_loose)
    )
    target_cells = F.sequence(
        F.lit(0), F.when(is_tight, n_loose).otherwise(n_loose + n_tight) - 1
    )
    replicated = with_cell_counts.filter(n_loose > 0).select(
        "*", cell.alias("cell"), F.explode(target_cells).alias("to")
    )
    tile_columns = {"low": F.least("cell", "to"), "high": F.greatest("cell", "to")}
    return replicated.withColumns(tile_columns).drop(
        "to", "tight", "n_loose", "n_tight"
    )


def _compare_tile(threshold: float, tile: pa.Table) -> Columns:
    """Return each linked pattern with its linked row count, including its own rows if `inward`."""
    tile = tile.sort_by([(name, "ascending") for name in KEY]).combine_chunks()
    cells, row_counts, slots, n_missing, n_extra = (
        tile[name].to_numpy()
        for name in ("cell", "n_rows", "places", "n_missing", "n_extra")
    )
    low, high, core_size = (
        tile[name][0].as_py() for name in ("low", "high", "core_size")
    )
    left = np.flatnonzero(cells == low)
    right = np.flatnonzero(cells == high)
    batches = np.split(left, run_starts(np.cumsum(slots[left]) // _PLACES_PER_STEP)[1:])

    n_near = np.zeros_like(row_counts)
    is_self_linked = np.zeros(len(row_counts), bool)
    roots = np.arange(len(row_counts))
    for batch, n_shared in zip(
        batches, overlaps(tile["marks"].chunk(0), batches, right)
    ):
        intersection = core_size - n_missing[batch, None] - n_missing[right] + n_shared
        is_linked = (
            intersection
            / (core_size + n_extra[batch, None] + n_extra[right] - n_shared)
            >= threshold
        )
        left_idx, right_idx = (
            side[idx] for side, idx in zip((batch, right), np.nonzero(is_linked))
        )
        np.add.at(n_near, left_idx, row_counts[right_idx])
        if low != high:
            np.add.at(n_near, right_idx, row_counts[left_idx])
        is_self_linked[left_idx[left_idx == right_idx]] = True
        _union_pairs(roots, left_idx, right_idx)

    linked_idx = np.flatnonzero(n_near)
    return {
        **{name: tile[name].take(linked_idx) for name in ("pattern", *KEY)},
        "n_near": n_near[linked_idx],
        "inward": is_self_linked[linked_idx],
        "root": tile.select(KEY).to_struct_array().take(roots[linked_idx]),
    }


def overlaps(
    sets: pa.ListArray, steps: list[np.ndarray], right_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """For each batch in `steps`, yield its sets' intersection sizes with those at `right_rows`."""
    sizes = sets.value_lengths().to_numpy()
    distinct, value_ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    offsets = lengths_to_offsets(sizes)

    def get_entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return owners(sizes[rows]), value_ids[concat_ranges(offsets[rows], sizes[rows])]

    def encode_common_values(rows: np.ndarray) -> np.ndarray:
        row, value = get_entries(rows)
        indicators = np.zeros((len(rows), is_common.sum()), np.float32)
        indicators[row[is_common[value]], columns[value[is_common[value]]]] = 1
        return indicators

    postings, right_values = get_entries(right_rows)
    counts = np.bincount(right_values, minlength=len(distinct))
    is_common = counts * _COMMON_ONE_IN > len(right_rows)
    columns = np.cumsum(is_common) - 1
    rare_counts = np.where(is_common, 0, counts)
    postings = postings[stable_argsort(right_values)]
    posting_offsets = lengths_to_offsets(counts)
    right_matrix = encode_common_values(right_rows).T
    for batch in steps:
        n_shared = (encode_common_values(batch) @ right_matrix).astype(np.int32)
        row, value = get_entries(batch)
        n_matches = rare_counts[value]
        np.add.at(
            n_shared,
            (
                np.repeat(row, n_matches),
                postings[concat_ranges(posting_offsets[value], n_matches)],
            ),
            1,
        )
        yield n_shared


def _union_pairs(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Merge the pairs' union-find trees in place, pointing each node at its tree's smallest node."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
