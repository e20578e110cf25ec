"""Detect large clusters of near-duplicates to avoid all-pairs comparison of their members.

Near-duplicates of one document form a large LSH bucket in every band. A sample of each such bucket
determines its *core*, the shingles present in most sampled texts, and all these buckets produce the
same core. The texts assigned to them form the core's *family*. Members are *tight* when they are
close enough to the core that any two of them are guaranteed to be similar.

Every text is scored on its full shingle set. An unrepresentative sample shrinks the family and
leaves more pairs to compare, but never changes which texts match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.arrays import lengths_to_offsets, stable_argsort
from shipmeter.llm.corpus import KEY, KEY_SCHEMA, Columns, map_blocks, map_groups
from shipmeter.llm.minhash import deduplicate_shingles, hash_shingles
from shipmeter.operators.joins import lookup_join
from shipmeter.session import checkpoint

# Approximate number of bucket members sampled to compute the core.
_CORE_SAMPLE_SIZE = 48


def find_families(
    texts: DataFrame,
    assignments: DataFrame,
    members: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Return the key, `family` and core comparison of each text whose assigned bucket has a core.

    The comparison has `similar` and `tight` flags, `core_size`, and `missing` and `extra` shingles.

    `texts` maps each key to its `text`, and `assignments` to its one assigned bucket (`home`).
    `members` has one row per member of each `bucket` eligible for a core, with the bucket's `size`.
    """
    is_sampled = (
        F.pmod(F.xxhash64(*KEY), F.ceil(F.col("size") / _CORE_SAMPLE_SIZE)) == 0
    )
    sample = members.filter(is_sampled).select(*KEY, F.col("bucket").alias("home"))
    sample = checkpoint(
        sample.join(assignments.select("home").distinct(), "home", "left_semi")
    )
    cores = map_groups(
        lookup_join(texts, sample, KEY),
        ["home"],
        partial(_build_core_row, width),
        "home long, core binary",
    )
    cores = checkpoint(cores.withColumn("family", F.xxhash64("core")))
    family_members = lookup_join(
        assignments.select(*KEY, "home"), cores.select("home"), ["home"], "left_semi"
    )
    return map_blocks(
        lookup_join(
            lookup_join(texts, checkpoint(family_members), KEY), cores, ["home"]
        ),
        partial(_score_against_core, width, threshold),
        f"{KEY_SCHEMA}, family long, similar boolean, tight boolean, "
        "core_size int, missing array<long>, extra array<long>",
    )


def compute_core_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Return the shingle hashes present in more than half of the texts, in ascending order."""
    shingles, doc_frequencies = np.unique(
        deduplicate_shingles(*hash_shingles(texts, width))[0], return_counts=True
    )
    return shingles[2 * doc_frequencies > len(texts)]


def diff_against_core(
    texts: pa.Array, width: int, core: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's missing and extra shingles relative to `core`."""
    shingles, text_indices = deduplicate_shingles(*hash_shingles(texts, width))
    in_core = np.isin(shingles, core)
    is_missing = np.ones((len(texts), len(core)), bool)
    is_missing[text_indices[in_core], np.searchsorted(core, shingles[in_core])] = False
    missing_rows, core_indices = np.nonzero(is_missing)

    def group_by_text(values: np.ndarray, rows: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, values[stable_argsort(rows)].view(np.int64)
        )

    return group_by_text(core[core_indices], missing_rows), group_by_text(
        shingles[~in_core], text_indices[~in_core]
    )


def compute_core_similarity(
    core_size: int, missing: pa.Array, extra: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Jaccard similarity to its core and a lower bound on pairwise similarity.

    The intersection of two texts is at least the core minus what either is missing, and their union
    is at most the core plus the extras of both. A text's bound is that ratio against a text that
    differs from the core by as much. A pair's similarity is at least the smaller of its two bounds.
    """
    n_missing, n_extra = (
        lists.value_lengths().to_numpy().astype(np.int64) for lists in (missing, extra)
    )
    similarity = (core_size - n_missing) / (core_size + n_extra)
    return similarity, (core_size - 2 * n_missing) / (core_size + 2 * n_extra)


def _build_core_row(width: int, voters: pa.Table) -> Columns:
    return {
        "home": [voters["home"][0].as_py()],
        "core": [compute_core_shingles(voters["text"], width).tobytes()],
    }


def _score_against_core(width: int, threshold: float, block: pa.RecordBatch) -> Columns:
    families, tables = block["family"].to_numpy(), []
    for family in np.unique(families):
        rows = np.flatnonzero(families == family)
        core = np.frombuffer(block["core"][rows[0]].as_py(), np.uint64)
        missing, extra = diff_against_core(block["text"].take(rows), width, core)
        similarity, lower_bound = compute_core_similarity(len(core), missing, extra)
        columns = {
            **{name: block[name].take(rows) for name in (*KEY, "family")},
            "similar": similarity >= threshold,
            "tight": lower_bound >= threshold,
            "core_size": np.full(len(rows), len(core), np.int32),
            "missing": missing,
            "extra": extra,
        }
        tables.append(pa.table(columns))
    scored = pa.concat_tables(tables)
    return {name: scored[name].combine_chunks() for name in scored.column_names}
