"""Cluster near-duplicate documents with a MinHash LSH similarity join on word n-grams.

1. Compute the MinHash bands of each text, and collapse exact duplicates into one row with a count.
2. Shuffle by band hash. Texts that share no bucket with another text need no further work.
3. Assign each remaining text to its largest bucket (`home`), and partition that bucket into *cells*
   of bounded size. This colocates most similar texts.
4. Replicate each text once per cell it shares a bucket with. Each pair of cells forms a *tile*, in
   which a matrix product compares the full n-gram sets.
5. Each tile returns link counts per text and a spanning forest. The connected components of these
   forests are the similarity classes.

Each pair belongs to only one tile, so it is counted once however many bands it shares. Pairs are
never materialized as rows.

A very large group of near duplicates would need a tile for every pair of its cells, so it is first
grouped into a *family*. Its links are counted from each member's diff against the common core,
without shuffling the texts. If only classes are needed, a tree of tiles connects the family
instead. In both cases, tiles within the resulting components are skipped, and all other texts are
compared as usual.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    NULL_ID,
    Columns,
    Corpus,
    map_blocks,
    map_groups,
)
from shipmeter.llm.families import find_families
from shipmeter.llm.family_links import link_families
from shipmeter.llm.grouping import with_group_aggregates
from shipmeter.llm.minhash import LSHBanding, jaccard_matrix, hash_shingles
from shipmeter.operators.graphs import connected_components
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint

# Cells are limited by both text and shingle count: a text uses one slot per this many shingles.
_SHINGLES_PER_PLACE = 1024

# Within a family, a cell holds this many diff patterns per text slot.
_PATTERNS_PER_TEXT = 16

# A binary tree pairs each cell with up to three others, so it only helps buckets with more cells.
_TREE_DEGREE = 3


def similarity_classes(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_permutations: int = 256,
    cell_size: int = 512,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `n_copies` and `n_links` per row.

    Two rows are linked if the Jaccard similarity of their `width`-word shingles is at least
    `threshold`. Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `width` words is a single shingle, so null, empty and blank texts all match. `n_links` counts
    the other linked rows, and `n_copies` counts the rows with identical text, including this one.
    Duplicate rows count towards both. A class is a connected component of the links, and
    `class_id` is its smallest id, or null if all its ids are null.

    Every link is verified exactly. A pair at the threshold is found with probability `recall`, and
    more similar pairs with higher probability.
    """
    banding = LSHBanding.for_recall(threshold, recall, max_permutations)
    corpus = Corpus(documents)
    classes = _SimilarityJoin(width, threshold, banding, cell_size).classify(
        corpus, all_links=True
    )
    class_id = F.nullif(F.col("head._id"), F.lit(NULL_ID)).alias("class_id")
    return classes.select("doc_id", class_id, "n_copies", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_permutations: int = 256,
    cell_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per class of `similarity_classes`: the one with the smallest id."""
    banding = LSHBanding.for_recall(threshold, recall, max_permutations)
    corpus = Corpus(documents)
    classes = _SimilarityJoin(width, threshold, banding, cell_size).classify(
        corpus, all_links=False
    )
    duplicate_keys = classes.filter(F.struct(*KEY) != F.col("head")).select(*KEY)
    return corpus.restore(
        corpus.keyed.join(duplicate_keys, KEY, "left_anti").dropDuplicates(KEY)
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    width: int
    threshold: float
    banding: LSHBanding
    cell_size: int

    def classify(self, corpus: Corpus, all_links: bool) -> DataFrame:
        """Label each row with the key of its class representative (`head`).

        `n_links` is only accurate if `all_links` is true.
        """
        signatures = self._signatures(corpus)
        first_row = F.min(F.struct(*KEY, "n_shingles", "buckets")).alias("first")
        distinct_texts = checkpoint(
            signatures.groupBy("digest")
            .agg(first_row, F.count("*").alias("n_copies"))
            .select("digest", "n_copies", "first.*")
        )
        matches = self._verdicts(corpus, distinct_texts, all_links)
        match_counts = matches.groupBy(*KEY).agg(F.sum("n_near").alias("n_near"))
        classes = (
            distinct_texts.join(match_counts, KEY, "left")
            .join(_find_components(matches), KEY, "left")
            .select(
                "digest",
                "n_copies",
                F.coalesce("component", F.struct(*KEY)).alias("head"),
                (F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))).alias(
                    "n_links"
                ),
            )
        )
        return lookup_join(
            signatures.select("doc_id", *KEY, "digest"), checkpoint(classes), ["digest"]
        )

    def _signatures(self, corpus: Corpus) -> DataFrame:
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        return checkpoint(
            map_blocks(
                corpus.keyed.select(F.col("doc_id").cast("long"), *KEY, digest, "text"),
                partial(_compute_signatures, self.width, self.banding),
                f"doc_id long, {KEY_SCHEMA}, digest binary, n_shingles long, buckets array<long>",
            )
        )

    def _verdicts(self, corpus: Corpus, texts: DataFrame, all_links: bool) -> DataFrame:
        n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE).alias("places")
        members = texts.select(
            *KEY, "n_copies", n_slots, F.explode("buckets").alias("bucket")
        )
        size = F.count("*").alias("size")
        collisions = checkpoint(
            with_group_aggregates(members, "bucket", size, having=F.col("size") > 1)
        )
        assignments = collisions.groupBy(*KEY, "n_copies", "places").agg(
            F.max(F.struct("size", "bucket")).bucket.alias("home"),
            F.lit(None).cast("long").alias("component"),
        )
        cells = self._cut_into_cells(assignments)
        candidates = corpus.keyed.join(cells.hint("merge"), KEY, "left_semi").select(
            *KEY, "text"
        )
        candidates = candidates.dropDuplicates(KEY)

        if _filter_oversized_cells(cells).isEmpty():
            return self._verify(candidates, _route_by_bucket(collisions, cells))
        candidates = checkpoint(candidates)
        assignments = cells.select(assignments.columns)
        large_buckets = collisions.filter(
            F.col("size") * F.col("places") > self.cell_size
        )
        families = find_families(
            candidates, assignments, large_buckets, self.width, self.threshold
        )
        if all_links:
            family_matches, components = self._join_by_differences(
                families, assignments
            )
        else:
            assignments = _colocate_groups(families.filter("similar"), assignments)
            family_matches, components = self._join_by_tree(candidates, assignments)
        assignments = assignments.drop("component").join(components, KEY, "left")
        cells = self._cut_into_cells(
            assignments.withColumn("home", F.coalesce("component", "home"))
        )
        return union_all(
            family_matches,
            self._verify(candidates, _route_by_bucket(collisions, cells)),
        )

    def _join_by_differences(
        self, families: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return all matches within each family, and its members labelled as one component."""
        members = checkpoint(
            families.join(assignments.select(*KEY, "n_copies").hint("merge"), KEY)
        )
        matches = link_families(
            members, self.threshold, self.cell_size * _PATTERNS_PER_TEXT
        )
        return matches, members.select(*KEY, F.col("family").alias("component"))

    def _join_by_tree(
        self, texts: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Verify a tree of tiles per oversized bucket; return the matches and large components."""
        matches = self._verify(
            texts,
            _route_by_tree(_filter_oversized_cells(self._cut_into_cells(assignments))),
        )
        size = F.count("*").alias("size")
        is_large = F.col("size") >= self.cell_size
        large_components = with_group_aggregates(
            _find_components(matches), "component", size, having=is_large
        )
        return matches, large_components.select(
            *KEY, F.xxhash64("component").alias("component")
        )

    def _cut_into_cells(self, assignments: DataFrame) -> DataFrame:
        """Hash-partition each `home` bucket into `parts`, giving each text a `part` and `cell`."""
        n_parts = F.ceil(F.sum("places") / self.cell_size).alias("parts")
        return checkpoint(
            with_group_aggregates(assignments, "home", n_parts)
            .withColumn("part", F.pmod(F.xxhash64(*KEY), "parts"))
            .withColumn("cell", _cell(F.col("part")))
        )

    def _verify(self, candidates: DataFrame, routes: DataFrame) -> DataFrame:
        """Replicate each text to one tile per cell in `partners`, and compare texts per tile."""
        replicated = candidates.join(routes, KEY).withColumn(
            "partner", F.explode("partners")
        )
        tile_key = F.least("cell", "partner").alias("low"), F.greatest(
            "cell", "partner"
        ).alias("high")
        return checkpoint(
            map_groups(
                replicated.select(*KEY, "n_copies", "cell", "text", *tile_key),
                ["low", "high"],
                partial(_verify_tile, self.width, self.threshold),
                f"{KEY_SCHEMA}, n_near long, root struct<{KEY_SCHEMA}>",
            )
        )


def _cell(part: Column) -> Column:
    return F.xxhash64("home", part)


def _filter_oversized_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("parts") > _TREE_DEGREE)


def _colocate_groups(families: DataFrame, assignments: DataFrame) -> DataFrame:
    """Reassign all members of each family to the same `home` bucket."""
    joined = assignments.join(families.select(*KEY, "family"), KEY, "left")
    return checkpoint(
        joined.withColumn("home", F.coalesce("family", "home")).drop("family")
    )


def _route_by_tree(cells: DataFrame) -> DataFrame:
    part = F.col("part")
    neighbours = F.array(F.floor((part - 1) / 2), 2 * part + 1, 2 * part + 2)
    valid_neighbours = F.filter(
        neighbours, lambda other: other.between(0, F.col("parts") - 1)
    )
    return cells.withColumn("partners", F.transform(valid_neighbours, _cell))


def _route_by_bucket(collisions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells that share a bucket with each text, excluding those in its own component."""
    component = F.col("component")
    bucket_members = with_group_aggregates(
        collisions.select(*KEY, "bucket").join(
            cells.select(*KEY, "n_copies", "cell", component), KEY
        ),
        "bucket",
        F.collect_set(F.struct("cell", component)).alias("all"),
        F.collect_set(F.when(component.isNull(), F.col("cell"))).alias("loose"),
        (F.min(component) == F.max(component)).alias("one_component"),
    )
    target_cells = (
        F.when(component.isNull(), F.col("all.cell"))
        .when(F.col("one_component"), F.col("loose"))
        .otherwise(
            F.filter("all", lambda other: ~other.component.eqNullSafe(component)).cell
        )
    )
    partners = F.flatten(F.collect_set(target_cells))
    return bucket_members.groupBy(*KEY, "n_copies", "cell").agg(
        F.array_distinct(partners).alias("partners")
    )


def _find_components(matches: DataFrame) -> DataFrame:
    edges = matches.select(F.struct(*KEY).alias("left"), F.col("root").alias("right"))
    return connected_components(edges).select("node.*", "component")


def _compute_signatures(
    width: int, banding: LSHBanding, block: pa.RecordBatch
) -> Columns:
    shingles, counts = hash_shingles(block["text"], width)
    buckets = banding.hashes(shingles, counts).ravel().view(np.int64)
    return {
        **{name: block[name] for name in ("doc_id", *KEY, "digest")},
        "n_shingles": counts,
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * banding.bands, buckets
        ),
    }


def _verify_tile(width: int, threshold: float, tile: pa.Table) -> Columns:
    """Return each matched text in the tile with its linked row count and its component's `root`."""
    tile = tile.sort_by([(name, "ascending") for name in KEY]).combine_chunks()
    cells = tile["cell"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left, right = (
        np.flatnonzero(cells == tile[side][0].as_py()) for side in ("low", "high")
    )
    similarity = jaccard_matrix(*hash_shingles(tile["text"], width), left, right)
    adjacency = np.zeros((len(cells), len(cells)), bool)
    adjacency[np.ix_(left, right)] = similarity >= threshold
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    n_near = adjacency @ n_copies
    keys = tile.select(KEY)
    matched_rows = np.flatnonzero(n_near)
    return {
        **{name: keys[name].take(matched_rows) for name in KEY},
        "n_near": n_near[matched_rows],
        "root": keys.to_struct_array().take(
            _find_component_roots(adjacency)[matched_rows]
        ),
    }


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_neighbour_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_neighbour_roots >= roots).all():
            return roots
        roots = np.minimum(min_neighbour_roots, roots)
        roots = roots[roots]
