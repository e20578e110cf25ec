"""Exact top-k maximum inner product search over integer vectors.

Spark range-partitions the vectors by norm into shards, and `norm_scan` searches one shard for one
block of queries. Every query first searches the shard with the largest norms to get a score
threshold. It is then routed only to shards whose norms are large enough to reach that threshold,
and a shard pruned for all queries is not shuffled again. Neither side is broadcast, so both may be
of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.corpus import KEY, KEY_SCHEMA, NULL_ID, Columns, map_cogroups
from shipmeter.llm.norm_scan import BOUND_TOLERANCE, TopKResults, NormSortedShard
from shipmeter.operators.joins import lookup_join, deterministic_salt
from shipmeter.operators.nested import with_column_evaluated_once
from shipmeter.operators.ranking import top_n_per_group
from shipmeter.session import checkpoint, shuffle_partitions

_LOWEST_SCORE = -(1 << 63)
_TILE = ["shard", "block"]


def quantise(embedding: Column | str, scale: int = 1024) -> Column:
    """Multiply each component by `scale` and floor it. Null or non-finite values become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(embedding, quantise_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have an integer `vec_id` and a `vector` of integers; see `quantise`. Ties are broken
    by ascending id, nulls last. With `skip_own`, rows with the query's own id are excluded. Each
    task holds about `block_values` values per side; this affects performance only.

    Vectors that are null or contain a null are dropped. Shorter or empty vectors are zero-padded.
    Queries are deduplicated, while duplicate vectors are ranked separately. Other columns are
    ignored, and an empty input returns no rows. A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_count, dim = vectors.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    block_rows = max(1, block_values // max(dim or 0, k))
    shards = _shard_by_norm(
        _filter_valid_vectors(vectors), math.ceil(row_count / block_rows)
    )
    defaults = {"to_beat": F.lit(_LOWEST_SCORE), "id_to_beat": F.lit(NULL_ID)}
    initial_cols = {"_variant": F.hash("vector"), "shard": F.lit(0)}
    deduped = checkpoint(
        _filter_valid_vectors(queries).distinct().withColumns(initial_cols)
    )

    def search(visits: DataFrame) -> DataFrame:
        return _search(visits, shards, k, skip_own, block_rows)

    first_hits = checkpoint(search(deduped.withColumns(defaults)))
    bounded = deduped.drop("shard").join(
        _get_kth_hits(first_hits, k).hint("merge"), KEY, "left"
    )
    bounded = bounded.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in defaults}
    )
    hits = first_hits.union(
        search(_route_to_candidate_shards(checkpoint(bounded), shards))
    )
    return top_n_per_group(
        hits, KEY, [F.desc("score"), F.asc("hit")], k, "rank"
    ).select(
        F.nullif("_id", F.lit(NULL_ID)).alias("query_id"),
        "rank",
        F.nullif("hit", F.lit(NULL_ID)).alias("vec_id"),
        "score",
    )


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    df = table.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NULL_ID)).alias("_id"), "vector"
    )
    df = with_column_evaluated_once(df, "vector", F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return with_column_evaluated_once(df, "length", F.sqrt(squared_norm)).dropna(
        subset="length"
    )


def _shard_by_norm(rows: DataFrame, shards: int) -> DataFrame:
    """Add a `shard` column, largest norms in shard 0. The checkpoint fixes the range boundaries."""
    shards = max(shards, shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_tie", deterministic_salt(rows))
    salted = salted.repartitionByRange(shards, F.desc("length"), "_id", "_tie")
    return checkpoint(
        salted.select(*rows.columns, F.spark_partition_id().alias("shard"))
    )


def _get_kth_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the lowest-ranked hit of each query that has `k` hits."""
    worst_hit = F.max_by("hit", F.struct(F.bitwise_not("score"), "hit"))
    thresholds = hits.groupBy(*KEY).agg(
        F.count("*").alias("hits"),
        F.min("score").alias("to_beat"),
        worst_hit.alias("id_to_beat"),
    )
    return thresholds.filter(F.col("hits") == k).drop("hits")


def _route_to_candidate_shards(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Pair each query with every remaining shard whose maximum norm could reach its threshold.

    The collected shard list has one entry per sort task, like Spark's own range boundaries.
    """
    max_norms = (
        shards.filter("shard > 0")
        .groupBy("shard")
        .agg(F.max("length").alias("longest"))
    )
    shard_list = checkpoint(max_norms.agg(F.collect_list(F.struct("shard", "longest"))))
    visits = queries.withColumn("shards", shard_list.scalar()).select(
        "*", F.inline("shards")
    )
    upper_bound = F.col("length") * F.col("longest") * (1 + BOUND_TOLERANCE)
    return visits.filter(upper_bound >= F.col("to_beat")).drop("shards", "longest")


def _search(
    visits: DataFrame, shards: DataFrame, k: int, skip_own: bool, block_rows: int
) -> DataFrame:
    """Return the hits for each query-shard pair, replicating each shard once per query block."""
    num_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    block_counts = checkpoint(visits.groupBy("shard").agg(num_blocks))
    query_block = F.pmod(F.xxhash64(*KEY), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # A tile costs queries x vectors, so Spark must not coalesce partitions by byte size.
    tasks = shuffle_partitions(visits.sparkSession)
    cogroup_inputs = (
        lookup_join(df, block_counts, ["shard"])
        .withColumn("block", block)
        .repartition(tasks, *_TILE)
        for df, block in ((visits, query_block), (shards, all_blocks))
    )

    def search_tile(queries: pa.Table, vectors: pa.Table) -> Columns:
        dim = max(1, pc.max(pc.list_value_length(vectors["vector"])).as_py() or 0)
        top_k = TopKResults(
            queries["to_beat"].to_numpy(), queries["id_to_beat"].to_numpy(), k
        )
        if vectors.num_rows:
            shard = NormSortedShard(
                vectors["_id"].to_numpy(), _to_matrix(vectors["vector"], dim)
            )
            excluded_ids = queries["_id"].to_numpy() if skip_own else None
            shard.search(_to_matrix(queries["vector"], dim), top_k, excluded_ids)
        keys = {name: queries[name].take(np.nonzero(top_k.found)[0]) for name in KEY}
        return {
            **keys,
            "hit": top_k.ids[top_k.found],
            "score": top_k.scores[top_k.found],
        }

    return map_cogroups(
        *cogroup_inputs, _TILE, search_tile, f"{KEY_SCHEMA}, hit long, score long"
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to `dim` columns."""
    vectors = vectors.combine_chunks()
    if pc.max(vectors.value_lengths()).as_py() > dim:
        vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
