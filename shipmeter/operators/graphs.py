"""Graph traversal and connected components using pointer jumping.

Each iteration doubles the distance an edge spans, so a chain of a million nodes takes twenty
iterations. Every iteration is checkpointed, and no chain or component is collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with the terminal node of its chain (`end`) and the distance in `hops`.

    `edges` has one row per `node`, with its successor in `next`. A node with no row is terminal.
    The graph must be acyclic.
    """
    paths = checkpoint(
        edges.select(
            "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")
        )
    )
    max_hops = 1
    while not paths.filter(F.col("hops") == max_hops).isEmpty():
        next_paths = paths.select("node", "end", "hops").toDF("end", "_beyond", "_more")
        paths = checkpoint(
            lookup_join(paths, next_paths, ["end"], "left").select(
                "node",
                F.coalesce("_beyond", "end").alias("end"),
                (F.col("hops") + F.coalesce("_more", F.lit(0))).alias("hops"),
            )
        )
        max_hops *= 2
    return paths


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, including the start nodes themselves.

    `edges` has one row per `node`, with its successor in `next`. Paths may merge or contain cycles.
    """
    visited = [
        checkpoint(
            start_nodes.select("node").distinct().withColumn("_new", F.lit(True))
        )
    ]
    jumps = edges.select("node", "next")
    while True:
        # Nodes whose chain is shorter than the jump cannot reach anything new and are pruned.
        active_jumps = jumps.join(visited[-1], "node", "left_semi")
        nodes = active_jumps.select(
            F.posexplode(F.array("node", "next")).alias("_landed", "node")
        )
        visited.append(
            checkpoint(nodes.groupBy("node").agg((F.min("_landed") == 1).alias("_new")))
        )
        if visited[-1].filter("_new").isEmpty():
            return union_all(*visited).select("node").distinct()
        doubled_jumps = lookup_join(jumps, jumps.toDF("next", "_beyond"), ["next"])
        jumps = checkpoint(doubled_jumps.select("node", F.col("_beyond").alias("next")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that node's own row.

    `edges` has the columns `left` and `right`. Each iteration links nodes to their smallest
    neighbour and contracts the resulting trees to their roots, keeping only edges between trees.
    """
    edges = _canonicalize_edges(edges)
    labels = None
    while labels is None or not edges.isEmpty():
        parents = edges.groupBy(F.col("left").alias("node")).agg(
            F.min("right").alias("next")
        )
        roots = find_terminal_nodes(parents).select(
            "node", F.col("end").alias("component")
        )
        edges = _canonicalize_edges(
            _relabel(_relabel(edges, "left", roots), "right", roots)
        )
        if labels is None:
            labels = roots
        else:
            labels = checkpoint(_relabel(labels, "component", roots).unionByName(roots))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put each edge's larger node in `left`, and deduplicate."""
    endpoints = F.greatest("left", "right").alias("left"), F.least(
        "left", "right"
    ).alias("right")
    return checkpoint(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(df.columns)
