"""Compare graph traversal and connected components with brute-force reference implementations."""

from __future__ import annotations

import random

import pytest

from shipmeter.operators.graphs import (
    connected_components,
    find_terminal_nodes,
    find_reachable_nodes,
)
from tests.builders import make_df, collect_rows

LINKS_SCHEMA = "node long, next long"


def walk(edges, start_node):
    visited = [start_node]
    while visited[-1] in edges and edges[visited[-1]] not in visited:
        visited.append(edges[visited[-1]])
    return visited


@pytest.mark.parametrize("length", [0, 1, 4, 37])
def test_terminal_nodes_match_brute_force(spark, length):
    edges = {n: n + 1 for n in range(length)} | {100 + n: n // 2 for n in range(length)}
    expected = [
        (node, walk(edges, node)[-1], len(walk(edges, node)) - 1)
        for node in sorted(edges)
    ]
    assert (
        collect_rows(find_terminal_nodes(make_df(spark, edges.items(), LINKS_SCHEMA)))
        == expected
    )


def test_reachability_handles_cycles_and_follows_only_outgoing_edges(spark):
    edges = {n: n + 1 for n in range(20)} | {
        20: 7,
        50: 3,
        60: 61,
        61: 60,
        70: 70,
        80: 81,
    }
    start_nodes = [0, 70, 80, 90]
    result_df = find_reachable_nodes(
        make_df(spark, zip(start_nodes), "node long"),
        make_df(spark, edges.items(), LINKS_SCHEMA),
    )
    assert collect_rows(result_df) == sorted(
        {(node,) for start in start_nodes for node in walk(edges, start)}
    )


def shuffled_path(dice):
    nodes = dice.sample(range(60), 60)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "make_edges",
    [
        lambda dice: [],
        lambda dice: [(99, n) for n in range(30)] + [(5, 5), (200, 200)],
        lambda dice: [(dice.randrange(120), dice.randrange(120)) for _ in range(80)],
        shuffled_path,
    ],
    ids=["none", "star", "sparse", "path"],
)
def test_connected_components_match_brute_force(spark, make_edges):
    edges = make_edges(random.Random(5))
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert (
        collect_rows(
            connected_components(make_df(spark, edges, "left long, right long"))
        )
        == expected
    )
