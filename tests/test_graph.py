"""Test graph operators against a reference BFS on chains, hubs, cycles and random graphs."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from springshed.operators import graph
from springshed.operators.graph import (
    connected_components,
    find_nearest_targets,
    find_reachable_nodes,
)
from tests.support import make_df, to_sorted_tuples


def make_chain_edges(first_node: int, length: int) -> list[tuple[int, int]]:
    return [(node, node + 1) for node in range(first_node, first_node + length)]


def make_random_edges(
    seed: int, first_node: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        tuple(rng.choices(range(first_node, first_node + num_nodes), k=2))
        for _ in range(num_edges)
    ]


def build_adjacency_list(edges) -> dict[int, list[int]]:
    adjacency = defaultdict(list)
    for start, end in edges:
        adjacency[start].append(end)
    return adjacency


def bfs_distances(start: int, adjacency: dict) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for successor in adjacency.get(node, []):
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


def reference_components(edges) -> set[frozenset]:
    adjacency = build_adjacency_list([*edges, *((b, a) for a, b in edges)])
    components = []
    for node in adjacency:
        if not any(node in component for component in components):
            components.append(frozenset(bfs_distances(node, adjacency)))
    return set(components)


def groups(node_labels) -> set[frozenset]:
    nodes_by_label = build_adjacency_list((label, node) for node, label in node_labels)
    return set(map(frozenset, nodes_by_label.values()))


def test_connected_components_across_partitions(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_MERGE", 20)
    hub_edges = [(-1, -spoke) for spoke in range(2, 600)]
    edges = [
        *make_chain_edges(0, 400),
        *hub_edges,
        *make_random_edges(1, 1000, 900, 600),
        (2**62, -(2**62)),
        (5000, 5000),
    ]
    labels = connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    assert groups(labels) == reference_components(edges)


def test_nearest_targets_match_bfs(spark):
    cycle_edges = [*make_chain_edges(700, 6), (706, 700)]
    tie_edges = [(800, 801), (800, 802), (801, 804), (802, 803), (800, 9999)]
    adjacency = build_adjacency_list(
        [
            *make_chain_edges(0, 500),
            *cycle_edges,
            *tie_edges,
            *make_random_edges(2, 1000, 300, 420),
        ]
    )
    targets = {500, 803, 804, *range(1000, 1300, 15)}
    nodes = [(node, node in targets, [*adjacency[node], None]) for node in range(1300)]
    nodes_df = make_df(
        spark, "node bigint, is_target boolean, successors array<bigint>", nodes
    )

    expected = []
    for node in range(1300):
        reachable_targets = [
            (hops, end)
            for end, hops in bfs_distances(node, adjacency).items()
            if end in targets
        ]
        if reachable_targets:
            expected.append((node, *reversed(min(reachable_targets))))
    assert to_sorted_tuples(find_nearest_targets(nodes_df)) == expected


@pytest.mark.parametrize(
    "edges",
    [
        make_chain_edges(0, 120),
        [*make_random_edges(3, 0, 150, 450), *make_chain_edges(149, 4)],
    ],
    ids=["long chain", "dense with loops"],
)
def test_reachable_nodes_match_bfs(spark, edges):
    start_nodes = range(0, 150, 50)
    adjacency = build_adjacency_list(edges)
    rows = [(start, end, start in start_nodes) for start, end in edges]
    expected = [
        (start, end, hops)
        for start in start_nodes
        for end, hops in bfs_distances(start, adjacency).items()
        if hops
    ]
    reachable_df = find_reachable_nodes(
        make_df(spark, "start bigint, end bigint, wanted boolean", rows)
    )
    assert to_sorted_tuples(reachable_df) == sorted(expected)


def make_random_points(
    seed: int, count: int, stddev: float, mean_x: float = 0.0
) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.gauss(mean_x, stddev), rng.gauss(0, stddev)) for _ in range(count)]
