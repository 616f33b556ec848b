"""Test shortest paths and connected components against a reference breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from askloom.operators.graphs import connected_components, shortest_path_lengths
from askloom.sources.tables import local_table
from tests.brute_force import components, distances
from tests.comparing import collect_sorted


def generate_random_edges(num_nodes, num_edges):
    rng = random.Random(2)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [(n, (n + 1) % 70) for n in range(70)] + [(3, 3), (0, 1)], id="ring"
        ),
        pytest.param(
            [(n, 0) for n in range(1, 30)]
            + [(0, n) for n in range(20, 60)]
            + [(59, 60)],
            id="hub",
        ),
        pytest.param(generate_random_edges(40, 70), id="random"),
    ],
)
def test_shortest_path_lengths_match_bfs(spark, edges):
    edges_df = local_table(
        spark, [{"source": a, "target": b} for a, b in edges], "source int, target int"
    )
    expected = [
        (source, target, hops)
        for source in {a for a, _ in edges}
        for target, hops in distances(edges, source).items()
        if hops
    ]
    assert collect_sorted(shortest_path_lengths(edges_df)) == sorted(expected)


def test_connected_components_of_chain_star_and_random_edges(spark):
    edges = [(n, n + 1) for n in range(1000, 1300)] + [
        (2500, n) for n in range(2000, 3000)
    ]
    edges += generate_random_edges(300, 150)
    edges_df = local_table(
        spark, [{"id": a, "other_id": b} for a, b in edges], "id long, other_id long"
    )
    actual = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(edges_df), "id", "component"
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        group for group in components(edges) if len(group) > 1
    )
