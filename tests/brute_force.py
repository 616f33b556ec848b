"""Pure Python reference implementations of the search algorithms, used to verify Spark results."""

from __future__ import annotations

import re
from collections import defaultdict, deque


def normal_form(question: str | None) -> str:
    return " ".join((question or "").lower().split())


def similarity(left: str | None, right: str | None) -> float:
    a, b = (set(re.findall(r"[^\W_]+", (text or "").lower())) for text in (left, right))
    return len(a & b) / len(a | b) if a | b else 0.0


def distances(edges, source) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distance_by_node = {source: 0}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node]:
            if neighbor not in distance_by_node:
                distance_by_node[neighbor] = distance_by_node[node] + 1
                queue.append(neighbor)
    return distance_by_node


def components(edges) -> list[list]:
    undirected_edges = [*edges, *((dst, src) for src, dst in edges)]
    unvisited = {src for src, _ in undirected_edges}
    connected_components = []
    while unvisited:
        connected_components.append(
            sorted(distances(undirected_edges, unvisited.pop()))
        )
        unvisited -= set(connected_components[-1])
    return connected_components
