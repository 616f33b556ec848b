"""Reachability and connected components using iterative joins.

Each iteration is staged in the shared directory, which truncates lineage and allows recovery from
the last iteration if an executor is lost. Both algorithms run to convergence, with no depth limit.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from askloom.operators.joins import lookup, tiled_join
from askloom.sources.workspace import stage_and_measure


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Runs a breadth-first search from all sources at once. While the frontier size is at most the
    edge count, the frontier is extended by all known paths, doubling the depth in each iteration.
    A larger frontier, such as one past a high-degree node, is extended one edge at a time to avoid
    a quadratic self-join.
    """
    direct_paths = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    direct_paths, edge_count = stage_and_measure(
        direct_paths.selectExpr("*", "1L AS hops"), "hops", count("*")
    )
    known_paths = direct_paths
    frontier = direct_paths
    frontier_size = edge_count
    depth = 1
    while frontier_size:
        extensions, stride = (
            (known_paths, depth) if frontier_size <= edge_count else (direct_paths, 1)
        )
        extended_paths = tiled_join(
            frontier.selectExpr("source", "target AS via"),
            extensions.selectExpr("source AS via", "target", f"hops + {depth} AS hops"),
            ["via"],
        ).filter("source != target")
        shortest_paths = extended_paths.groupBy("source", "target").agg(
            F.min("hops").alias("hops")
        )
        depth += stride
        is_frontier = col("hops") == depth
        new_paths, frontier_size = stage_and_measure(
            shortest_paths.join(known_paths, ["source", "target"], "left_anti"),
            "hops",
            count_if(is_frontier),
        )
        known_paths = known_paths.unionByName(new_paths)
        frontier = new_paths.filter(is_frontier)
    return known_paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(id, other_id)`` with a ``component`` ID.

    The label is the ID of one node in the component. Each iteration contracts every node into the
    minimum of itself and its neighbours, under an ordering that changes between iterations. The
    graph shrinks by a constant fraction each time, even if it is one long chain (Bögeholz et al.,
    "In-database connected component analysis", 2020).
    """
    edges, _ = _stage_edges(edges)
    mappings = []
    for iteration in itertools.count():
        mapping = _find_min_neighbours(edges, iteration)
        mappings.append(mapping)
        other_mapping = mapping.selectExpr(
            "id AS other_id", "component AS other_component"
        )
        relabelled_edges = lookup(
            lookup(edges, mapping, ["id"]), other_mapping, ["other_id"]
        )
        edges, edge_count = _stage_edges(
            relabelled_edges.selectExpr(
                "component AS id", "other_component AS other_id"
            )
        )
        if not edge_count:
            break
    components = mappings.pop()
    for earlier_mapping in reversed(mappings):
        final_labels = components.selectExpr("id AS component", "component AS final")
        components = lookup(earlier_mapping, final_labels, ["component"]).selectExpr(
            "id", "coalesce(final, component) AS component"
        )
    return components


def _stage_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    non_loop_edges = edges.filter("id != other_id")
    canonical_edges = non_loop_edges.selectExpr(
        "greatest(id, other_id) AS id", "least(id, other_id) AS other_id"
    )
    return stage_and_measure(canonical_edges.distinct(), "edges", count("*"))


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours.

    Nodes are ordered by ID in iteration 0 and by hash in later iterations.
    """
    rank_template = "{}" if iteration == 0 else f"xxhash64({iteration}, {{}})"
    min_endpoint_sql = f"IF({rank_template.format('id')} < {rank_template.format('other_id')}, id, other_id)"
    candidates = edges.selectExpr(
        "explode(array(id, other_id)) AS node", f"{min_endpoint_sql} AS offer"
    )
    min_neighbour = expr(f"min_by(offer, {rank_template.format('offer')}) AS component")
    return candidates.groupBy(col("node").alias("id")).agg(min_neighbour)
