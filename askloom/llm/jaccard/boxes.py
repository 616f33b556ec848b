"""The top level of the R-tree, for cells that are too large to compare in one grid of slices.

Templated pages that fall just below the threshold share many combinations of their rarest
shingles, producing many large, overlapping cells. These are merged so each pair is compared once.
An oversized cell is then partitioned into boxes of nearby points, and two boxes form a tile only
if their bounds allow a match. Other box pairs are pruned before any document is replicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, struct, xxhash64

from askloom.llm.jaccard.routing import build_grid_tiles, compute_cell_sizes, weight
from askloom.llm.jaccard.shingles import NUM_GROUPS, Similarity, unpack_counts
from askloom.operators.graphs import connected_components
from askloom.operators.joins import lookup, tiled_join
from askloom.operators.ordered import with_sort_index, running
from askloom.sources.workspace import stage, stage_and_measure
from askloom.workers import map_groups

# Smaller cells are never merged: they have few pairs and would chain unrelated clusters together.
_LARGE_CELL_THRESHOLD = 32
_BOX_BOUNDS_SCHEMA = """box bigint, cell bigint, label bigint, smallest bigint, largest bigint,
    lower array<bigint>, upper array<bigint>"""


def search_tiles(
    members: DataFrame, points: DataFrame, similarity: Similarity, slice_weight: int
) -> DataFrame:
    """Build tiles covering each cell's potential matches, in the ``build_grid_tiles`` format."""
    is_oversized = col("open") > 1
    sizes = compute_cell_sizes(members, slice_weight)
    sizes, num_oversized = stage_and_measure(sizes, "sizes", count_if(is_oversized))
    if not num_oversized:
        return build_grid_tiles(members, slice_weight, sizes)
    members = stage(_merge_overlapping_cells(members, sizes), "merged_cells")
    sizes = stage(compute_cell_sizes(members, slice_weight), "sizes")
    oversized = lookup(
        members, sizes.filter(is_oversized), ["cell"], "inner", counts="members"
    )
    box_members = _assign_boxes(oversized.join(points, "doc_id"), slice_weight)
    grid_tiles = build_grid_tiles(members, slice_weight, sizes.filter(~is_oversized))
    return grid_tiles.unionByName(_build_box_tiles(box_members, similarity))


def _merge_overlapping_cells(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Merge large cells that share documents, unless that increases the number of comparisons."""
    large_cells = sizes.filter(col("members") >= _LARGE_CELL_THRESHOLD).select(
        "cell", "members"
    )
    rows = stage(
        lookup(members, large_cells, ["cell"], "inner", counts="members"),
        "crowd_members",
    )
    min_cells = rows.groupBy("doc_id").agg(F.min("cell").alias("id"))
    edges = (
        rows.join(min_cells, "doc_id").selectExpr("id", "cell AS other_id").distinct()
    )
    components = connected_components(edges.filter("id != other_id")).withColumnRenamed(
        "id", "cell"
    )
    components = stage(components, "regions")
    rows = stage(lookup(rows, components, ["cell"], "inner"), "region_members")
    unmerged_cost = (
        _count_cross_label_pairs(rows, "component", "cell")
        .groupBy("component")
        .sum("pairs")
    )
    merged_cost = _count_cross_label_pairs(
        rows.select("component", "doc_id", "label").distinct(), "component"
    )
    mergeable = unmerged_cost.join(merged_cost, "component").filter(
        col("pairs") <= col("sum(pairs)")
    )
    cell_map = lookup(
        components,
        stage(mergeable.select("component"), "paying"),
        ["component"],
        "inner",
    )
    remapped = lookup(members, cell_map, ["cell"]).withColumn(
        "cell", coalesce("component", "cell")
    )
    return remapped.select(members.columns).distinct()


def _count_cross_label_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """Count pairs with different labels in each group. Each pair is counted twice."""
    label_counts = rows.groupBy(*keys, "label").count().groupBy(*keys)
    return label_counts.agg(expr("pow(sum(count), 2) - sum(pow(count, 2)) AS pairs"))


def _assign_boxes(members: DataFrame, slice_weight: int) -> DataFrame:
    """Assign each document a ``box`` by size, then counts. The heaviest label gets its own boxes."""
    rows = members.withColumn("is_settled", expr("settled > 1 AND label = heaviest"))
    ranked = with_sort_index(
        rows, ["cell", "is_settled", "size", "point", "doc_id"], "rank"
    )
    cumulative = running(
        ranked,
        ["cell", "is_settled"],
        "rank",
        totals={"before": weight()},
        include_current=False,
    )
    box = xxhash64("cell", "is_settled", expr(f"before div {slice_weight}")).alias(
        "box"
    )
    return stage(cumulative.select(box, "cell", "doc_id", "label", "point"), "boxes")


def _build_box_tiles(box_members: DataFrame, similarity: Similarity) -> DataFrame:
    bounds = stage(
        map_groups(box_members.drop("doc_id"), _compute_box_bounds, _BOX_BOUNDS_SCHEMA),
        "corners",
    )
    left, right = (
        bounds.select("cell", "box", struct("*").alias(side)) for side in "ab"
    )
    pairs = tiled_join(
        left, right.withColumnRenamed("box", "other"), ["cell"]
    ).selectExpr(
        *("box", "other", "a", "b"),
        """least(a.largest, b.largest,
            aggregate(zip_with(a.upper, b.upper, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)
        ) AS overlap""",
    )
    min_union = expr(
        """greatest(a.smallest, b.smallest, a.smallest + b.smallest - overlap,
        aggregate(zip_with(a.lower, b.lower, (x, y) -> greatest(x, y)), 0L, (s, x) -> s + x))"""
    )
    candidates = pairs.filter("(a.label = b.label) IS NOT TRUE")
    candidates = candidates.filter(
        similarity.reached(col("overlap"), min_union)
    ).select("box", "other")
    return tiled_join(
        box_members.drop("point"), stage(candidates, "near_boxes"), ["box"]
    ).selectExpr(
        "xxhash64(least(box, other), greatest(box, other)) AS tile",
        "int(box > other) - int(box < other) AS side",
        *("doc_id", "label", "false AS whole"),
    )


def _compute_box_bounds(box: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield a box's bounds, with a ``label`` only if all of its documents share one."""
    cells, labels, packed = zip(*rows)
    points = unpack_counts(packed, NUM_GROUPS)
    sizes = points.sum(axis=1, dtype=np.int64).tolist()
    label = labels[0] if len(set(labels)) == 1 else None
    lower = points.min(axis=0).tolist()
    upper = points.max(axis=0).tolist()
    yield box, cells[0], label, min(sizes), max(sizes), lower, upper
