"""Partition documents into tiles of bounded size so that every matching pair shares a tile.

A *cell* is a block of documents to compare, stored as rows of ``cell``, ``doc_id``, ``size`` and
``label``. Documents with the same label are known to be connected. A *tile* is the input to one
R-tree: a small cell, or two slices of a large one. ``side`` is -1 for query-only documents,
1 for index-only documents, and 0 for documents that are both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from askloom.llm.jaccard.shingles import Similarity
from askloom.operators.joins import lookup
from askloom.sources.workspace import stage

SLICE_WEIGHT = 2**20

# Added to each document's shingle count, so slice weight bounds both memory use and pair count.
_BASE_WEIGHT = 1024


def assign_cells_by_prefix(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign documents that share a prefix shingle to the same cell, without adding labels.

    A shingle's cell is the id of the most central document containing it. Near duplicates share
    many shingles, so they are compared in a few cells rather than once per shingle.
    """
    postings = profiles.select(
        "doc_id", "size", "centrality", posexplode("prefix").alias("place", "shingle")
    )
    # The first shingle shared by two matching sets must fall within this prefix of the smaller set.
    ratio = 2 * similarity.threshold / (1 + similarity.threshold)
    in_prefix = (col("size") - col("place")) * ratio.denominator >= col(
        "size"
    ) * ratio.numerator
    shingle_stats = postings.groupBy("shingle").agg(
        max_by("doc_id", "centrality").alias("cell"),
        count("*").alias("holders"),
        bool_or(in_prefix).alias("early"),
    )
    shared = stage(
        shingle_stats.filter("holders > 1 AND early").drop("early"), "shared_shingles"
    )
    routed = lookup(postings, shared, ["shingle"], "inner", counts="holders")
    return stage(routed.select("cell", "doc_id", "size").distinct(), "cells")


def hub_tiles(members: DataFrame, slice_weight: int) -> DataFrame:
    """Build tiles that compare each multi-slice cell's hub document with its other members."""
    cells = members.groupBy("cell").agg(
        _slices(F.sum(weight()), slice_weight).alias("slices"),
        count("*").alias("members"),
    )
    large_cells = stage(cells.filter("slices > 1"), "crowds")
    is_hub = col("doc_id") == col("cell")
    slice_ids = when(is_hub, _all_slice_ids(col("slices"))).otherwise(
        array(_hash_to_slice(col("slices")))
    )
    joined = lookup(members, large_cells, ["cell"], "inner", counts="members")
    return joined.withColumn("slice", explode(slice_ids)).select(
        xxhash64("cell", "slice").alias("tile"),
        when(is_hub, -1).otherwise(1).alias("side"),
        "doc_id",
        "label",
    )


def compute_cell_sizes(members: DataFrame, slice_weight: int) -> DataFrame:
    """Count slices per multi-label cell: ``settled`` (heaviest label) and ``open`` (the rest)."""
    label_stats = members.groupBy("cell", "label").agg(
        F.sum(weight()).alias("weight"), count("*").alias("members")
    )
    settled_weight = when(F.sum("weight") > slice_weight, F.max("weight")).otherwise(0)
    cells = label_stats.groupBy("cell").agg(
        max_by("label", "weight").alias("heaviest"),
        _slices(settled_weight, slice_weight).alias("settled"),
        _slices(F.sum("weight") - settled_weight, slice_weight).alias("open"),
        F.sum("members").alias("members"),
        count("*").alias("labels"),
    )
    return cells.filter("labels > 1")


def build_grid_tiles(
    members: DataFrame, slice_weight: int, sizes: DataFrame | None = None
) -> DataFrame:
    """Build tiles that cover every pair of documents with different labels in a cell.

    In a large cell, the heaviest label gets dedicated slices that are never paired with each other,
    so an already connected cluster costs only linear work. ``whole`` marks tiles that cover an
    entire cell. ``sizes``, from ``compute_cell_sizes``, selects the cells to tile (default: all).
    """
    cell_sizes = sizes or stage(
        compute_cell_sizes(members, slice_weight), "mixed_cells"
    )
    num_settled = col("settled")
    num_open = col("open")
    is_settled = (num_settled > 0) & (col("label") == col("heaviest"))
    slice_id = when(is_settled, num_open + _hash_to_slice(num_settled)).otherwise(
        _hash_to_slice(num_open)
    )
    paired_slices = _all_slice_ids(
        when(is_settled, num_open).otherwise(num_open + num_settled)
    )
    joined = lookup(members, cell_sizes, ["cell"], "inner", counts="members")
    return joined.withColumns(
        {"own": slice_id, "other": explode(paired_slices)}
    ).selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
        "int(sign(own - other)) AS side",
        "doc_id",
        "label",
        "settled = 0 AS whole",
    )


def weight() -> Column:
    """Return a document's contribution to the weight of a slice or box."""
    return col("size") + _BASE_WEIGHT


def _slices(total_weight: Column, slice_weight: int) -> Column:
    return ceil(total_weight / slice_weight)


def _hash_to_slice(num_slices: Column) -> Column:
    return pmod(xxhash64("cell", "doc_id"), greatest(num_slices, lit(1)))


def _all_slice_ids(num_slices: Column) -> Column:
    return sequence(lit(0), num_slices - 1)
