"""Jaccard similarity join and near-duplicate clustering by connected components.

Candidate documents are selected using count vectors, and only their texts are shuffled. Every
filter is exact, except for collisions of 64-bit shingle hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from askloom.llm.jaccard.boxes import search_tiles
from askloom.llm.jaccard.routing import (
    SLICE_WEIGHT,
    assign_cells_by_prefix,
    build_grid_tiles,
    hub_tiles,
)
from askloom.llm.jaccard.rtree import CountTree
from askloom.llm.jaccard.shingles import (
    NUM_GROUPS,
    Similarity,
    count_vector,
    profile_documents,
    unpack_counts,
)
from askloom.llm.tables import deduplicate_by_id
from askloom.llm.workers import text_bytes
from askloom.operators.graphs import connected_components
from askloom.operators.joins import join_narrow_table, lookup
from askloom.sources.workspace import stage, stage_and_measure
from askloom.workers import map_groups

_MAX_GROUPS = 2**14
_LINKS_SCHEMA = (
    "doc_id bigint, other_id bigint, intersection_size bigint, union_size bigint"
)


class JaccardJoin:
    """A similarity self-join that profiles a corpus and partitions its documents into cells.

    Documents without words never match. Null ids are dropped, duplicate ids are counted once, and
    columns other than ``doc_id`` and ``text`` are ignored. A task holds about two slices of
    ``slice_weight`` shingles in memory at a time; this setting never affects results. Longer texts
    are still loaded in full, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        slice_weight: int = SLICE_WEIGHT,
    ) -> None:
        self._similarity = similarity
        self._slice_weight = slice_weight
        self._texts = deduplicate_by_id(
            docs.select(col("doc_id").cast("bigint"), text_bytes())
        )
        self._profiles = stage(profile_documents(self._texts, similarity), "profiles")
        non_empty = self._profiles.filter("size > 0")
        self._copies = _copies(non_empty)
        distinct = join_narrow_table(
            non_empty, self._copies.select("doc_id"), "doc_id", "left_anti"
        )
        self._cells = assign_cells_by_prefix(distinct, similarity).withColumn(
            "label", col("doc_id")
        )

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to ``other_id``, the smallest id with the same shingles."""
        return self._copies

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct shingle sets, each identified by its smallest id.

        Returns ``doc_id``, the larger ``other_id``, ``intersection_size`` and ``union_size``. Unlike
        ``groups``, the output is inherently large when there are many near duplicates.
        """
        return self._verified(self._narrowed(self._cells), spanning=False).distinct()

    def groups(self) -> DataFrame:
        """Return each ``doc_id``, its ``n_shingles`` and ``component_id`` (smallest connected id).

        Pairs that are already connected are skipped. Documents in large cells are first compared
        with the cell's hub only, which connects most of a near-duplicate cluster.
        """
        edges, cells = self._copies, self._cells
        tiles = hub_tiles(cells, self._slice_weight)
        tiles, num_tile_rows = stage_and_measure(tiles, "hub_tiles", count("*"))
        if num_tile_rows:
            hub_components = _find_connected_components(
                self._verified(tiles, spanning=True)
            )
            edges = edges.unionByName(
                hub_components.selectExpr("doc_id", "component AS other_id")
            )
            labelled = cells.join(hub_components, "doc_id", "left")
            labelled = labelled.withColumn("label", coalesce("component", "label"))
            cells = stage(labelled.drop("component"), "cells")
        new_edges = self._verified(self._narrowed(cells), spanning=True)
        components = _find_connected_components(
            edges.unionByName(new_edges.select(edges.columns))
        )
        component_stats = components.groupBy("component").agg(
            F.min("doc_id").alias("least"), count("*").alias("members")
        )
        assignments = lookup(
            components, component_stats, ["component"], counts="members"
        )
        return self._profiles.join(assignments, "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(least, doc_id) AS component_id"
        )

    def _narrowed(self, cells: DataFrame) -> DataFrame:
        """Build tiles containing only the documents that pass the count-vector filter."""
        points = self._profiles.select("doc_id", "point")
        tiles = search_tiles(cells, points, self._similarity, self._slice_weight)
        tiles = tiles.join(points, "doc_id")
        clusters = map_groups(
            tiles.select("tile", "side", "doc_id", "label", "whole", "point"),
            functools.partial(_cluster_tile, self._similarity),
            "origin bigint, first_id bigint, doc_id bigint, size bigint, label bigint",
            ["side", "doc_id"],
        )
        cells = clusters.selectExpr(
            "xxhash64(origin, first_id) AS cell", "doc_id", "size", "label"
        )
        return build_grid_tiles(stage(cells.distinct(), "clusters"), self._slice_weight)

    def _verified(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        with_texts = join_narrow_table(self._texts, tiles, "doc_id", "inner")
        return map_groups(
            with_texts.select("tile", "side", "doc_id", "label", "text"),
            functools.partial(_verify_tile, self._similarity, spanning),
            _LINKS_SCHEMA,
            ["side", "doc_id"],
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Null and duplicate ids are removed first. Documents without words form singleton groups.
    """
    docs = deduplicate_by_id(docs)
    duplicates = JaccardJoin(docs, similarity).groups().filter("doc_id != component_id")
    return join_narrow_table(docs, duplicates.select("doc_id"), "doc_id", "left_anti")


def _copies(profiles: DataFrame) -> DataFrame:
    digest_counts = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("holders")
    )
    duplicate_digests = stage(digest_counts.filter("holders > 1"), "repeated_sets")
    matched = lookup(
        profiles.select("doc_id", "digest"),
        duplicate_digests,
        ["digest"],
        "inner",
        counts="holders",
    )
    return stage(
        matched.filter("doc_id != other_id").select("doc_id", "other_id"), "copies"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.selectExpr("doc_id AS id", "other_id"))
    return stage(components.withColumnRenamed("id", "doc_id"), "components")


def _cluster_tile(
    similarity: Similarity, tile: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the clusters formed by a tile's candidate pairs, without emitting the pairs.

    When a tile covers a whole cell, clusters are keyed by their first document only, so that they
    merge when the same near duplicates appear in several cells.
    """
    sides, doc_ids, initial_labels, is_whole_cell, packed = zip(*rows)
    points = unpack_counts(packed, NUM_GROUPS)
    labels = np.array(initial_labels)
    for query, member in _find_candidate_pairs(points, sides, labels, similarity):
        labels[labels == labels[member]] = labels[query]
    for label in set(labels[labels != initial_labels].tolist()):
        members = np.flatnonzero(labels == label).tolist()
        cluster_key = 0 if is_whole_cell[0] else tile, doc_ids[members[0]]
        for member in members:
            yield *cluster_key, doc_ids[member], int(
                points[member].sum()
            ), initial_labels[member]


def _verify_tile(
    similarity: Similarity, spanning: bool, _tile: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield a tile's verified matches, or only a spanning forest of them if ``spanning`` is set.

    The full shingle sets are available here, so larger ones use more groups to keep the bound tight.
    """
    sides, doc_ids, initial_labels, texts = zip(*rows)
    shingle_sets = [similarity.shingles(text) for text in texts]
    labels = np.array(initial_labels)
    mean_size = sum(map(len, shingle_sets)) // len(shingle_sets)
    num_groups = min(max(NUM_GROUPS, 2 ** (mean_size // 2).bit_length()), _MAX_GROUPS)
    points = np.array([count_vector(shingles, num_groups) for shingles in shingle_sets])
    for query, member in _find_candidate_pairs(points, sides, labels, similarity):
        overlap = len(
            np.intersect1d(
                shingle_sets[query], shingle_sets[member], assume_unique=True
            )
        )
        union = len(shingle_sets[query]) + len(shingle_sets[member]) - overlap
        if similarity.reached(overlap, union):
            yield *sorted((doc_ids[query], doc_ids[member])), overlap, union
            if spanning:
                labels[labels == labels[member]] = labels[query]


def _find_candidate_pairs(
    points: np.ndarray, sides: Sequence[int], labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    indices = np.arange(len(sides))
    tree = CountTree(points, indices[sides.count(-1) :], similarity)
    return tree.candidates(indices[: len(sides) - sides.count(1)], labels)
