"""An R-tree over count vectors.

Within a group, two sets share at most the smaller of their shingle counts, so the sum of the
element-wise minima bounds their overlap. A box's upper corner bounds it for all points inside
(Zhang et al., "A transformation-based framework for KNN set similarity search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from askloom.llm.jaccard.shingles import Similarity

LEAF_SIZE = 16
FANOUT = 4


class _Node(NamedTuple):
    members: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    children: list[_Node]


class CountTree:
    """A bulk-loaded R-tree over the rows of ``points`` selected by ``members``."""

    def __init__(
        self, points: np.ndarray, members: np.ndarray, similarity: Similarity
    ) -> None:
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64)
        self._similarity = similarity
        self._members = members
        self._leaf_size = min(max(len(members) // FANOUT, 2), LEAF_SIZE)
        self._children = self._split(members)

    def candidates(
        self, queries: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield row index pairs with query < member whose similarity bound meets the threshold.

        Rows with the same label are skipped. The caller may merge labels while iterating, which
        prunes most pairs in a cluster of near duplicates.
        """
        return self._search(self._members, self._children, queries, labels)

    def _split(self, members: np.ndarray) -> list[_Node]:
        """Split points evenly into child nodes along the size or count axis of widest range."""
        if len(members) <= self._leaf_size:
            return []
        axes = np.column_stack([self._sizes[members], self._points[members]])
        ordered = members[
            np.argsort(axes[:, np.ptp(axes, axis=0).argmax()], stable=True)
        ]
        chunks = np.array_split(
            ordered, min(FANOUT, -(-len(members) // self._leaf_size))
        )
        return [
            _Node(
                chunk,
                self._points[chunk].min(0),
                self._points[chunk].max(0),
                self._split(chunk),
            )
            for chunk in chunks
        ]

    def _search(
        self,
        members: np.ndarray,
        children: list[_Node],
        queries: np.ndarray,
        labels: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        if not children:
            yield from self._pairs(queries, members, labels)
        for node in children:
            if len(node_queries := self._near(node, queries, labels)):
                yield from self._search(
                    node.members, node.children, node_queries, labels
                )

    def _near(self, node: _Node, queries: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the queries that could match a point in the node's bounding box."""
        node_labels = labels[node.members]
        sizes = self._sizes[node.members]
        if node_labels.min() == node_labels.max():
            queries = queries[labels[queries] != node_labels[0]]
        points = self._points[queries]
        overlap = (
            np.minimum(points, node.upper)
            .sum(axis=1, dtype=np.int64)
            .clip(max=sizes.max())
        )
        union = np.maximum(points, node.lower).sum(axis=1, dtype=np.int64)
        union = np.maximum(union, self._sizes[queries] + sizes.min() - overlap)
        return queries[self._similarity.reached(overlap, union)]

    def _pairs(
        self, queries: np.ndarray, members: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        query_col = queries[:, None]
        rows, cols = np.nonzero(
            (query_col < members) & (labels[query_col] != labels[members])
        )
        left, right = queries[rows], members[cols]
        overlap = np.minimum(self._points[left], self._points[right]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = self._similarity.reached(
            overlap, self._sizes[left] + self._sizes[right] - overlap
        )
        for query, member in zip(
            left[is_candidate].tolist(), right[is_candidate].tolist()
        ):
            if labels[query] != labels[member]:
                yield query, member
