"""Nearest-centroid search with adaptive distance bounds.

Based on Drake and Hamerly, "Accelerated k-means with adaptive distance bounds" (2012). Each point
keeps an upper bound on the distance to its assigned centroid, ascending lower bounds for the b next
closest, and one outer bound for all others. When centroids move, the bounds are relaxed by the
drift, and distances are recomputed only where the lower bound does not exceed the upper bound.

Bounds are rounded outwards and prune only on strict inequality. All other cases use exact integer
distances, so the assignments match those of an exhaustive search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Neighbours(NamedTuple):
    """Each point's assigned and b next closest centroids (``entries``), with b + 2 ``bounds``.

    The first is the upper bound and the last is the outer bound. Those in between are the lower
    bounds for the b next closest centroids.
    """

    entries: np.ndarray
    bounds: np.ndarray

    def narrowed(self, n_tracked: int) -> Neighbours:
        """Truncate to a smaller b. Bounds ascend, so the next one becomes the outer bound."""
        return Neighbours(
            self.entries[:, : n_tracked + 1], self.bounds[:, : n_tracked + 2]
        )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return exact squared distances along the last axis. The integer dtype must not overflow."""
    differences = points - centroids
    return (differences * differences).sum(axis=-1)


def search(points: np.ndarray, codebook: np.ndarray, n_tracked: int) -> Neighbours:
    """Compute nearest centroids and bounds by exhaustive search. Ties go to the lower index."""
    sq_dists = np.stack(
        [squared_distances(points, centroid) for centroid in codebook], axis=1
    )
    order = np.argsort(sq_dists, axis=1, stable=True)[:, : n_tracked + 2]
    bounds = np.full((len(points), n_tracked + 2), np.inf, np.float32)
    bounds[:, : order.shape[1]] = _squared_distances_to_bounds(
        np.take_along_axis(sq_dists, order, axis=1)
    )
    return Neighbours(order[:, : n_tracked + 1].astype(np.uint8), bounds)


def follow(
    points: np.ndarray, known: Neighbours, previous: np.ndarray, codebook: np.ndarray
) -> tuple[Neighbours, np.ndarray]:
    """Return the neighbours for an updated codebook and each point's count of failed lower bounds.

    If none fail, the point keeps its assignment. If all b + 1 fail, it gets an exhaustive search.
    """
    n_tracked = known.entries.shape[1] - 1
    centroid_ids = known.entries.copy()
    bounds = _relax_bounds(known, previous, codebook)
    recheck_rows = np.flatnonzero(bounds[:, 0] >= bounds[:, 1])
    assigned_sq_dists = squared_distances(
        points[recheck_rows], codebook[centroid_ids[recheck_rows, 0]]
    )
    bounds[recheck_rows, :1] = _squared_distances_to_bounds(assigned_sq_dists[:, None])
    n_failed = (bounds[:, 1:] <= bounds[:, :1]).sum(axis=1)
    for count in range(1, n_tracked + 1):
        rows = np.flatnonzero(n_failed == count)
        candidates = np.sort(centroid_ids[rows, : count + 1], axis=1)
        sq_dists = squared_distances(points[rows, None], codebook[candidates])
        order = np.argsort(sq_dists, axis=1, stable=True)
        centroid_ids[rows, : count + 1] = np.take_along_axis(candidates, order, axis=1)
        bounds[rows, : count + 1] = _squared_distances_to_bounds(
            np.take_along_axis(sq_dists, order, axis=1)
        )
    search_rows = np.flatnonzero(n_failed > n_tracked)
    centroid_ids[search_rows], bounds[search_rows] = search(
        points[search_rows], codebook, n_tracked
    )
    return Neighbours(centroid_ids, _enforce_monotonic_bounds(bounds)), n_failed


def _relax_bounds(
    known: Neighbours, previous: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    drift = _squared_distances_to_bounds(
        squared_distances(previous, codebook)[:, None]
    )[:, 0].astype(np.float64)
    slack = np.column_stack(
        [drift[known.entries], np.full(len(known.entries), drift.max())]
    )
    slack[:, 0] *= -1
    return _enforce_monotonic_bounds(_round_outwards(known.bounds - slack))


def _squared_distances_to_bounds(sq_dists: np.ndarray) -> np.ndarray:
    return _round_outwards(np.sqrt(sq_dists.astype(np.float64)))


def _round_outwards(bounds: np.ndarray) -> np.ndarray:
    """Cast to float32, rounding the first column up and the others down."""
    directions = np.where(np.arange(bounds.shape[1]) == 0, np.inf, -np.inf).astype(
        np.float32
    )
    return np.nextafter(bounds.astype(np.float32), directions)


def _enforce_monotonic_bounds(bounds: np.ndarray) -> np.ndarray:
    """Cap each lower bound at the minimum of the later ones, so it covers their centroids too."""
    bounds[:, 1:] = np.minimum.accumulate(bounds[:, :0:-1], axis=1)[:, ::-1]
    return bounds
