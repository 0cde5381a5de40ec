"""Nearest-centroid search with adaptive distance bounds (Drake and Hamerly, 2012).

Each point stores an upper bound on the distance to its nearest codebook centroid, its next b
closest centroids with ascending lower bounds, and one outer bound for all the others. When the
centroids move, the bounds are loosened using the triangle inequality, and only centroids whose
lower bound no longer exceeds the upper bound can have become the nearest. Bounds are integers
rounded outwards, and candidates they cannot prune are compared by exact squared distance, so the
result matches a brute-force search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Bounds are stored in 16 bits. An upper bound or drift this large prunes nothing.
MAX_DISTANCE = 2**16 - 1

# b is reduced to the number of bounds that sufficed for this fraction of the points that avoided
# a full scan.
_COVERAGE = 0.99


class Bounds(NamedTuple):
    """Per-point distance bounds.

    ``rivals`` holds the next closest centroids. ``lower`` has one column for each of them, followed
    by the outer bound.
    """

    nearest: np.ndarray
    upper: np.ndarray
    rivals: np.ndarray
    lower: np.ndarray


def upcast_for_distances(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast integer vectors to a dtype in which their squared distances cannot overflow."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in arrays
    )
    fits_int64 = 4 * max_abs**2 * arrays[0].shape[-1] < 2**63
    return [array.astype(np.int64 if fits_int64 else object) for array in arrays]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between corresponding vectors, along the last axis."""
    points, centroids = upcast_for_distances(points, centroids)
    return ((points - centroids) ** 2).sum(axis=-1)


def centroid_drift(old_centroids: np.ndarray, new_centroids: np.ndarray) -> np.ndarray:
    """Return an upper bound on the distance each centroid has moved."""
    return _rounded_sqrt(squared_distances(old_centroids, new_centroids), np.ceil)


def scan(points: np.ndarray, centroids: np.ndarray, num_tracked: int) -> Bounds:
    """Compute bounds with ``num_tracked`` runner-up centroids by scanning all centroids."""
    points, centroids = upcast_for_distances(points, centroids)
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    closest = np.argsort(sq_dists, axis=1, kind="stable")[:, : num_tracked + 2]
    sq_dists = np.take_along_axis(sq_dists, closest, axis=1)
    lower = np.full((len(points), num_tracked + 1), MAX_DISTANCE)
    lower[:, : sq_dists.shape[1] - 1] = _rounded_sqrt(sq_dists[:, 1:], np.floor)
    return Bounds(
        closest[:, 0],
        _rounded_sqrt(sq_dists[:, 0], np.ceil),
        closest[:, 1 : num_tracked + 1],
        lower,
    )


def update(
    points: np.ndarray,
    centroids: np.ndarray,
    drift: np.ndarray,
    previous: Bounds,
    num_tracked: int,
) -> tuple[Bounds, np.ndarray]:
    """Return the bounds updated for centroid ``drift``, and the number that failed per point.

    Only the first ``num_tracked`` runners-up are kept. If all ``num_tracked + 1`` bounds fail, every
    centroid is compared; otherwise only the runners-up before the first bound that holds.
    """
    nearest = previous.nearest.astype(int)
    runners_up = previous.rivals[:, :num_tracked].astype(int)
    slack = np.column_stack([drift[runners_up], np.full(len(points), drift.max())])
    lower = _suffix_minimum(np.maximum(previous.lower[:, : num_tracked + 1] - slack, 0))
    upper = previous.upper + drift[nearest]

    unpruned = np.flatnonzero(upper >= lower[:, 0])
    upper[unpruned] = _rounded_sqrt(
        squared_distances(points[unpruned], centroids[nearest[unpruned]]), np.ceil
    )
    num_failed = (lower <= upper[:, None]).sum(axis=1)

    for count in range(1, num_tracked + 1):
        rows = np.flatnonzero(num_failed == count)
        # Sort by index first so that the stable sort breaks ties in favour of the lower index.
        candidates = np.sort(
            np.column_stack([nearest[rows], runners_up[rows, :count]]), axis=1
        )
        sq_dists = squared_distances(points[rows, None], centroids[candidates])
        order = np.argsort(sq_dists, axis=1, kind="stable")
        candidates, sq_dists = (
            np.take_along_axis(array, order, 1) for array in (candidates, sq_dists)
        )
        nearest[rows], runners_up[rows, :count] = candidates[:, 0], candidates[:, 1:]
        upper[rows] = _rounded_sqrt(sq_dists[:, 0], np.ceil)
        lower[rows, :count] = _rounded_sqrt(sq_dists[:, 1:], np.floor)

    rows = np.flatnonzero(num_failed > num_tracked)
    nearest[rows], upper[rows], runners_up[rows], lower[rows] = scan(
        points[rows], centroids, num_tracked
    )
    return Bounds(nearest, upper, runners_up, _suffix_minimum(lower)), num_failed


def adapt_bound_count(num_tracked: int, failure_histogram: np.ndarray) -> int:
    """Choose how many runners-up to track from a histogram of failed bounds per point."""
    cumulative_counts = np.cumsum(failure_histogram[: num_tracked + 1])
    if not cumulative_counts[-1]:
        return num_tracked
    return max(
        int(np.searchsorted(cumulative_counts, _COVERAGE * cumulative_counts[-1])),
        min(num_tracked, 1),
    )


def _rounded_sqrt(sq_dists: np.ndarray, round_fn: np.ufunc) -> np.ndarray:
    return round_fn(
        np.sqrt(np.minimum(sq_dists, MAX_DISTANCE**2).astype(float))
    ).astype(np.int64)


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    """Take the suffix minimum of each row, so each bound also holds for all later centroids."""
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
