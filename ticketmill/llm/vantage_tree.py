"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming radius.

Each node has a vantage point and a boundary. By the triangle inequality, a fingerprint at most
``boundary`` bits from the vantage point has no neighbour beyond ``boundary + radius``. The inner
branch contains all points up to that distance and the outer branch all points beyond the boundary,
so every matching pair is fully contained in a branch. No cross-branch comparisons are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 6
# A split saves no work if its larger branch holds more than this fraction of the points.
_MAX_BRANCH_FRACTION = 0.78
_DISTANCE_BATCH_SIZE = 2**21


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed tree. A node's children are ``inner`` and ``inner + 1``; -1 marks a leaf."""

    radius: int
    vantages: np.ndarray
    boundaries: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, radius: int, leaf_size: int) -> "VantageTree":
        """Split the points until each leaf holds at most ``leaf_size`` or cannot be split."""
        queue, nodes = [points], []
        for node_id, node_points in enumerate(queue):
            queue[node_id] = None
            if len(node_points) > leaf_size and (
                split := _find_best_split(node_points, radius)
            ):
                nodes.append((*split, len(queue)))
                queue += [
                    node_points[mask]
                    for mask in _split_masks(node_points, *split, radius)
                ]
            else:
                nodes.append((0, 0, -1))
        vantages, boundaries, inner = zip(*nodes)
        return cls(
            radius, np.array(vantages, np.uint64), np.array(boundaries), np.array(inner)
        )

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and their leaves. Also accepts unseen points."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        assignments = [(indices[:0], nodes[:0])]
        while len(indices):
            at_leaf = self.inner[nodes] < 0
            assignments.append((indices[at_leaf], nodes[at_leaf]))
            indices = indices[~at_leaf]
            nodes = nodes[~at_leaf]
            split = self.vantages[nodes], self.boundaries[nodes]
            inner_mask, outer_mask = _split_masks(points[indices], *split, self.radius)
            indices = np.concatenate([indices[inner_mask], indices[outer_mask]])
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )
        return tuple(map(np.concatenate, zip(*assignments)))


def find_pairs_within_radius(
    points: np.ndarray, radius: int, leaf_size: int = 384
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``radius``, in batches. Pairs may be duplicated."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(indices) > leaf_size and (
            split := _find_best_split(node_points, radius)
        ):
            stack += [
                indices[mask] for mask in _split_masks(node_points, *split, radius)
            ]
            continue
        batch_size = _DISTANCE_BATCH_SIZE // (len(indices) + 1) + 1
        for start in range(0, len(indices), batch_size):
            within_radius = (
                hamming_distances(
                    node_points[start : start + batch_size, None], node_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(
                np.flatnonzero(within_radius), within_radius.shape[1]
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _split_masks(
    points: np.ndarray, vantage, boundary, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = hamming_distances(points, vantage)
    return distances <= boundary + radius, distances > boundary


def _find_best_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the sampled vantage point and boundary that minimize the larger branch, or None."""
    candidates = []
    for vantage in points[:: len(points) // _NUM_VANTAGE_CANDIDATES + 1]:
        cumulative_counts = np.bincount(
            hamming_distances(points, vantage), minlength=65 + radius
        ).cumsum()
        max_branch_sizes = np.maximum(
            cumulative_counts[radius:], len(points) - cumulative_counts[:65]
        )
        candidates.append(
            (max_branch_sizes.min(), vantage, int(max_branch_sizes.argmin()))
        )
    branch_size, vantage, boundary = min(candidates)
    return (
        (vantage, boundary)
        if branch_size <= _MAX_BRANCH_FRACTION * len(points)
        else None
    )
