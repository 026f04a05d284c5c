"""A k-d tree over vectors of small counts, with vectorized level-by-level build and search."""

from dataclasses import dataclass

import numpy as np

from ticketmill.llm.ragged import lengths_to_offsets, concat_ranges, row_indices

_LEAF = -1


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Node ``n`` holds ``sizes[n]`` points, whose indices start at ``order[starts[n]]``. Points with a
    value of at most ``limits[n]`` on axis ``axes[n]`` belong to the left child, ``lower[n]``, and
    the rest belong to the right child, ``lower[n] + 1``.
    """

    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    axes: np.ndarray
    limits: np.ndarray
    lower: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by recursively splitting at the mean of the highest-variance axis.

        Requires at least one point. Duplicate points stay in one leaf, even beyond ``leaf_size``.
        """
        order = np.arange(len(points))
        levels = []
        num_nodes = 1
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            positions = concat_ranges(starts, sizes)
            node_indices = row_indices(sizes)
            node_points = points[order[positions]]
            offsets = lengths_to_offsets(sizes)[:-1]
            sums = np.add.reduceat(node_points, offsets, dtype=np.int64)
            sum_squares = np.add.reduceat(
                np.square(node_points, dtype=np.float32), offsets
            )
            axes = (sum_squares - sums * (sums / sizes[:, None])).argmax(axis=1)
            thresholds = sums[np.arange(len(axes)), axes] // sizes
            is_right = (
                node_points[np.arange(len(node_points)), axes[node_indices]]
                > thresholds[node_indices]
            )
            order[positions] = order[
                positions[np.argsort(2 * node_indices + is_right, kind="stable")]
            ]

            left_sizes = sizes - np.add.reduceat(is_right, offsets, dtype=np.int64)
            should_split = (sizes > leaf_size) & (left_sizes < sizes)
            left_children = num_nodes + 2 * lengths_to_offsets(should_split)[:-1]
            levels.append(
                (
                    starts,
                    sizes,
                    np.where(should_split, axes, _LEAF),
                    thresholds,
                    left_children,
                )
            )
            starts = np.column_stack([starts, starts + left_sizes])[
                should_split
            ].ravel()
            sizes = np.column_stack([left_sizes, sizes - left_sizes])[
                should_split
            ].ravel()
            num_nodes += len(starts)
        return cls(
            order, *(np.concatenate(column).astype(np.int32) for column in zip(*levels))
        )

    def leaves(
        self, queries: np.ndarray, down: int, up: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs where the leaf's bounding box is in range of the query.

        A box is in range if it is reachable with at most ``down`` decrements and ``up`` increments
        (each 0 or 1), each changing one count by one. Bounding the two directions separately prunes
        more boxes than bounding their sum, which is the L1 distance.
        """
        rows = np.arange(len(queries), dtype=np.int32)
        nodes, down_budget, up_budget = (
            np.full(len(rows), value, np.int32) for value in (0, down, up)
        )
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            axes = self.axes[nodes]
            is_internal = axes != _LEAF
            matches.append((rows[~is_internal], nodes[~is_internal]))
            delta = queries[rows, axes] - self.limits[nodes]
            (left,) = (is_internal & (delta <= down_budget)).nonzero()
            (right,) = (is_internal & (delta + up_budget > 0)).nonzero()
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate(
                [self.lower[nodes[left]], self.lower[nodes[right]] + 1]
            )
            down_budget = np.concatenate(
                [down_budget[left] - delta[left].clip(0), down_budget[right]]
            )
            up_budget = np.concatenate(
                [up_budget[left], up_budget[right] - (1 - delta[right]).clip(0)]
            )
        rows, leaves = map(np.concatenate, zip(*matches))
        return rows, leaves

    def candidates(
        self, queries: np.ndarray, down: int, up: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, point) index pairs for all points in each query's matching ``leaves``."""
        rows, leaves = self.leaves(queries, down, up)
        sizes = self.sizes[leaves]
        return (
            np.repeat(rows, sizes),
            self.order[concat_ranges(self.starts[leaves], sizes)],
        )
