"""A balanced kd-tree for incremental nearest-neighbour search over low-dimensional points within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdCells:
    """Partitions space into 2 ** depth cells by recursively splitting at the median of the highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        # Nodes use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1.
        self.count, self._depth = 2**depth, depth
        self._axis, self._border = np.zeros(self.count, int), np.zeros(self.count)
        low = np.full((2 * self.count, points.shape[1]), -np.inf)
        high = -low
        points_by_node = {1: points}
        for node in range(1, self.count):
            subset = points_by_node.pop(node)
            axis = subset.var(axis=0).argmax() if len(subset) else 0
            split_value = (
                np.median(subset[:, axis])
                if len(subset)
                else np.clip(0, low[node, axis], high[node, axis])
            )
            self._axis[node], self._border[node] = axis, split_value
            left, right = 2 * node, 2 * node + 1
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = split_value
            right_mask = subset[:, axis] > split_value
            points_by_node[left], points_by_node[right] = (
                subset[~right_mask],
                subset[right_mask],
            )
        self._low, self._high = low[self.count :], high[self.count :]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        node = np.ones(len(points), int)
        for _ in range(self._depth):
            node = 2 * node + (
                points[np.arange(len(points)), self._axis[node]] > self._border[node]
            )
        return node - self.count

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from `point` to each cell."""
        return np.square(np.clip(point, self._low, self._high) - point).sum(axis=1)


class KdTree:
    """Indexes points in `KdCells`, with roughly `leaf_size` points per leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        self._points = points
        self._cells = KdCells(points, (len(points) // leaf_size).bit_length())
        leaf_ids = self._cells.locate(points)
        sizes = np.bincount(leaf_ids, minlength=self._cells.count)
        self._members = np.split(
            np.argsort(leaf_ids, kind="stable"), np.cumsum(sizes)[:-1]
        )

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield batches of neighbours at increasing distance from `point`.

        Each batch is (point indices, squared distances, lower bound on the squared distances in later batches).
        Leaves are visited nearest first, doubling the number per batch. A point is deferred until no unvisited leaf
        is closer than it.
        """
        bounds = self._cells.squared_distances(point)
        leaves = np.argsort(bounds, kind="stable")
        pending, n_visited = np.empty(0, int), 0
        while n_visited < len(leaves):
            pending = np.concatenate(
                [
                    pending,
                    *(self._members[i] for i in leaves[n_visited : 2 * n_visited + 4]),
                ]
            )
            n_visited = 2 * n_visited + 4
            lower_bound = (
                bounds[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            )
            distances = np.square(self._points[pending] - point).sum(axis=1)
            ready_mask = distances <= lower_bound
            yield pending[ready_mask], distances[ready_mask], lower_bound
            pending = pending[~ready_mask]
