"""Spatial partitioning into boxes with roughly equal point counts, regardless of how the points are clustered."""

from collections import deque
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1


@dataclass(frozen=True)
class SpacePartition:
    """A k-d tree stored as arrays indexed by node. Its leaves are boxes that together cover the whole space."""

    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> "SpacePartition":
        """Build the tree, splitting until each leaf has at most ``leaf_size`` points or only identical points."""
        unbounded = np.full(points.shape[1], np.inf)
        queue = deque([(points, -unbounded, unbounded)])
        nodes = []
        while queue:
            node_points, low, high = queue.popleft()
            if len(node_points) <= leaf_size or (node_points == node_points[0]).all():
                nodes.append((low, high, 0, NO_CHILD))
                continue
            axis, split_value = _find_balanced_split(node_points)
            nodes.append((low, high, axis, len(nodes) + len(queue) + 1))
            axis_mask = np.arange(len(low)) == axis
            left_mask = node_points[:, axis] < split_value
            queue.append(
                (node_points[left_mask], low, np.where(axis_mask, split_value, high))
            )
            queue.append(
                (node_points[~left_mask], np.where(axis_mask, split_value, low), high)
            )
        return cls(*map(np.array, zip(*nodes)))

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf box containing each point."""
        node_idx = np.zeros(len(points), dtype=np.int64)
        while (
            active_idx := np.flatnonzero(self.first_child[node_idx] != NO_CHILD)
        ).size:
            child_idx = self.first_child[node_idx[active_idx]]
            axis = self.axis[node_idx[active_idx]]
            node_idx[active_idx] = child_idx + (
                points[active_idx, axis] >= self.high[child_idx, axis]
            )
        return node_idx

    def boxes_near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all boxes within each point's radius, returned as parallel arrays of point and box indexes."""
        point_idx = np.arange(len(points))
        node_idx = np.zeros(len(points), dtype=np.int64)
        while (is_internal := self.first_child[node_idx] != NO_CHILD).any():
            query_idx = np.repeat(point_idx[is_internal], 2)
            child_idx = (self.first_child[node_idx[is_internal], None] + [0, 1]).ravel()
            offset = points[query_idx] - np.clip(
                points[query_idx], self.low[child_idx], self.high[child_idx]
            )
            within_radius = np.linalg.norm(offset, axis=1) <= radius[query_idx]
            point_idx = np.concatenate(
                [point_idx[~is_internal], query_idx[within_radius]]
            )
            node_idx = np.concatenate(
                [node_idx[~is_internal], child_idx[within_radius]]
            )
        return point_idx, node_idx


def _find_balanced_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis with the largest spread and the value that splits the points most evenly along it."""
    axis = int(np.abs(points - np.median(points, axis=0)).sum(axis=0).argmax())
    values, left_counts = np.unique(np.sort(points[:, axis]), return_index=True)
    return axis, values[1:][np.abs(left_counts[1:] - len(points) / 2).argmin()]
