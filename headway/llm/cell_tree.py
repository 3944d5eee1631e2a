"""The top levels of a k-d tree, used to spatially partition a table of points into leaf cells."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class CellTree:
    """A complete binary tree in which node n has children 2n + 1 and 2n + 2.

    `axes` and `cuts` hold each internal node's split axis and split value. After `with_boxes`, `lows` and `highs`
    hold every node's bounding box.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray | None = None
    highs: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> CellTree:
        """Fit a tree of the given `depth` to a sample, splitting each node at the median of its widest axis."""
        axes = np.zeros(2**depth - 1, int)
        split_values = np.zeros(2**depth - 1)
        points_by_node = {0: sample}
        for node in range(len(axes)):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = np.ptp(points, axis=0).argmax()
                split_values[node] = np.median(points[:, axes[node]])
            above_split = points[:, axes[node]] > split_values[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                points[~above_split],
                points[above_split],
            )
        return cls(axes, split_values)

    @property
    def cells(self) -> int:
        return len(self.axes) + 1

    @property
    def _depth(self) -> int:
        return len(self.axes).bit_length()

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the cell containing each point."""
        nodes = np.zeros(len(points), int)
        point_idx = np.arange(len(points))
        for _ in range(self._depth):
            nodes = (
                2 * nodes + 1 + (points[point_idx, self.axes[nodes]] > self.cuts[nodes])
            )
        return nodes - len(self.axes)

    def with_boxes(
        self, cells: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> CellTree:
        """Return a copy with bounding boxes for all nodes, merged bottom-up from those of the non-empty cells."""
        bounds = []
        for leaf_bounds, merge, fill_value in (
            (lows, np.minimum, np.inf),
            (highs, np.maximum, -np.inf),
        ):
            levels = [np.full((self.cells, leaf_bounds.shape[1]), fill_value)]
            levels[0][cells] = leaf_bounds
            for _ in range(self._depth):
                levels.append(merge(levels[-1][::2], levels[-1][1::2]))
            bounds.append(np.concatenate(levels[::-1]))
        return replace(self, lows=bounds[0], highs=bounds[1])

    def cells_near(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the non-empty cells whose bounding box is within each point's radius.

        Return parallel arrays of point indices and cell indices, in ascending order of point index.
        """
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        for level in range(self._depth + 1):
            if level:
                point_idx = np.repeat(point_idx, 2)
                nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            axis_dists = np.maximum(
                self.lows[nodes] - points[point_idx],
                points[point_idx] - self.highs[nodes],
            ).clip(0)
            squared_dists = (axis_dists**2).sum(axis=1)
            within_radius = np.isfinite(squared_dists) & (
                squared_dists <= squared_radii[point_idx]
            )
            point_idx = point_idx[within_radius]
            nodes = nodes[within_radius]
        return point_idx, nodes - len(self.axes)
