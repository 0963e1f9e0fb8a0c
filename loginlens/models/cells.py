"""A k-d tree for partitioning points across tasks and pruning the search within each task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from loginlens.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

_LEAF = -1
_SITES_PER_COMPARISON = 256
_QUERIES_PER_STEP = 4_096


@dataclass(frozen=True)
class KDTree:
    """An array-backed k-d tree whose leaves are called cells.

    Each node routes points above ``cut`` on ``axis`` to ``child + 1`` and the rest to ``child``.
    :meth:`boxed` computes each node's bounding box (``low``, ``high``).
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def over(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree by splitting near the median of the highest-variance axis.

        Splitting stops when a cell has at most ``leaf_size`` points or they are all identical.
        """
        groups, nodes = [points], []
        for index, rows in enumerate(groups):
            groups[index] = None
            if len(rows) <= leaf_size or (rows == rows[0]).all():
                nodes.append((_LEAF, 0.0, 0))
                continue
            axis = (rows - rows[0]).var(axis=0).argmax()
            values, counts = np.unique(rows[:, axis], return_counts=True)
            threshold = values[np.abs(counts.cumsum()[:-1] - len(rows) / 2).argmin()]
            nodes.append((axis, threshold, len(groups)))
            groups += [
                rows[rows[:, axis] <= threshold],
                rows[rows[:, axis] > threshold],
            ]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def is_split(self) -> bool:
        """Whether there is more than one cell."""
        return len(self.axis) > 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        node = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.axis[node] != _LEAF)):
            parent = node[active]
            node[active] = self.child[parent] + (
                points[active, self.axis[parent]] > self.cut[parent]
            )
        return node

    def boxed(self, cells: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> KDTree:
        """Return a copy with bounding boxes built from the given bounds. ``cells`` may repeat."""
        low = np.full((len(self.axis), lows.shape[1]), np.inf)
        high = -low
        np.minimum.at(low, cells, lows)
        np.maximum.at(high, cells, highs)
        for node in np.flatnonzero(self.axis != _LEAF)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def others_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every cell closer than its radius, excluding its own."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        matches = []
        while len(rows):
            axis_gaps = np.maximum(
                self.low[node] - points[rows], points[rows] - self.high[node]
            )
            is_near = np.linalg.norm(axis_gaps.clip(min=0), axis=1) < radii[rows]
            is_leaf = self.axis[node] == _LEAF
            matches.append((rows[is_near & is_leaf], node[is_near & is_leaf]))
            rows = rows[is_near & ~is_leaf]
            left_child = self.child[node[is_near & ~is_leaf]]
            rows = np.tile(rows, 2)
            node = np.concatenate([left_child, left_child + 1])
        rows, cells = map(np.concatenate, zip(*matches))
        is_other = cells != self.home(points)[rows]
        return rows[is_other], cells[is_other]


def find_nearest_sites(
    queries: np.ndarray, radii: np.ndarray, sites: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest sites (reference points).

    Sites beyond a query's radius may be omitted. Brute-force search is limited to small cells.
    """
    tree = KDTree.over(sites, _SITES_PER_COMPARISON)
    site_cells = tree.home(sites)
    tree = tree.boxed(site_cells, sites, sites)
    sites_by_cell = dict(_group_by_key(np.arange(len(sites)), site_cells))
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros(distances.shape, np.int64)

    def update_nearest(query_ids: np.ndarray, cell_ids: np.ndarray) -> None:
        for cell, rows in _group_by_key(query_ids, cell_ids):
            site_ids = sites_by_cell[cell]
            sq_dists = np.zeros((len(rows), len(site_ids)))
            for query_axis, site_axis in zip(queries[rows].T, sites[site_ids].T):
                sq_dists += (query_axis[:, None] - site_axis) ** 2
            merged_dists = np.hstack([distances[rows], np.sqrt(sq_dists)])
            merged_indices = np.hstack(
                [indices[rows], np.broadcast_to(site_ids, sq_dists.shape)]
            )
            top_k = merged_dists.argsort(axis=1, kind="stable")[:, :k]
            distances[rows] = np.take_along_axis(merged_dists, top_k, axis=1)
            indices[rows] = np.take_along_axis(merged_indices, top_k, axis=1)

    query_cells = tree.home(queries)
    query_order = query_cells.argsort(kind="stable")
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        batch = query_order[start : start + _QUERIES_PER_STEP]
        update_nearest(batch, query_cells[batch])
        search_radii = np.minimum(radii[batch], distances[batch, -1])
        rows, nearby_cells = tree.others_within(queries[batch], search_radii)
        update_nearest(batch[rows], nearby_cells)
    return distances, indices


def _group_by_key(
    items: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = keys.argsort(kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys, np.split(items[order], starts[1:]))
