"""Decision trees as flat arrays, shared by the boosted models and the isolation forest."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields, replace

import numpy as np

from loginlens.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Sentinel threshold for a node that does not split: every sample goes left.
NO_SPLIT = float(np.finfo(np.float64).max)

# A per-sample feature lookup at one level costs as much as this many whole-column comparisons.
_COMPARISONS_PER_LOOKUP = 20


def level_slice(level: int) -> slice:
    """Return the slice of node indices at ``level``. The root is level 0."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


@dataclass(frozen=True)
class Trees:
    """An ensemble of complete binary trees of equal depth, one per row of each array.

    Node ``i`` routes a sample to node ``2i + 2`` if its ``feature`` exceeds the ``threshold``, and
    otherwise to ``2i + 1``. Each leaf has a ``value`` and the training ``weight`` that reached it.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> Trees:
        """Allocate untrained trees with no splits."""
        node_shape = (n_trees, 2**depth - 1)
        leaf_shape = (n_trees, 2**depth)
        return cls(
            np.zeros(node_shape, np.int64),
            np.full(node_shape, NO_SPLIT),
            np.zeros(leaf_shape),
            np.zeros(leaf_shape),
        )

    def __len__(self) -> int:
        return len(self.value)

    def __getitem__(self, index: slice) -> Trees:
        return Trees(*(getattr(self, field.name)[index] for field in fields(self)))

    @property
    def depth(self) -> int:
        """The number of split levels in each tree."""
        return self.value.shape[1].bit_length() - 1

    def descend(self, tree_idx: int, columns: np.ndarray, levels: int) -> np.ndarray:
        """Return each sample's node index after ``levels`` splits, relative to that level's start.

        ``columns`` holds one contiguous row per feature.
        """
        n_samples = columns.shape[1]
        flat_values = columns.ravel()
        sample_idx = np.arange(n_samples)
        offsets = self.feature[tree_idx] * n_samples
        thresholds = self.threshold[tree_idx]
        node = np.zeros(n_samples, np.intp)
        for _ in range(levels):
            goes_right = flat_values.take(
                offsets.take(node) + sample_idx
            ) > thresholds.take(node)
            node = 2 * node + 1 + goes_right
        return node - level_slice(levels).start

    def totals(self, columns: np.ndarray, n_outputs: int = 1) -> np.ndarray:
        """Sum the leaf values per output and sample. Trees are assigned to outputs round-robin."""
        totals = np.zeros((n_outputs, columns.shape[1]))
        if totals.size:
            router = Router(columns)
            for tree_idx, values in enumerate(self.value):
                totals[tree_idx % n_outputs] += values.take(
                    router.places(self, tree_idx, self.depth)
                )
        return totals

    def predict(self, samples: np.ndarray, n_outputs: int = 1) -> np.ndarray:
        """Compute :meth:`totals` for a matrix with one row per sample.

        Each value is first binned by the number of thresholds it exceeds. Bin indices fit in one
        or two bytes, which speeds up comparisons without changing the result.
        """
        ranks = np.zeros(self.threshold.shape)
        columns = np.zeros(samples.T.shape, np.intp)
        for feature, values in enumerate(samples.T):
            node_mask = self.feature == feature
            thresholds, ranks[node_mask] = np.unique(
                self.threshold[node_mask], return_inverse=True
            )
            columns[feature] = np.where(
                np.isnan(values), 0, thresholds.searchsorted(values)
            )
        downcast_columns = columns.astype(np.min_scalar_type(columns.max(initial=0)))
        return replace(self, threshold=ranks).totals(downcast_columns, n_outputs)

    def to_document(self) -> dict[str, list]:
        """Serialize the trees to a dict of lists."""
        return {
            field.name: getattr(self, field.name).tolist() for field in fields(self)
        }

    @classmethod
    def from_document(cls, document: dict[str, list]) -> Trees:
        """Deserialize trees from the output of :meth:`to_document`."""
        return cls(**{name: np.array(values) for name, values in document.items()})


class Router:
    """Routes a batch of samples through trees. ``columns`` has one contiguous row per feature."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        # NaNs go left, so they must propagate to the minimum but be ignored by the maximum.
        self.low = columns.min(axis=1).tolist()
        self.high = np.fmax.reduce(columns, axis=1).tolist()

    def places(self, trees: Trees, tree_idx: int, level: int) -> np.ndarray:
        """Return the result of :meth:`Trees.descend`, several times faster if there are few splits.

        Each node compares a whole column at once, and unreachable branches are skipped.
        """
        first_node = level_slice(level).start
        index_type = np.min_scalar_type(2**level - 1).type
        features = trees.feature[tree_idx].tolist()
        thresholds = trees.threshold[tree_idx].tolist()
        may_go_right = trees.threshold[tree_idx] < np.take(
            self.high, trees.feature[tree_idx]
        )
        if may_go_right[:first_node].sum() > level * _COMPARISONS_PER_LOOKUP:
            return trees.descend(tree_idx, self.columns, level)
        cast_threshold = math.floor if self.columns.dtype.kind in "iu" else np.float64

        def traverse(node: int) -> np.ndarray:
            if node >= first_node:
                return index_type(node - first_node)
            feature = features[node]
            threshold = thresholds[node]
            if self.low[feature] > threshold:
                return traverse(2 * node + 2)
            left = traverse(2 * node + 1)
            if not self.high[feature] > threshold:
                return left
            goes_right = (self.columns[feature] > cast_threshold(threshold)).view(
                np.uint8
            )
            if 2 * node + 1 >= first_node:
                return left + goes_right
            return left + goes_right * (traverse(2 * node + 2) - left)

        return np.broadcast_to(traverse(0), self.columns.shape[1])
