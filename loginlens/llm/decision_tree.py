"""A binary decision tree classifier for small datasets, using Gini impurity to choose splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """Tree node. Rows with ``feature`` <= ``threshold`` go ``below``; leaves only have a label."""

    label: bool
    feature: int = 0
    threshold: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> Tree:
        """Fit a tree. Split ties go to the first feature; tied or empty leaves predict True."""
        label = bool(2 * labels.sum() >= len(labels))
        if max_depth == 0 or labels.all() or not labels.any():
            return cls(label)
        splits = [
            (
                _impurity(labels[is_below]) + _impurity(labels[~is_below]),
                feature,
                threshold,
            )
            for feature, column in enumerate(rows.T)
            for threshold in _midpoints(column)
            if min_leaf
            <= (is_below := column <= threshold).sum()
            <= len(labels) - min_leaf
        ]
        if not splits:
            return cls(label)
        _, feature, threshold = min(splits)
        is_below = rows[:, feature] <= threshold
        children = [
            cls.fit(rows[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_below, ~is_below)
        ]
        if children[0] == children[1]:
            return children[0]
        return cls(label, feature, threshold, *children)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the label of each row."""
        labels = np.full(len(rows), self.label)
        if self.below and len(rows):
            is_below = rows[:, self.feature] <= self.threshold
            labels[is_below] = self.below.predict(rows[is_below])
            labels[~is_below] = self.above.predict(rows[~is_below])
        return labels


def _midpoints(column: np.ndarray) -> list[float]:
    values = np.unique(column)
    return ((values[1:] + values[:-1]) / 2).tolist()


def _impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean())
