"""A small decision tree, trained using Gini impurity, for classifying numeric rows within tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts ``answer``, or a split node that routes values <= ``threshold`` to ``low``."""

    answer: bool
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def decide(self, row: Sequence[float]) -> bool:
        node = self
        while node.low is not None:
            node = node.low if row[node.feature] <= node.threshold else node.high
        return node.answer


def build_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
) -> Tree:
    """Fit a tree by splitting greedily while impurity decreases. Ties and empty input predict False."""
    prediction = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return Tree(prediction)
    splits = [_find_best_split(values, labels, min_leaf_rows) for values in rows.T]
    feature = min(range(len(splits)), key=lambda index: splits[index][0])
    impurity, threshold = splits[feature]
    if impurity >= _gini_impurity(labels.sum(), len(labels)):
        return Tree(prediction)
    is_left = rows[:, feature] <= threshold
    left, right = (
        build_tree(rows[mask], labels[mask], max_depth - 1, min_leaf_rows)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Tree(prediction, feature, threshold, left, right)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_counts = np.arange(1, len(values))
    right_counts = len(values) - left_counts
    impurity = _gini_impurity(cum_positives[:-1], left_counts)
    impurity += _gini_impurity(cum_positives[-1] - cum_positives[:-1], right_counts)
    impurity[
        (values[:-1] == values[1:])
        | (np.minimum(left_counts, right_counts) < min_leaf_rows)
    ] = np.inf
    best_idx = impurity.argmin()
    return impurity[best_idx], float(values[best_idx : best_idx + 2].mean())


def _gini_impurity(positive_count, row_count):
    return positive_count * (row_count - positive_count) / row_count
