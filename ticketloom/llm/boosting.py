"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a single SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ticketloom.llm.arrays import sigmoid

LEAF_L2_PENALTY = 1.0
MIN_GAIN = 0.2


class Split(NamedTuple):
    """An internal tree node. Rows whose ``feature`` is at most ``limit`` go to ``low``. Leaves are plain floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list:
    """Fit trees by Newton boosting on logistic loss (Friedman, 2001). Features must be small non-negative integers."""
    margins, ensemble = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(ensemble[-1], features)
    return ensemble


def predict_margins(trees: Sequence, features: np.ndarray) -> np.ndarray:
    """Return each row's raw margin, the sum of all tree outputs."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def margin_sql(trees: Sequence, feature_cols: Sequence[str]) -> str:
    """Return the SQL equivalent of ``predict_margins``. Summing with ``aggregate`` avoids oversized codegen methods."""

    def to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"IF({feature_cols[node.feature]} <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities, using soft targets (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + LEAF_L2_PENALTY) + MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if max_depth and len(features) else ()):
        low_residual = np.bincount(column, residuals).cumsum()
        low_hessian = np.bincount(column, hessians).cumsum()
        scores = low_residual**2 / (low_hessian + LEAF_L2_PENALTY) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + LEAF_L2_PENALTY)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + LEAF_L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_low = features[:, node.feature] <= node.limit
    return np.where(
        is_low, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
