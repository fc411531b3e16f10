"""Choose a node's best split from its weighted class histograms."""

from collections.abc import Mapping, Set
from typing import NamedTuple

import numpy as np

# Up to this many categories, all subsets are evaluated. Above it, categories are sorted and split as ordered values.
MAX_EXHAUSTIVE_CATEGORIES = 5
# Smaller gains are rounding errors.
MIN_GAIN = 1e-14


class Split(NamedTuple):
    """A node split: the feature, its left bins, the impurity decrease, and the class counts on each side."""

    feature: int
    left_bins: list[int]
    gain: float
    left: list[int]
    right: list[int]


def gini(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of class weights along the last axis, or 1 where all weights are zero."""
    return 1 - (weights**2).sum(axis=-1) / np.maximum(
        weights.sum(axis=-1) ** 2, np.finfo(float).tiny
    )


def find_best_split(
    histograms: Mapping[int, np.ndarray],
    categorical: Set[int],
    class_weights: np.ndarray,
) -> Split | None:
    """Return the split that reduces impurity most, or None if no split does.

    ``histograms`` maps each candidate feature to its row counts by bin and class.
    """
    candidates, left_counts = [], []
    for feature, hist in histograms.items():
        if feature in categorical and len(hist) <= MAX_EXHAUSTIVE_CATEGORIES:
            subsets = (
                np.arange(1, 2 ** (len(hist) - 1))[:, None] >> np.arange(len(hist)) & 1
            )
            candidates += [(feature, np.flatnonzero(subset)) for subset in subsets]
            left_counts.append(subsets @ hist)
        else:
            order = (
                _sort_categories(hist * class_weights)
                if feature in categorical
                else np.arange(len(hist))
            )
            candidates += [
                (feature, order[:split_point]) for split_point in range(1, len(order))
            ]
            left_counts.append(hist[order[:-1]].cumsum(axis=0))
    if not candidates:
        return None
    total = next(iter(histograms.values())).sum(axis=0)
    left = np.concatenate(left_counts)
    weights = np.stack([left, total - left]) * class_weights
    gains = gini(total * class_weights) - (weights.sum(axis=-1) * gini(weights)).sum(
        axis=0
    ) / (total @ class_weights)
    gains[~weights.any(axis=-1).all(axis=0)] = 0
    best = gains.argmax()
    if gains[best] < MIN_GAIN:
        return None
    feature, left_bins = candidates[best]
    return Split(
        feature,
        sorted(left_bins.tolist()),
        gains[best],
        left[best].tolist(),
        (total - left[best]).tolist(),
    )


def _sort_categories(weights: np.ndarray) -> np.ndarray:
    """Sort the non-empty categories by positive class fraction for binary labels, and by impurity otherwise."""
    nonempty = np.flatnonzero(weights.any(axis=1))
    scores = (
        weights[nonempty, 1] / weights[nonempty].sum(axis=1)
        if weights.shape[1] == 2
        else gini(weights[nonempty])
    )
    return nonempty[np.argsort(scores, kind="stable")]
