"""Compute packing patterns and their repeat counts from a histogram of piece lengths (based on Krell et al., 2021).

The problem size depends only on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# Covers all patterns up to a capacity of about 2,400 tokens. Above that, only every n-th three-piece pattern is used.
MAX_PATTERNS = 500_000
PATTERNS_KEPT_PER_LENGTH = 12
COARSE_STEPS, FINE_STEPS = 60, 600


class Pattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of sequences (``repeats``) that use it."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> tuple[list[Pattern], list[Pattern]]:
    """Return the fitted and residual patterns, which together use exactly ``histogram[n]`` pieces of length n.

    The histogram's last index is the sequence capacity. Patterns of up to three pieces that fill a sequence exactly
    are enumerated, and their repeat counts are fitted to the histogram by non-negative least squares and rounded.
    Pieces that remain after rounding are packed with best-fit decreasing.
    """
    patterns = exact_patterns(histogram)
    repeats = fit_repeats(patterns, histogram, np.ones(len(patterns)), COARSE_STEPS)
    # Sparsify the dense solution: fewer patterns with higher repeat counts reduce the rounding error.
    quantization_step = max(
        1.0, repeats.sum() / (PATTERNS_KEPT_PER_LENGTH * len(histogram))
    )
    sparse_repeats = _round_with_carry(repeats / quantization_step) * quantization_step
    patterns = patterns[sparse_repeats > 0]
    repeats = fit_repeats(
        patterns, histogram, sparse_repeats[sparse_repeats > 0], FINE_STEPS
    )

    remaining = histogram.tolist()
    fitted_patterns = []
    for index in np.argsort(-repeats, kind="stable"):
        lengths = tuple(length for length in patterns[index].tolist() if length)
        if count := min(
            round(repeats[index]),
            *(remaining[length] // lengths.count(length) for length in lengths),
        ):
            fitted_patterns.append(Pattern(lengths, count))
            for length in lengths:
                remaining[length] -= count
    return fitted_patterns, best_fit_decreasing(remaining)


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate descending triples of observed lengths that sum to the capacity. 0 marks an unused slot."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    stride = capacity**2 // 12 // MAX_PATTERNS + 1
    patterns = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(is_present[1:]) + 1:
        remaining = capacity - first
        third = np.arange(max(0, remaining - first), remaining // 2 + 1)
        third = third[
            is_present[third]
            & is_present[remaining - third]
            & ((third == 0) | ((third + 2 * first) % stride == 0))
        ]
        patterns.append(
            np.column_stack([np.full(len(third), first), remaining - third, third])
        )
    return np.concatenate(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, repeats: np.ndarray, steps: int
) -> np.ndarray:
    """Fit repeat counts by non-negative least squares with multiplicative updates (Lee and Seung, 2001).

    The initial ``repeats`` must be positive. Each length's squared error is weighted by ``length**2 / count``, because
    short leftover pieces are easy to pack afterwards and long ones are not.
    """
    weights = np.arange(len(histogram)) ** 2 / np.maximum(histogram, 1)
    columns = np.ascontiguousarray(patterns.T)
    weighted_target = (weights * histogram)[columns].sum(axis=0)
    for _ in range(steps):
        fitted_counts = sum(
            np.bincount(column, repeats, len(histogram)) for column in columns
        )
        repeats = (
            repeats
            * weighted_target
            / np.maximum((weights * fitted_counts)[columns].sum(axis=0), 1e-300)
        )
    return repeats


def best_fit_decreasing(histogram: list[int]) -> list[Pattern]:
    """Run best-fit decreasing bin packing on a histogram, filling sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, (lengths, num_available) = (
                bins.pop(index) if index < len(bins) else (capacity, ((), remaining))
            )
            pieces_per_bin = min(free_space // length, remaining)
            num_filled = min(num_available, remaining // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    Pattern(lengths + (length,) * pieces_per_bin, num_filled),
                ),
            )
            if lengths and num_available > num_filled:
                insort(bins, (free_space, Pattern(lengths, num_available - num_filled)))
            remaining -= pieces_per_bin * num_filled
    return [pattern for _, pattern in bins]


def _round_with_carry(values: np.ndarray) -> np.ndarray:
    """Round values, carrying each rounding error forward to preserve local sums."""
    return np.diff(np.floor(np.cumsum(values) + 0.5), prepend=0)
