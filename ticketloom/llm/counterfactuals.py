"""Counterfactual sentence pairs that differ only in an identity term, and a classifier trained to score them alike."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ticketloom.llm.arrays import sigmoid

# Demographic identity terms. Terms on the same line can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic atheist",
    "christians muslims jews hindus buddhists sikhs catholics atheists",
    "gay lesbian bisexual straight queer transgender homosexual heterosexual",
    "black white asian african european hispanic latino arab indigenous",
    "american mexican chinese indian german french polish turkish nigerian",
    "americans mexicans indians germans africans europeans asians arabs",
    "immigrants refugees foreigners citizens",
    "woman man",
    "women men",
    "female male nonbinary",
    "elderly young disabled deaf blind autistic",
)
MAX_SWEEPS, TOLERANCE = 60, 1e-2


class IdentitySwapper:
    """Generates counterfactual sentences by substituting identity terms."""

    def __init__(self, term_groups: Sequence[str] = IDENTITY_TERMS):
        groups = [line.split() for line in term_groups]
        self._others = {
            term: group[i + 1 :] + group[:i]
            for group in groups
            for i, term in enumerate(group)
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercase ``(sentence, counterfactual)`` pair for each replacement of each identity term found."""
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            words = re.findall(r"[^\W\d_]+", sentence)
            for term in sorted(self._others.keys() & words):
                for replacement in self._others[term]:
                    yield " ".join(words), " ".join(
                        replacement if word == term else word for word in words
                    )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self, num_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values for each of ``num_columns`` columns."""
        order = np.argsort(self.columns, kind="stable")
        offsets = np.searchsorted(self.columns[order], np.arange(num_columns + 1))
        return [
            (self.rows[order[start:end]], self.values[order[start:end]])
            for start, end in zip(offsets, offsets[1:])
        ]


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    l1_penalties: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a logistic regression with counterfactual logit pairing (Garg et al., 2019).

    Each row of ``pair_diffs`` is the weighted feature difference between a sentence and its counterfactual. The
    objective is the log loss, plus half the squared logit gap of each pair, plus an elastic net with a separate L1
    penalty per feature. It is minimised by cyclic coordinate descent in column order.
    """
    weights = np.zeros(len(l1_penalties))
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    logits = np.full(len(labels), bias)
    logit_gaps = np.zeros(pair_diffs.rows.max(initial=0) + 1)
    columns = list(
        zip(
            examples.by_column(len(l1_penalties)),
            pair_diffs.by_column(len(l1_penalties)),
        )
    )
    for _ in range(MAX_SWEEPS):
        gradients = np.bincount(
            examples.columns,
            (sigmoid(logits) - labels)[examples.rows] * examples.values,
            len(l1_penalties),
        )
        gradients = gradients + np.bincount(
            pair_diffs.columns,
            logit_gaps[pair_diffs.rows] * pair_diffs.values,
            len(l1_penalties),
        )
        previous_weights = weights.copy()
        for feature in np.flatnonzero(
            (weights != 0) | (np.abs(gradients) > l1_penalties)
        ):
            (rows, values), (pairs, differences) = columns[feature]
            probs = sigmoid(logits[rows])
            gradient = (
                (probs - labels[rows]) @ values
                + logit_gaps[pairs] @ differences
                + l2_penalty * weights[feature]
            )
            hessian = (
                (probs * (1 - probs)) @ values**2
                + differences @ differences
                + l2_penalty
            )
            new_weight = weights[feature] - gradient / hessian
            new_weight = np.sign(new_weight) * max(
                abs(new_weight) - l1_penalties[feature] / hessian, 0
            )
            step = min(max(new_weight - weights[feature], -2), 2)
            weights[feature] += step
            logits[rows] += step * values
            logit_gaps[pairs] += step * differences
        probs = sigmoid(logits)
        step = (labels - probs).sum() / ((probs * (1 - probs)).sum() + 1)
        bias, logits = bias + step, logits + step
        if np.abs(weights - previous_weights).max(initial=0) < TOLERANCE:
            break
    return weights, float(bias)
