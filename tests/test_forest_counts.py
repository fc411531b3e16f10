"""Compare each block counting strategy with a row-by-row traversal of every tree."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ticketloom.operators.forest import growing
from ticketloom.operators.forest.binning import Bins
from ticketloom.operators.forest.splits import Split
from ticketloom.operators.forest.trees import Node

ROWS, CLASSES, SIZES = 1003, 3, (2, 4, 9, 32, 300)


def random_trees(rng: np.random.Generator, depth: int) -> tuple[list[Node], list[Node]]:
    """Build two random, possibly unbalanced trees and return all nodes and the deepest level's nodes."""
    nodes = [Node(0, 0), Node(1, 1)]
    frontier = list(nodes)
    for _ in range(depth):
        for node in frontier[:12]:
            feature = int(rng.integers(len(SIZES)))
            left_bins = rng.permutation(SIZES[feature])[: SIZES[feature] * 3 // 4]
            node.split = Split(feature, sorted(left_bins.tolist()), 0, [], [])
            node.children = Node(len(nodes), node.tree), Node(len(nodes) + 1, node.tree)
            nodes += node.children
        frontier = [child for node in frontier for child in node.children]
    return nodes, frontier


@pytest.mark.parametrize("depth", [0, 3, 9])
@pytest.mark.parametrize(
    "few_pairs, dense_share",
    [(10**9, 0), (0, 2), (0, 0)],
    ids=["rare", "common", "dense"],
)
def test_histogram_counts_match_row_by_row_traversal(
    monkeypatch, depth, few_pairs, dense_share
):
    monkeypatch.setattr(growing, "FEW_PAIRS", few_pairs)
    monkeypatch.setattr(growing, "DENSE_SHARE", dense_share)
    rng = np.random.default_rng(depth)
    names = list(map(str, SIZES))
    values = rng.integers(SIZES, size=(ROWS, len(SIZES)))
    labels = rng.integers(CLASSES, size=ROWS)
    keys, salts = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (ROWS, 2)
    )
    bins = Bins(names, [np.arange(size - 1) + 0.5 for size in SIZES], frozenset())
    block = bins.encode(
        pa.table({"key": keys, "label": labels, **dict(zip(names, values.T))}),
        [],
        np.ones(ROWS, bool),
    )
    nodes, frontier = random_trees(rng, depth)
    features_by_node = {
        node.number: np.sort(rng.choice(len(SIZES), 3, replace=False))
        for node in frontier
    }
    plan = growing._Pass(nodes, features_by_node, bins, np.ones(CLASSES), salts)
    expected = Counter()
    for root in nodes[:2]:
        for row_bins, label, weight in zip(
            values, labels, plan.draws[keys * salts[root.tree] >> 48].tolist()
        ):
            node = root
            while node.children:
                node = node.children[
                    row_bins[node.split.feature] not in node.split.left_bins
                ]
            if node.number in features_by_node:
                totals_offset, *feature_offsets = plan.starts[
                    list(features_by_node).index(node.number)
                ]
                expected[totals_offset + label] += 0 if depth else weight
                for offset, bin_index in zip(
                    feature_offsets, row_bins[features_by_node[node.number]]
                ):
                    expected[offset + (bin_index - 1) * CLASSES + label] += (
                        weight if bin_index else 0
                    )
    actual = pa.Table.from_batches(
        plan.count([pa.RecordBatch.from_pylist([block])])
    ).to_pylist()
    assert (
        {
            cell: count
            for row in actual
            for cell, count in zip(row["cells"], row["counts"])
        }
        == +expected
        != {}
    )
