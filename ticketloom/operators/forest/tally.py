"""Accumulate a block's rows into per-node class histograms, using a strategy suited to each feature's density."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ticketloom.functions.matrices import blocks
from ticketloom.operators.forest.binning import Block

# Batch sizes, chosen so that the (node, row) pairs compared in one step fit in a core's cache.
PAIRS_PER_STEP, RARE_ASKERS_PER_STEP = 2**18, 512


@dataclass
class FeatureNodes:
    """Nodes that evaluate a feature: their tree IDs, positions in the tree, and histogram offsets for that feature."""

    trees: np.ndarray
    places: np.ndarray
    starts: np.ndarray

    @cached_property
    def by_tree(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct tree IDs, and each node's index into them."""
        return np.unique(self.trees, return_inverse=True)


@dataclass
class HistogramAccumulator:
    """Updates ``counts`` in place.

    ``draws`` holds the bootstrap weights and ``reached`` the node positions, both indexed by tree and row.
    """

    counts: np.ndarray
    classes: int
    block: Block
    draws: np.ndarray
    reached: np.ndarray

    def add_rare(self, features: np.ndarray, nodes: FeatureNodes) -> None:
        """Count rare features by pairing each node with all rows of its corresponding feature in ``features``."""
        for batch in blocks(len(features), RARE_ASKERS_PER_STEP):
            starts = self.block.starts[features[batch]]
            lengths = self.block.starts[features[batch] + 1] - starts
            entries = (starts - lengths.cumsum() + lengths).repeat(lengths) + np.arange(
                lengths.sum()
            )
            flat_indices = (nodes.trees[batch] * len(self.block.keys)).repeat(
                lengths
            ) + self.block.rows.take(entries)
            matches = (
                self.reached.take(flat_indices) == nodes.places[batch].repeat(lengths)
            ).nonzero()[0]
            self._add(
                nodes.starts[batch].repeat(lengths).take(matches)
                + self._cells(entries.take(matches))[1],
                flat_indices.take(matches),
            )

    def add_common(self, feature: int, nodes: FeatureNodes) -> None:
        """Count a common feature by looking up its rows' positions once per tree and matching them to the nodes."""
        (rows, cells), (trees, tree_indices) = (
            self._cells(slice(*self.block.starts[feature : feature + 2])),
            nodes.by_tree,
        )
        positions = np.array([self.reached[tree].take(rows) for tree in trees.tolist()])
        offsets = nodes.trees * len(self.block.keys)
        for batch in blocks(len(tree_indices), PAIRS_PER_STEP // len(rows)):
            entries = (
                (
                    positions.take(tree_indices[batch], axis=0)
                    == nodes.places[batch, None]
                )
                .ravel()
                .nonzero()[0]
            )
            node_indices = entries // len(rows)
            entries -= node_indices * len(rows)
            flat_indices = offsets[batch].take(node_indices) + rows.take(entries)
            self._add(
                nodes.starts[batch].take(node_indices) + cells.take(entries),
                flat_indices,
            )

    def add_dense(self, feature: int, nodes: FeatureNodes) -> None:
        """Count a dense feature node by node. Rows in the first bin go to a trailing sentinel cell that is dropped."""
        rows, cells = self._cells(slice(*self.block.starts[feature : feature + 2]))
        sentinel = cells.max() + 1
        cell_by_row = np.full(len(self.block.keys), sentinel)
        cell_by_row[rows] = cells
        for tree, position, start in zip(
            nodes.trees.tolist(), nodes.places, nodes.starts.tolist()
        ):
            node_rows = (self.reached[tree] == position).nonzero()[0]
            sums = np.bincount(
                cell_by_row.take(node_rows), self.draws[tree].take(node_rows), sentinel
            )
            self.counts[start : start + sentinel] += sums[:sentinel].astype(np.int64)

    def _cells(self, entries: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the entries and their flattened (bin, class) histogram indices."""
        rows = self.block.rows[entries].astype(np.intp)
        return rows, (
            self.block.bins[entries].astype(np.intp) - 1
        ) * self.classes + self.block.labels.take(rows)

    def _add(self, cells: np.ndarray, flat_indices: np.ndarray) -> None:
        np.add.at(self.counts, cells, self.draws.take(flat_indices).astype(np.int64))
