"""Train all trees level by level: tasks build class histograms per node, which are merged by tree to find splits.

A row's bootstrap weight in each tree is derived from the row key, and all counts are integers. The forest is therefore
independent of how the rows are partitioned, and the rows are neither shuffled nor cached.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.operators.forest.binning import Bins, Block
from ticketloom.operators.forest.splits import Split, find_best_split
from ticketloom.operators.forest.tally import FeatureNodes, HistogramAccumulator
from ticketloom.operators.forest.trees import Node, to_mllib_model
from ticketloom.sources.workspace import discarding_intermediates

# Approximate limit on the histogram counts held by a task. A level that needs more takes several passes.
COUNTS_PER_PASS = 2**24
MAX_BOOTSTRAP_DRAWS = 15
PROBABILITY_BITS = 16
# Within a block, features with at most FEW_PAIRS (node, row) pairs are counted together, and features present in at
# least DENSE_SHARE of the rows are counted node by node.
FEW_PAIRS, DENSE_SHARE = 6000, 1 / 4
CACHED_TESTS, CACHED_FEATURES = 4096, 256
# Splits with up to this many left categories are evaluated one category at a time.
SMALL_BIN_COUNT = 64
COUNT_SCHEMA = "tree bigint, cells array<bigint>, counts array<bigint>"
SPLIT_SCHEMA = (
    "node int, counts array<bigint>,"
    " split struct<feature: int, left_bins: array<int>, gain: double, left: array<bigint>, right: array<bigint>>"
)


def train_forest(
    blocks: DataFrame,
    bins: Bins,
    class_weights: Sequence[float],
    trees: int,
    depth: int,
    strategy: str,
    seed: int,
) -> RandomForestClassificationModel:
    """Fit a forest on all stored rows using Gini impurity. ``strategy`` is MLlib's ``featureSubsetStrategy``."""
    if trees < 1 or depth < 0:
        raise ValueError(f"a forest cannot have {trees} trees of depth {depth}")
    spark = blocks.sparkSession
    weights = np.array(class_weights)
    num_bins = bins.sizes
    rng = np.random.default_rng(seed % 2**64)
    subset_size = features_per_node(strategy, len(num_bins), trees)
    salts = rng.integers(2**64, size=trees, dtype=np.uint64) | 1
    nodes = [Node(tree, tree) for tree in range(trees)]
    with discarding_intermediates(spark):
        level = list(nodes)
        for _ in range(max(depth, 1)):
            subsets = [
                np.sort(
                    rng.choice(
                        len(num_bins), subset_size if depth else 0, replace=False
                    )
                )
                for _ in level
            ]
            pass_ids = (
                np.cumsum([(num_bins[subset] - 1).sum() + 1 for subset in subsets])
                * len(weights)
                // COUNTS_PER_PASS
            )
            for _, group in groupby(
                zip(pass_ids, level, subsets), key=lambda entry: entry[0]
            ):
                features_by_node = {node.number: subset for _, node, subset in group}
                for result in _find_best_splits(
                    blocks, _Pass(nodes, features_by_node, bins, weights, salts)
                ):
                    node = nodes[result["node"]]
                    node.counts, node.split = result["counts"], result[
                        "split"
                    ] and Split(**result["split"])
            for node in (node for node in level if node.split):
                child_counts = enumerate(
                    (node.split.left, node.split.right), len(nodes)
                )
                node.children = tuple(
                    Node(node_id, node.tree, counts) for node_id, counts in child_counts
                )
                nodes += node.children
            level = [
                child
                for node in level
                for child in node.children
                if np.count_nonzero(child.counts) > 1
            ]
        params = {
            "numTrees": trees,
            "maxDepth": depth,
            "featureSubsetStrategy": strategy,
            "seed": seed,
        }
        return to_mllib_model(spark, nodes[:trees], bins, weights, params)


def features_per_node(strategy: str, num_features: int, trees: int) -> int:
    """Return the number of candidate features per node. ``strategy`` is a named rule, an integer or a fraction."""
    presets = {
        "all": num_features,
        "sqrt": math.sqrt(num_features),
        "log2": math.log2(num_features),
        "onethird": num_features / 3,
    }
    presets["auto"] = presets["sqrt" if trees > 1 else "all"]
    if strategy.lower() in presets:
        return max(math.ceil(presets[strategy.lower()]), 1)
    subset_size = (
        min(int(strategy), num_features)
        if strategy.isdigit()
        else math.ceil(float(strategy) * num_features)
    )
    if not 0 < subset_size <= num_features:
        raise ValueError(f"a node cannot try {strategy} of the features")
    return subset_size


def _find_best_splits(blocks: DataFrame, plan: "_Pass") -> list[dict]:
    """Find the best splits in one pass over the blocks. Only one record per node is collected to the driver."""
    sc = blocks.sparkSession.sparkContext
    schema = to_arrow_schema(StructType.fromDDL(SPLIT_SCHEMA))

    def choose_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(list(plan.choose(batches)), schema)

    counts_df = blocks.mapInArrow(partial(_Pass.count, plan), COUNT_SCHEMA)
    partitioned_df = counts_df.repartitionById(
        min(sc.defaultParallelism, len(plan.spans)), counts_df["tree"].cast("int")
    )
    return partitioned_df.mapInArrow(choose_splits, SPLIT_SCHEMA).toArrow().to_pylist()


def _draw_table() -> np.ndarray:
    """Build an inverse CDF lookup table for Poisson(1), which approximates sampling with replacement."""
    cdf = np.cumsum(
        [math.exp(-1) / math.factorial(k) for k in range(MAX_BOOTSTRAP_DRAWS)]
    )
    draws = np.searchsorted(
        cdf, (np.arange(2**PROBABILITY_BITS) + 0.5) / 2**PROBABILITY_BITS
    )
    return draws.astype(np.uint8)


class _Pass:
    """State for one training pass: the current trees as arrays, and the layout of one flat histogram array.

    ``asked`` maps each node to be split to its candidate features. A node has one histogram row for its class totals,
    and one for every bin of its features except the first. Only roots fill the totals row, because a child gets its
    totals from its parent's split.
    """

    def __init__(
        self,
        nodes: list[Node],
        asked: dict,
        bins: Bins,
        class_weights: np.ndarray,
        salts: np.ndarray,
    ):
        self.bins = bins
        self.class_weights = class_weights
        self.salts = salts
        self.sizes = bins.sizes
        self.asked = np.array(list(asked))
        self.features = np.array(list(asked.values()))
        self.trees = np.array([nodes[node_id].tree for node_id in asked])
        self.draws = _draw_table()
        self.totals = [nodes[node_id].counts for node_id in asked]
        histogram_rows = np.column_stack(
            [np.ones(len(asked), int), self.sizes[self.features] - 1]
        )
        self.stops = histogram_rows.cumsum().reshape(histogram_rows.shape) * len(
            class_weights
        )
        self.starts = self.stops - histogram_rows * len(class_weights)
        tree_masks = {
            tree: self.trees == tree for tree in np.unique(self.trees).tolist()
        }
        self.spans = {
            tree: slice(self.starts[mask].min(), self.stops[mask].max())
            for tree, mask in tree_masks.items()
        }

        # Node positions use binary heap indexing: the root is 1, and the children of p are 2p and 2p + 1.
        positions = [1] * len(nodes)
        self.tests = [{} for _ in salts]
        required_ids = set(asked)
        for node in nodes:
            for side, child in enumerate(node.children):
                positions[child.number] = 2 * positions[node.number] + side
        for node in reversed(nodes):
            if any(child.number in required_ids for child in node.children):
                required_ids.add(node.number)
                self.tests[node.tree][positions[node.number]] = (
                    node.split.feature,
                    tuple(node.split.left_bins),
                )
        max_position = max(positions[node_id] for node_id in asked)
        self.places = np.array(
            [positions[node_id] for node_id in asked], np.min_scalar_type(max_position)
        )
        self.depth = max_position.bit_length() - 1

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build histograms over a task's blocks and yield the non-zero counts as one record per tree."""
        counts = np.zeros(self.stops.max(), np.int64)
        nodes_by_feature = self._askers()
        num_classes = len(self.class_weights)
        nodes_per_feature = np.bincount(
            self.features.ravel(), minlength=len(self.sizes)
        )
        for block in self.bins.blocks(batches):
            weights = self._drawn(block)
            labels = block.labels.astype(np.intp)
            lengths = np.diff(block.starts)
            accumulator = HistogramAccumulator(
                counts, num_classes, block, weights, self._reached(block, weights)
            )
            if not self.depth:
                for tree, start in zip(self.trees, self.starts[:, 0]):
                    counts[start : start + num_classes] += np.bincount(
                        labels, weights[tree], num_classes
                    ).astype(np.int64)
            is_rare = lengths * nodes_per_feature <= FEW_PAIRS
            i, j = (is_rare & (lengths > 0))[self.features].nonzero()
            accumulator.add_rare(
                self.features[i, j],
                FeatureNodes(self.trees[i], self.places[i], self.starts[i, j + 1]),
            )
            for feature in np.flatnonzero(~is_rare).tolist():
                add = (
                    accumulator.add_dense
                    if lengths[feature] >= len(labels) * DENSE_SHARE
                    else accumulator.add_common
                )
                add(feature, nodes_by_feature[feature])
        for tree, span in self.spans.items():
            cells = span.start + np.flatnonzero(counts[span])
            list_arrays = (
                pa.ListArray.from_arrays([0, len(cells)], values)
                for values in (cells, counts[cells])
            )
            yield pa.record_batch(
                [pa.array([tree]), *list_arrays], ["tree", "cells", "counts"]
            )

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Merge the partial histograms of a partition's trees and yield the best split for each ``asked`` node."""
        counts = np.zeros(self.stops.max(), np.int64)
        trees = set()
        num_classes = len(self.class_weights)
        for batch in batches:
            trees.update(batch["tree"].to_pylist())
            np.add.at(
                counts,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        for i in np.flatnonzero(np.isin(self.trees, list(trees))):
            total, *segments = (
                counts[start:stop] for start, stop in zip(self.starts[i], self.stops[i])
            )
            total = np.array(self.totals[i]) if self.depth else total
            nonempty = {
                int(f): hist.reshape(-1, num_classes)
                for f, hist in zip(self.features[i], segments)
                if hist.any()
            }
            histograms = {
                feature: np.vstack([total - hist.sum(axis=0), hist])
                for feature, hist in nonempty.items()
            }
            split = find_best_split(
                histograms, self.bins.categorical, self.class_weights
            )
            yield {
                "node": int(self.asked[i]),
                "counts": total.tolist(),
                "split": split and split._asdict(),
            }

    def _askers(self) -> dict[int, FeatureNodes]:
        """Group the nodes by candidate feature."""
        order = np.argsort(self.features, axis=None, kind="stable")
        features, group_starts = np.unique(self.features.take(order), return_index=True)
        nodes_by_feature = {}
        for feature, flat_indices in zip(
            features.tolist(), np.split(order, group_starts[1:])
        ):
            i, j = np.divmod(flat_indices, self.features.shape[1])
            nodes_by_feature[feature] = FeatureNodes(
                self.trees[i], self.places[i], self.starts[i, j + 1]
            )
        return nodes_by_feature

    def _drawn(self, block: Block) -> np.ndarray:
        """Return the bootstrap weight of each row in each tree."""
        weights = np.zeros((len(self.salts), len(block.keys)), np.uint8)
        hashes = np.empty_like(block.keys)
        for tree in self.spans:
            np.multiply(block.keys, self.salts[tree], out=hashes)
            hashes >>= 64 - PROBABILITY_BITS
            weights[tree] = self.draws.take(hashes.view(np.int64))
        return weights

    def _reached(self, block: Block, weights: np.ndarray) -> np.ndarray:
        """Return the node position of each row in each tree, or 0 if the row was not sampled.

        A node's rows are stored as a bitmask, so a split routes many at once. Below the last split, rows go left.
        """
        num_rows = len(block.keys)

        @lru_cache(CACHED_FEATURES)
        def get_dense_bins(feature: int) -> np.ndarray:
            bins = np.zeros(num_rows, block.bins.dtype)
            entries = slice(block.starts[feature], block.starts[feature + 1])
            bins[block.rows[entries].astype(np.intp)] = block.bins[entries]
            return bins

        @lru_cache(CACHED_TESTS)
        def not_in_bin(feature: int, left_bin: int) -> np.ndarray:
            return np.packbits(get_dense_bins(feature) != left_bin)

        @lru_cache(CACHED_TESTS)
        def goes_right(feature: int, left_bins: tuple[int, ...]) -> np.ndarray:
            if left_bins[-1] == len(left_bins) - 1:
                return np.packbits(get_dense_bins(feature) > left_bins[-1])
            if len(left_bins) <= SMALL_BIN_COUNT:
                return reduce(
                    np.bitwise_and,
                    (not_in_bin(feature, left_bin) for left_bin in left_bins),
                )
            return np.packbits(np.isin(get_dense_bins(feature), left_bins, invert=True))

        positions_by_tree = np.zeros(weights.shape, self.places.dtype)
        for tree in self.spans:
            positions = positions_by_tree[tree]
            conditions = self.tests[tree]
            is_sampled = weights[tree] > 0
            stack = [(1, np.packbits(is_sampled))]
            path_bits = np.zeros((self.depth, math.ceil(num_rows / 8)), np.uint8)
            while stack:
                position, row_mask = stack.pop()
                if position in conditions:
                    right_mask = row_mask & goes_right(*conditions[position])
                    path_bits[position.bit_length() - 1] |= right_mask
                    stack += (2 * position, row_mask ^ right_mask), (
                        2 * position + 1,
                        right_mask,
                    )
            positions[:] = is_sampled
            for level_bits in path_bits:
                positions += positions
                positions += np.unpackbits(level_bits, count=num_rows)
        return positions_by_tree
