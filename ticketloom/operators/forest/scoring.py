"""Vectorized batch scoring for an MLlib forest, whose own ``transform`` traverses every tree once per row.

Each split condition is evaluated once per batch, and a node's rows are stored as a bitmask. Votes are summed in the
same order as in MLlib, so the probabilities match exactly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ticketloom.functions.matrices import matrix_to_lists
from ticketloom.operators.forest.binning import (
    iter_feature_entries,
    forest_input_columns,
)
from ticketloom.operators.forest.trees import SAVED_NODE_SCHEMA
from ticketloom.sources.workspace import discarding_intermediates, new_intermediate_path


def read_saved_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict]:
    """Return all nodes in MLlib's persistence format, sorted by tree and then in pre-order."""
    with discarding_intermediates(spark):
        path = new_intermediate_path(spark, "forest")
        forest.write().session(spark).save(path)
        nodes_df = spark.read.schema(
            f"treeID int, nodeData {SAVED_NODE_SCHEMA}"
        ).parquet(f"{path}/data")
        nodes_table = nodes_df.select("treeID", "nodeData.*").toArrow()
    return nodes_table.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ).to_pylist()


class _SplitCondition(NamedTuple):
    """A split condition. ``left`` holds the left categories, or the inclusive threshold of a continuous feature."""

    feature: int
    left: tuple[float, ...]
    categories: int

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that go left. Unseen categories go to the side with more categories."""
        if self.categories < 0:
            return values <= self.left[0]
        is_left = np.zeros(self.categories + 1, bool)
        is_left[np.array(self.left, np.intp)], is_left[-1] = (
            True,
            len(self.left) > self.categories // 2,
        )
        return is_left.take(values.astype(np.intp), mode="clip")


class _Tree:
    """A tree stored as split conditions in pre-order (None for a leaf) and class probabilities per leaf."""

    def __init__(self, nodes: list[dict]):
        self.tests, leaf_stats = [], []
        for node in nodes:
            split = node["split"]
            condition = _SplitCondition(
                split["featureIndex"],
                tuple(split["leftCategoriesOrThreshold"]),
                split["numCategories"],
            )
            self.tests.append(condition if node["leftChild"] >= 0 else None)
            if node["leftChild"] < 0:
                leaf_stats.append(node["impurityStats"])
        self.shares = _normalize_rows(np.array(leaf_stats))

    def votes(
        self, left_masks: dict[_SplitCondition, np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches."""
        leaf_bits = np.zeros(
            ((len(self.shares) - 1).bit_length(), math.ceil(num_rows / 8)), np.uint8
        )
        stack = [np.full(leaf_bits.shape[1], 255, np.uint8)]
        leaf_id = 0
        bit_planes = list(leaf_bits)
        for condition in self.tests:
            row_mask = stack.pop()
            if condition:
                left_mask = row_mask & left_masks[condition]
                stack += row_mask ^ left_mask, left_mask
                continue
            for bit, plane in enumerate(bit_planes):
                if leaf_id >> bit & 1:
                    plane |= row_mask
            leaf_id += 1
        leaf_ids = np.zeros(num_rows, np.min_scalar_type(leaf_id))
        for plane in leaf_bits[::-1]:
            leaf_ids += leaf_ids
            leaf_ids += np.unpackbits(plane, count=num_rows)
        return self.shares.take(leaf_ids, axis=0)


class BatchScorer:
    """Scores rows with a forest from ``read_saved_nodes``. Features are ``slots`` term counts, then extra columns."""

    def __init__(self, nodes: list[dict], slots: int):
        self.trees = [
            _Tree(list(tree_nodes))
            for _, tree_nodes in groupby(nodes, key=lambda node: node["treeID"])
        ]
        self.slots, self.tests = slots, defaultdict(set)
        for condition in (
            condition for tree in self.trees for condition in tree.tests if condition
        ):
            self.tests[condition.feature].add(condition)

    def probability(self, text_col: str, feature_cols: Sequence[str]) -> Column:
        """Return an array column with each row's class probabilities."""

        @arrow_udf("array<double>")
        def score(*inputs: pa.Array) -> pa.Array:
            return matrix_to_lists(
                self._probabilities(
                    pa.table(list(inputs), ["text", *feature_cols]), feature_cols
                )
            )

        return score(*forest_input_columns(text_col, feature_cols))

    def _probabilities(
        self, table: pa.Table, feature_cols: Sequence[str]
    ) -> np.ndarray:
        left_masks = {}
        for feature, (rows, sparse_values) in enumerate(
            iter_feature_entries(table, self.slots, feature_cols)
        ):
            if feature in self.tests:
                values = np.zeros(len(table))
                values[rows] = sparse_values
                left_masks |= {
                    condition: np.packbits(condition.goes_left(values))
                    for condition in self.tests[feature]
                }
        votes = np.zeros((len(table), self.trees[0].shares.shape[1]))
        for tree in self.trees:
            votes += tree.votes(left_masks, len(table))
        return _normalize_rows(votes)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    """Divide each row by its sum, accumulated from left to right. All-zero rows are unchanged."""
    totals = sum(weights.T)
    return weights / np.where(totals == 0, 1, totals)[:, None]
