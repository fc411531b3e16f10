"""Tree nodes used during training, and their conversion to an MLlib model."""

import json
import time
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from ticketloom.operators.forest.binning import Bins
from ticketloom.operators.forest.splits import Split, gini
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import new_intermediate_path

SAVED_NODE_SCHEMA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,"
    " gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class Node:
    """A tree node with a forest-wide ID (``number``) and sampled row counts per class. A leaf has no children."""

    number: int
    tree: int
    counts: list[int] | None = None
    split: Split | None = None
    children: tuple["Node", ...] = ()


def to_mllib_model(
    spark: SparkSession,
    roots: list[Node],
    bins: Bins,
    class_weights: np.ndarray,
    params: dict,
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's persistence format and load them back as a model."""

    def build_metadata(
        class_name: str, uid: str, model_params: dict, **sizes: int
    ) -> str:
        header = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        param_maps = {
            "paramMap": {"impurity": "gini", **model_params},
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{class_name}",
                **header,
                **param_maps,
                **sizes,
            }
        )

    path = new_intermediate_path(spark, "forest")
    nodes = []
    for root in roots:
        _prune(root, class_weights)
        nodes += [
            (root.tree, node)
            for node in _serialize_subtree(root, 0, bins, class_weights)
        ]
    create_local_df(
        spark, nodes, {"treeID": "int", "nodeData": SAVED_NODE_SCHEMA}
    ).coalesce(1).write.parquet(f"{path}/data")
    trees = [
        (
            root.tree,
            build_metadata("DecisionTreeClassificationModel", f"tree_{root.tree}", {}),
            1.0,
        )
        for root in roots
    ]
    trees = create_local_df(spark, trees, {"_1": "int", "_2": "string", "_3": "double"})
    trees.coalesce(1).write.parquet(f"{path}/treesMetadata")
    sizes = {
        "numFeatures": len(bins.bounds),
        "numClasses": len(class_weights),
        "numTrees": len(roots),
    }
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", "sparse_forest", params, **sizes
    )
    create_local_df(spark, [(forest_metadata,)], {"value": "string"}).write.text(
        f"{path}/metadata"
    )
    return RandomForestClassificationModel.read().session(spark).load(path)


def _prune(node: Node, class_weights: np.ndarray) -> None:
    """Merge sibling leaves that predict the same class, as MLlib does."""
    for child in node.children:
        _prune(child, class_weights)
    predictions = {np.argmax(child.counts * class_weights) for child in node.children}
    if len(predictions) == 1 and not any(child.children for child in node.children):
        node.split, node.children = None, ()


def _serialize_subtree(
    node: Node, node_id: int, bins: Bins, class_weights: np.ndarray
) -> list[tuple]:
    """Serialize a subtree as ``SAVED_NODE_SCHEMA`` records, numbered in pre-order starting at ``node_id``."""
    weights = node.counts * class_weights
    fields = (
        node_id,
        float(weights.argmax()),
        float(gini(weights)),
        weights.tolist(),
        sum(node.counts),
    )
    if not node.children:
        return [(*fields, -1.0, -1, -1, (-1, [], -1))]
    feature = node.split.feature
    left_bins = node.split.left_bins
    bounds = bins.bounds[node.split.feature]
    condition = (
        (left_bins, len(bounds) + 1)
        if feature in bins.categorical
        else ([bounds[left_bins[-1]]], -1)
    )
    left = _serialize_subtree(node.children[0], node_id + 1, bins, class_weights)
    right = _serialize_subtree(
        node.children[1], node_id + 1 + len(left), bins, class_weights
    )
    return [
        (
            *fields,
            node.split.gain,
            node_id + 1,
            node_id + 1 + len(left),
            (feature, *condition),
        ),
        *left,
        *right,
    ]
