"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    when,
)

from ticketloom.operators.joins import salted_join
from ticketloom.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest id in its component.

    ``input_edges`` has columns ``node, root``, with the larger id in ``node``. In each iteration, a node takes its
    smallest neighbour as its parent and shortcuts to its grandparent, and its other edges are rewired to the parents
    of their endpoints (Liu and Tarjan, 2019). This halves path lengths and never increases the edge count. Each
    iteration is materialized, and joins are salted to handle skew from high-degree nodes.
    """
    edges = materialize(input_edges.select("node", "root").distinct(), "links")
    while True:
        parents = edges.groupBy("node").agg(
            F.min("root").alias("parent"), count("*").alias("degree")
        )
        parents = materialize(parents, "parents")
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("upper")
        )
        joined_edges = salted_join(edges, root_parents, ["root"], "node")
        joined_edges = salted_join(
            joined_edges, parents, ["node"], "root", "inner", size="degree"
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("upper", "root")
        has_moved = (src != col("node")) | isnotnull("upper")
        edge_cols = greatest(src, dst).alias("node"), least(src, dst).alias("root")
        grouped_edges = joined_edges.filter(src != dst).groupBy(*edge_cols)
        edges = materialize(
            grouped_edges.agg(bool_or(has_moved).alias("has_moved")), "links"
        )
        if edges.filter("has_moved").isEmpty():
            return edges.select("node", "root")
