"""Exact and approximate k-nearest-neighbour joins."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from ticketloom.functions.vectors import vector_key
from ticketloom.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from ticketloom.operators.ranking import top_n_per_group
from ticketloom.operators.search.cell_index import CellIndex
from ticketloom.operators.search.slot_index import SlotIndex
from ticketloom.operators.search.tiles import (
    nearest_in_cells,
    rank_hits,
    brute_force_search,
    broadcast_search,
)
from ticketloom.sources.workspace import materialize_and_clean_up, materialize

# Every task that reads items processes all broadcast queries, so broadcasting only pays off for small query sets.
BROADCAST_QUERIES = 2**14
CALIBRATION_QUERIES = 200
CALIBRATION_NEIGHBOURS = 32


def prepare_search_items(items: DataFrame, k: int) -> DataFrame:
    """Materialize the items that can be hits, keeping the first ``k`` of each set of duplicates in tie-break order."""
    dedup_key = vector_key("space", struct(*items.drop("space", "item").columns))
    return materialize(
        top_n_per_group(items, [dedup_key], ["item"], k, "_copy").drop("_copy"), "items"
    )


def nearest(
    queries: DataFrame, items: DataFrame, k: int, stored_items: bool = False
) -> DataFrame:
    """Find the exact ``k`` nearest items for each materialized query and return the materialized hits.

    Each query is searched against all items in its space, regardless of data size. As in a join, size only determines
    the strategy: small query sets are broadcast, while large ones are shuffled into tiles with the items. Tiling reads
    the items twice, so they are materialized first unless ``stored_items`` indicates that they already are.
    """
    can_broadcast = queries.agg(
        (count("*") <= BROADCAST_QUERIES) & is_broadcastable(queries.drop("text"))
    ).first()[0]
    if can_broadcast:
        return materialize(broadcast_search(queries, items, k), "hits")
    # Each tile prunes its own excess duplicates, so the items only need the shuffle into tiles.
    if stored_items:
        return materialize(brute_force_search(queries, items, k), "hits")
    return materialize_and_clean_up(
        queries.sparkSession,
        lambda: brute_force_search(queries, materialize(items, "items"), k),
        "hits",
    )


def nearest_incremental(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    previous_hits: DataFrame,
    changed_keys: DataFrame,
) -> DataFrame:
    """Compute ``nearest`` incrementally, reusing ``previous_hits`` for the queries that have them.

    ``changed_keys`` holds a subset of the ``item`` fields and matches every inserted, updated or deleted item. Any
    other item is either a previous hit or ranks below the last one. A query is therefore searched against only the
    changed items, with a full search as fallback if fewer than ``k`` hits rank at or above its previous last hit.
    """
    changed_keys = broadcast_if_small(changed_keys)
    is_changed = [col(f"item.{name}") == col(name) for name in changed_keys.columns]
    kth_hits = previous_hits.where(col("hit_rank") == k).selectExpr(
        "query", "distance AS within", "item AS last_item"
    )
    known_queries = materialize(queries.join(kth_hits, "query"), "known-queries")
    new_hits = nearest(
        known_queries.drop("last_item"), items.join(changed_keys, is_changed, "semi"), k
    )
    candidates = previous_hits.join(changed_keys, is_changed, "anti").unionByName(
        new_hits
    )
    valid_hits = candidates.join(
        known_queries.select(*kth_hits.columns), "query"
    ).where("distance < within OR item <= last_item")
    hits = materialize(rank_hits(valid_hits, k), "hits")
    fallback_queries = materialize(
        queries.join(hits.where(col("hit_rank") == k), "query", "anti"), "short-queries"
    )
    return hits.join(fallback_queries, "query", "anti").unionByName(
        nearest(fallback_queries, items, k)
    )


def calibrate[Index: (CellIndex, SlotIndex)](
    index: Index,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    tolerance: float = 1.0,
) -> Index:
    """Return the index with ``depths`` set to the search depth each space needs to reach the target ``recall``.

    A hit counts towards recall if its distance is at most ``tolerance`` times that of the exact hit at the same rank.
    Recall is measured on a deterministic per-space sample of ``queries``, which should be representative. A space gets
    no depth if it has no queries or if no depth reaches the target.
    """
    # Query keys are hashes, so taking the lowest ones gives a random sample.
    sample = materialize(
        top_n_per_group(
            queries, ["space"], ["query"], CALIBRATION_QUERIES, "_rank"
        ).drop("_rank"),
        "sample",
    )
    exact_hits = brute_force_search(
        sample, index.items, max(k, CALIBRATION_NEIGHBOURS)
    ).join(sample.select("space", "query"), "query")
    exact_hits = materialize(exact_hits, "exact-hits")

    def find_min_depth(neighbours: pd.DataFrame) -> pd.DataFrame:
        required_depths = []
        for _, hits in neighbours.fillna({"depth": np.inf}).groupby("query"):
            for rank, distance in enumerate(sorted(hits["distance"])[:k]):
                required_depths.append(
                    np.sort(hits["depth"][hits["distance"] <= tolerance * distance])[
                        rank
                    ]
                )
        depth = np.quantile(required_depths, recall, method="higher")
        return neighbours[["space"]][:1].assign(
            depth=int(depth) if np.isfinite(depth) else -1
        )

    hit_depths = exact_hits.join(
        index.found_at(sample, exact_hits), ["query", "item"], "left"
    )
    hit_depths = hit_depths.select(
        "space", "query", "distance", col("depth").cast("double")
    )
    depths = (
        hit_depths.groupBy("space")
        .applyInPandas(find_min_depth, "space string, depth int")
        .where("depth >= 0")
    )
    return replace(index, depths=materialize(depths, "depths"))


def nearest_approx(
    queries: DataFrame, index: CellIndex | SlotIndex, k: int
) -> DataFrame:
    """Find ``k`` approximate nearest items per materialized query and return materialized hits with exact distances.

    Each query probes the calibrated index to its space's depth, so its hits are independent of other queries. A query
    falls back to brute-force search if it finds fewer than ``k`` items or its space has no depth.
    """
    if k > index.max_k:
        raise ValueError(
            f"the index keeps {index.max_k} copies of a vector, too few for {k} neighbours"
        )
    hits = materialize(
        rank_hits(nearest_in_cells(index.probes(queries), index.members(), k), k),
        "hits",
    )
    fallback_queries = queries.join(hits.where(col("hit_rank") == k), "query", "anti")
    spaces = materialize(index.items.select("space").distinct(), "spaces")
    fallback_queries = materialize(
        lookup_join(fallback_queries, spaces, ["space"], "query", "inner"),
        "short-queries",
    )
    if fallback_queries.isEmpty():
        return hits
    return hits.join(fallback_queries, "query", "anti").unionByName(
        materialize(brute_force_search(fallback_queries, index.items, k), "hits")
    )
