"""Find the queries farthest from their nearest item without comparing every query-item pair.

A query's distance to a sample of the items is an upper bound on its distance to the full set. Once that bound falls
below the exact distances of enough other queries in its group, the query cannot be among the farthest and is pruned.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from ticketloom.operators.joins import lookup_join
from ticketloom.operators.ranking import top_n_per_group
from ticketloom.operators.search.neighbours import nearest
from ticketloom.sources.workspace import materialize_and_clean_up, materialize

# Approximate size of the first item sample, and the factor by which the sample grows after each pruning round.
FIRST_ITEMS, GROWTH = 2**14, 4
# With this many queries or fewer, searching costs less than reading the items, so all items are searched in one pass.
FEW_QUERIES = 2**12
# Likely queries searched exactly up front, per requested result, to get a lower bound on a group's top distances.
PROBES_PER_RESULT = 20


def nearest_of_farthest(
    members: DataFrame, n: int, queries: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """Run ``nearest`` for the queries whose first hit is among the ``n`` farthest in a group, including ties.

    The result may also include other queries. ``members`` has one row per ``group`` and ``query`` in that group.
    """

    def prune_and_search() -> DataFrame:
        all_items = materialize(items, "items")
        remaining = queries
        cutoffs = None
        item_count = all_items.count()
        sample_size = FIRST_ITEMS
        while GROWTH * sample_size <= item_count and remaining.count() > FEW_QUERIES:
            sample = all_items.filter(
                pmod(xxhash64(lit("part"), "item"), lit(item_count)) < sample_size
            )
            bounds = remaining.select("query").join(
                nearest(remaining, sample, 1), "query", "left"
            )
            bounds = materialize(
                members.join(bounds.select("query", "distance"), "query"), "bounds"
            )
            if cutoffs is None:
                cutoffs = _compute_distance_cutoffs(bounds, queries, all_items, n)
            candidates = lookup_join(bounds, cutoffs, ["group"], "query").filter(
                "(distance < cutoff) IS NOT TRUE"
            )
            remaining = _filter_queries(remaining, candidates)
            sample_size *= GROWTH
        return nearest(remaining, all_items, k)

    return materialize_and_clean_up(queries.sparkSession, prune_and_search, "hits")


def _compute_distance_cutoffs(
    bounds: DataFrame, queries: DataFrame, items: DataFrame, n: int
) -> DataFrame:
    """Return ``cutoff``, a lower bound on the ``n``-th largest exact distance, per group of ``n`` or more queries."""
    probes = top_n_per_group(
        bounds, ["group"], [desc("distance"), "query"], PROBES_PER_RESULT * n, "_rank"
    )
    exact_hits = probes.select("group", "query").join(
        nearest(_filter_queries(queries, probes), items, 1), "query"
    )
    nth_farthest = top_n_per_group(
        exact_hits, ["group"], [desc("distance")], n, "_rank"
    ).filter(col("_rank") == n)
    return materialize(
        nth_farthest.select("group", col("distance").alias("cutoff")), "cutoffs"
    )


def _filter_queries(queries: DataFrame, chosen: DataFrame) -> DataFrame:
    return materialize(queries.join(chosen.select("query"), "query", "semi"), "queries")
