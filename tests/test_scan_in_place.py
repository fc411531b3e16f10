"""Test that a small query batch shuffles few candidates regardless of the item partition count."""

from tests.support.tables import assert_rows_equal, count_shuffled_rows
from tests.test_tile_sizes import unit_vectors
from ticketloom.operators.search import tiles


def test_candidate_count_does_not_scale_with_item_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    queries_df = unit_vectors(spark, 50, "id AS query")
    items_df = unit_vectors(spark, 5000, "struct(id) AS item", 10 * cores)
    hits_df = tiles.broadcast_search(queries_df, items_df, 1)
    assert count_shuffled_rows(hits_df) <= 50 * 2 * cores
    assert_rows_equal(
        hits_df.select("query", "item.id", "distance"), [(i, i, 0.0) for i in range(50)]
    )
