"""Tests for the shuffle volume of tiled vector search."""

from tests.support.tables import count_shuffled_rows
from ticketloom.operators.search import tiles


def unit_vectors(spark, num_rows: int, key_expr: str, num_partitions: int = 4):
    """Generate distinct sparse unit vectors with two non-zero entries each."""
    indices_expr = "array(int(id % 300), int(300 + id div 300))"
    vector_expr = f"named_struct('dim', 5000, 'slots', {indices_expr}, 'weights', array(0.6d, 0.8d)) AS vector"
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "'' AS space", key_expr, vector_expr
    )


def test_tile_size_accounts_for_vector_sparsity(spark):
    queries = unit_vectors(spark, 3000, "id AS query")
    items = unit_vectors(spark, 70_000, "struct(id) AS item")
    assert (
        count_shuffled_rows(tiles.brute_force_search(queries, items, 1))
        <= 70_000 + 2 * 3000
    )
