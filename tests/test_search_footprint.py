"""Test shuffle volume and shared workspace cleanup for large searches."""

from pathlib import Path

from tests.support.tables import assert_rows_equal, count_shuffled_rows
from tests.test_tile_sizes import unit_vectors
from ticketloom.operators.search import neighbours
from ticketloom.sources.workspace import materialize, get_shared_root


def test_items_are_shuffled_only_for_tiling_and_temporary_copy_is_removed(
    spark, monkeypatch
):
    shuffle_counts = {}

    def spy_materialize(df, purpose):
        shuffle_counts[purpose] = count_shuffled_rows(df)
        return materialize(df, purpose)

    monkeypatch.setattr(neighbours, "BROADCAST_QUERIES", 0)
    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    paths_before = set(Path(get_shared_root(spark)).glob("*/items-*"))
    hits_df = neighbours.nearest(
        unit_vectors(spark, 20, "id AS query"),
        unit_vectors(spark, 900, "struct(id) AS item"),
        1,
    )
    assert (
        shuffle_counts["items"] == 0
        and set(Path(get_shared_root(spark)).glob("*/items-*")) == paths_before
    )
    assert_rows_equal(hits_df.select("query", "item.id"), [(i, i) for i in range(20)])
