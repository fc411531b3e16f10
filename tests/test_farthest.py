"""Test that the worst-matched texts are found without scanning all chunks for every text."""

from tests.support.tables import assert_matches_sql
from ticketloom.operators.search import farthest
from ticketloom.plans.retrieval import kb_coverage_gaps
from ticketloom.plans.retrieval_sql import COVERAGE_GAPS


def test_coverage_gaps_are_exact_when_most_queries_are_pruned_early(
    spark, data_dir, monkeypatch
):
    search_sizes = []

    def spy_nearest(queries, items, k, original=farthest.nearest):
        search_sizes.append((queries.count(), items.count()))
        return original(queries, items, k)

    monkeypatch.setattr(farthest, "nearest", spy_nearest)
    monkeypatch.setattr(farthest, "FIRST_ITEMS", 45)
    monkeypatch.setattr(farthest, "FEW_QUERIES", 0)
    assert_matches_sql(kb_coverage_gaps(spark, data_dir), data_dir, COVERAGE_GAPS)
    (total_queries, first_chunk_count), *_, (last_query_count, total_chunks) = (
        search_sizes
    )
    assert first_chunk_count < total_chunks / 8 and last_query_count < total_queries / 4
