"""Test that answering requests in bulk avoids redundant work. All texts and requests are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import brute_force
from tests.support.tables import assert_rows_equal, physical_plan
from tests.test_bound_tree import random_vectors
from tests.test_knowledge import documents
from tests.test_search import assert_tile_matches_brute_force, vectors
from ticketloom.functions.matrices import find_sorted
from ticketloom.operators.knowledge import KnowledgeIndex
from ticketloom.operators.retrieval import contexts
from ticketloom.operators.search import bound_tree, kernel, neighbours
from ticketloom.operators.triage import draft_answers
from ticketloom.plans import triage
from ticketloom.sources.workspace import materialize


def test_long_text_search_is_exact_without_expanding_tree_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    queries = brute_force.word_vectors(
        [" ".join(map(str, rng.integers(999, size=200))) for _ in range(70)], 256
    )
    monkeypatch.delattr(bound_tree.BoundTree, "_open")
    assert_tile_matches_brute_force(
        queries, random_vectors(rng, 1500, 40, 256), 2, sparse=True
    )


@pytest.mark.parametrize("best", [0, 127, 255])
def test_padding_node_is_counted_once(best):
    items = np.column_stack([np.linspace(0.1, 0.5, 256), np.zeros(256)])
    items[best, 0] = 0.9
    items[:, 1] = np.sqrt(1 - items[:, 0] ** 2)
    assert_tile_matches_brute_force(np.array([[1.0, 0.0]]), items, 2, sparse=True)


def test_duplicate_pruning_keeps_distinct_vectors_on_checksum_collision():
    items = np.tile([[1.0, 2.0], [2.0, 1.0]], (4, 1))
    item_table = pa.table(
        {"item": [{"id": i} for i in range(8)], "vector": vectors(items, False)}
    )
    assert kernel._prune_duplicate_items(item_table, 2)["item"].to_pylist() == [
        {"id": i} for i in range(4)
    ]


def test_find_sorted_handles_many_lookups_in_small_key_range():
    keys = np.array([0, 3, 7])
    lookup_values = np.arange(-5, 100)
    matches, key_indices = find_sorted(keys, lookup_values)
    assert (lookup_values[matches].tolist(), key_indices.tolist()) == (
        [0, 3, 7],
        [0, 1, 2],
    )


def test_search_does_not_rematerialize_stored_chunks(spark, tmp_path, monkeypatch):
    materialized = []

    def spy_materialize(df, purpose):
        materialized.append(purpose)
        return materialize(df, purpose)

    monkeypatch.setattr(neighbours, "BROADCAST_QUERIES", 0)
    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    index = KnowledgeIndex.build(
        documents(spark, one="feeder jam", two="loan rate"), str(tmp_path)
    )
    contexts_df = contexts(
        documents(spark, asked="jam"), "text", index.chunks(), index.encoder, k=1
    )
    assert_rows_equal(contexts_df, [("jam", "feeder jam")])
    assert "items" not in materialized


def test_requests_are_deduplicated_once_for_all_downstream_steps(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def spy_draft_answers(issues_df, *args, **kwargs):
        plans.append(physical_plan(issues_df))
        return draft_answers(issues_df, *args, **kwargs)

    monkeypatch.setattr(triage, "draft_answers", spy_draft_answers)
    answers_df = triage.triage_hosted_answers(spark, awkward_dir)
    assert answers_df.count() == answers_df.select("request_id").distinct().count() > 0
    assert "Exchange" not in plans[0]
