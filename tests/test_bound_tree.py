"""Test that sparse search bounds prune most items without missing a nearest neighbor. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from tests.support.tables import assert_rows_equal
from tests.test_search import assert_tile_matches_brute_force, vectors
from ticketloom.operators.search import bound_tree, kernel


def random_vectors(
    rng: np.random.Generator, num_rows: int, max_words: int, dim: int
) -> np.ndarray:
    texts = [
        " ".join(map(str, rng.zipf(1.1, rng.integers(max_words))))
        for _ in range(num_rows)
    ]
    return brute_force.word_vectors(texts, dim)


def test_prunes_most_items_before_scoring(monkeypatch):
    rng, scanned_counts = np.random.default_rng(0), []

    def spy_open(tree, queries, rows, nodes, original_open=bound_tree.BoundTree._open):
        scanned_counts.append(len(nodes) * bound_tree.NODE_ITEMS)
        return original_open(tree, queries, rows, nodes)

    monkeypatch.setattr(bound_tree.BoundTree, "_open", spy_open)
    assert_tile_matches_brute_force(
        random_vectors(rng, 50, 10, 256),
        random_vectors(rng, 8000, 40, 256),
        2,
        sparse=True,
    )
    assert 0 < sum(scanned_counts) < 50 * 8000 / 10


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 600),
    st.sampled_from([3, 12, 900]),
    st.sampled_from([1, 2, 5, 200]),
)
def test_search_is_exact_with_validity_intervals_radii_posting_lists_and_skewed_weights(
    seed, num_items, max_words, k
):
    rng = np.random.default_rng(seed)
    queries = random_vectors(rng, 40, max_words, 400)
    items = random_vectors(rng, num_items, 8, 400)
    queries *= 10.0 ** rng.uniform(-(seed % 3) * 6, 0, 400)
    queries /= np.where(queries.any(axis=1), np.linalg.norm(queries, axis=1), 1)[
        :, None
    ]
    query_times = rng.integers(0, 10, 40)
    valid_from = rng.integers(0, 8, num_items)
    valid_to = valid_from + rng.integers(1, 6, num_items)
    radii = rng.choice([None, 0.5, 1.0, 1.5, 2.0], 40).tolist()
    query_table = pa.table(
        {
            "query": range(40),
            "vector": vectors(queries, True),
            "time": query_times,
            "within": radii,
        }
    )
    item_keys = [{"id": row} for row in range(num_items)]
    item_table = pa.table(
        {
            "item": item_keys,
            "vector": vectors(items, True),
            "since": valid_from,
            "until": valid_to,
        }
    )
    expected = []
    for query_id, (query, query_time, radius) in enumerate(
        zip(queries, query_times, radii)
    ):
        valid_ids = np.flatnonzero((valid_from <= query_time) & (query_time < valid_to))
        hits = brute_force.nearest(query, items[valid_ids], k)
        expected += [
            (query_id, int(valid_ids[row]), distance)
            for row, distance in hits
            if distance <= (radius or np.inf)
        ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bound_tree, "NODE_SLOTS", (0, 20, 1024, 1024)[seed % 4])
        assert_rows_equal(
            kernel.search_tile(query_table, item_table, k).flatten(), expected
        )


def test_search_is_exact_for_signed_unnormalized_sparse_vectors():
    rng = np.random.default_rng(0)
    queries, items = (
        rng.integers(-2, 3, (num_rows, 30)) * (rng.random((num_rows, 30)) < 0.2)
        for num_rows in (60, 500)
    )
    assert_tile_matches_brute_force(
        queries.astype(float), items.astype(float), 3, sparse=True
    )


def test_similar_items_are_distributed_across_initially_probed_nodes():
    items = np.zeros((32 * bound_tree.TRIED_NODES * bound_tree.NODE_ITEMS, 2))
    items[:, 0] = np.arange(len(items)) % 32 == 0
    items[:, 1] = 1 - items[:, 0]
    tree = bound_tree.BoundTree(vectors(items[:1], True), vectors(items, True), 2)
    assert (
        items[tree.order, 0].reshape(bound_tree.TRIED_NODES, -1).sum(axis=1)
        == bound_tree.NODE_ITEMS
    ).all()
