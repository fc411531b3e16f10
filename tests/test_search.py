"""Compare each search strategy with a brute-force ranking in NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    collect_tuples,
)
from ticketloom.operators.search import kernel, neighbours
from ticketloom.plans import retrieval
from ticketloom.plans.knowledge_sql import CHUNKS
from ticketloom.plans.retrieval_sql import (
    CHANGED_CONTEXTS,
    REQUEST_HITS,
    SIMILAR_TICKETS,
)
from ticketloom.plans.tickets_sql import CLEAN_TICKETS
from ticketloom.sources.store import Table
from ticketloom.sources.tables import read_table
from ticketloom.sources.workspace import materialize


def vectors(matrix: np.ndarray, sparse: bool) -> pa.Array:
    vector_type = pa.struct(
        {
            "dim": pa.int32(),
            "slots": pa.list_(pa.int32()),
            "weights": pa.list_(pa.float64()),
        }
    )
    if sparse:
        return pa.array(
            [(len(row), np.flatnonzero(row).tolist(), row[row != 0]) for row in matrix],
            vector_type,
        )
    return pa.array([(len(row), None, row) for row in matrix], vector_type)


def assert_tile_matches_brute_force(
    queries: np.ndarray, items: np.ndarray, k: int, sparse: bool
) -> None:
    item_table = pa.table(
        {
            "item": [{"id": i} for i in range(len(items))],
            "vector": vectors(items, sparse),
        }
    )
    query_table = pa.table(
        {"query": range(len(queries)), "vector": vectors(queries, sparse)}
    )
    hits = kernel.search_tile(query_table, item_table[::-1], k).flatten()
    assert_rows_equal(
        hits,
        [
            (i, *hit)
            for i, query in enumerate(queries)
            for hit in brute_force.nearest(query, items, k)
        ],
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 3000),
    st.sampled_from([0, 2**20]),
    st.sampled_from([2**-20, 1, 2**80]),
)
def test_dense_tile_is_exact_despite_ties_offsets_and_extreme_scales(
    seed, num_items, offset, scale
):
    rng = np.random.default_rng(seed)
    queries, items = (
        (rng.integers(-2, 3, (num_rows, 3)) + offset) * float(scale)
        for num_rows in (70, num_items)
    )
    assert_tile_matches_brute_force(queries, items, 1 + seed % 4, sparse=False)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(*[st.lists(st.text("abc ", max_size=14), min_size=1, max_size=80)] * 2)
def test_sparse_tile_is_exact_despite_ties_and_zero_vectors(queries, items):
    assert_tile_matches_brute_force(
        brute_force.word_vectors(queries, 16),
        brute_force.word_vectors(items, 16),
        2,
        sparse=True,
    )


def test_sparse_tile_is_exact_when_active_dimensions_exceed_matrix_capacity():
    rng = np.random.default_rng(0)
    texts = [" ".join(map(str, rng.zipf(1.1, rng.integers(30)))) for _ in range(700)]
    matrix = brute_force.word_vectors(texts, 5000)
    assert matrix[60:].any(axis=0).sum() > 2 * kernel.MATRIX_SLOTS
    assert_tile_matches_brute_force(matrix[:80], matrix[60:], 3, sparse=True)


def test_approximate_search_falls_back_to_full_scan_for_edge_case_texts(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "CALIBRATION_QUERIES", 3)
    ranks_df = retrieval.ticket_passage_search_approx(spark, awkward_dir).select(
        "row_id", "hit_rank"
    )
    assert_matches_sql(
        ranks_df,
        awkward_dir,
        "SELECT row_id, unnest([1, 2]) AS hit_rank FROM raw_tickets",
    )


def test_most_approximate_hits_are_within_five_percent_of_exact_distance(
    spark, data_dir
):
    chunks = collect_tuples(
        query_duckdb(data_dir, f"FROM ({CHUNKS}) ORDER BY source, chunk_no")
    )
    chunk_ids = {chunk[:2]: i for i, chunk in enumerate(chunks)}
    texts = dict(
        collect_tuples(
            query_duckdb(
                data_dir, f"SELECT row_id, short_description FROM ({CLEAN_TICKETS})"
            )
        )
    )
    query_ids = {text: i for i, text in enumerate(set(texts.values()))}
    queries = brute_force.word_vectors(list(query_ids))
    distances = (
        queries.any(axis=1)[:, None]
        + 1
        - 2 * queries @ brute_force.word_vectors([c[2] for c in chunks]).T
    )
    exact_top_k = np.sort(distances)[:, :2]

    rows = collect_tuples(retrieval.ticket_passage_search_approx(spark, data_dir))
    hits = {
        (query_ids[texts[row_id]], rank, chunk_ids[source, chunk_no], distance)
        for row_id, rank, source, chunk_no, distance in rows
    }
    assert len(rows) == 2 * len(texts) and len(hits) == len(
        {hit[::2] for hit in hits}
    ) == 2 * len(query_ids)
    assert all(
        abs(distance - distances[query_id, chunk_id]) < 1e-9
        for query_id, _, chunk_id, distance in hits
    )
    assert (
        np.mean(
            [
                distance <= 1.05 * exact_top_k[query_id, rank - 1]
                for query_id, rank, _, distance in hits
            ]
        )
        >= 0.9
    )
