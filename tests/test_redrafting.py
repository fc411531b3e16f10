"""Test that redrafting recomputes only search results that edits could affect. All texts are synthetic."""

import pytest

from tests.support.tables import assert_rows_equal, collect_tuples
from ticketloom.operators import redrafting
from ticketloom.operators.generation import AnswerStore
from ticketloom.operators.knowledge import KnowledgeIndex
from ticketloom.operators.offline_replies import QUOTING_MODEL
from ticketloom.operators.search import neighbours


def documents(spark, text: str):
    return spark.range(40).selectExpr(
        "format_string('%02d.md', id) AS source", f"{text} AS text"
    )


@pytest.fixture
def drafts(spark, tmp_path) -> redrafting.DraftStore:
    """Return a draft store with ten requests, each equidistant from its four nearest documents."""
    index = KnowledgeIndex.build(
        documents(spark, "concat('topic', id div 4, ' step', id % 4)"),
        f"{tmp_path}/index",
    )
    store = redrafting.DraftStore(
        spark,
        f"{tmp_path}/drafts",
        index,
        AnswerStore(spark, str(tmp_path), QUOTING_MODEL),
    )
    store.add(
        spark.range(10).selectExpr(
            "id AS request_id", "concat('topic', id) AS short_description"
        )
    )
    return store


def test_only_queries_with_invalidated_hits_rescan_all_chunks(
    spark, drafts, monkeypatch
):
    search_sizes = []

    def spy_nearest(queries, items, k, original=neighbours.nearest):
        search_sizes.append((queries.count(), items.count()))
        return original(queries, items, k)

    for module in (neighbours, redrafting):
        monkeypatch.setattr(module, "nearest", spy_nearest, raising=False)
    answers = dict(collect_tuples(drafts.read().select("request_id", "answer")))
    edit_rows = [
        (1, "00.md", "delete", None),
        (2, "new.md", "put", "topic1"),
        (3, "08a.md", "put", "topic2 tie"),
    ]
    edit_rows += [
        (4, "13a.md", "put", "topic3 tie"),
        (5, "16.md", "put", "topic4 step0"),
    ]
    edits_df = spark.createDataFrame(
        edit_rows, "edit_id bigint, source string, edit_kind string, text string"
    )
    drafts.index.apply_edits(
        edits_df.selectExpr("*", "timestamp_ntz'2025-01-01' AS edited_at")
    )
    drafts.redraft()
    answers |= {
        0: "topic0 step1\ntopic0 step2",
        1: "topic1\ntopic1 step0",
        2: "topic2 step0\ntopic2 tie",
    }
    expected = [
        (request_id, request_id < 3, answer) for request_id, answer in answers.items()
    ]
    assert_rows_equal(
        drafts.read().select("request_id", "redrafted", "answer"), expected
    )
    assert search_sizes == [(10, 4), (1, 42)]


def test_index_rebuild_invalidates_cached_hits(spark, drafts, tmp_path):
    KnowledgeIndex.build(
        documents(spark, "concat('topic', id % 10)"), f"{tmp_path}/index"
    )
    drafts.redraft()
    assert_rows_equal(
        drafts.read().select("request_id", "answer"),
        [(i, f"topic{i}\ntopic{i}") for i in range(10)],
    )
