"""Test that requests with the same text share a search. All files and requests are synthetic."""

from datetime import datetime, timedelta

import pytest

from tests.support.tables import assert_matches_sql, write_table
from ticketloom.functions.form import FORM_CHOICES
from ticketloom.plans.retrieval_sql import POINT_IN_TIME_HITS
from ticketloom.plans.streams import live_index_search_stream
from ticketloom.streaming import live_search

FORM = {field: values[0] for field, values in FORM_CHOICES.items()} | {
    "affected_customers": 1,
    "financial_impact": 1.0,
}


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(minutes=minute)


@pytest.mark.parametrize("edits, expected", [(5, [2, 2]), (90, [2, 2, 150])])
def test_falls_back_to_per_request_search_only_for_texts_with_many_candidates(
    spark, tmp_path, monkeypatch, edits, expected
):
    files = {
        "a.md": "card jam in a hall",
        "b.md": "card lost",
        "c.md": "loan rate",
        "d.md": "loan",
        "busy.md": "jam",
    }
    write_table(
        tmp_path,
        "kb_files",
        [{"source": source, "text": text} for source, text in files.items()],
    )
    base_edit = {"source": "busy.md", "edit_kind": "put"}
    edit_rows = [
        base_edit
        | {
            "edit_id": i,
            "edited_at": timestamp_at_minute(3 * i + 9),
            "text": f"card jam v{i}",
        }
        for i in range(edits)
    ]
    write_table(tmp_path, "kb_edits", edit_rows)
    texts = "card jam", "loan rate"
    requests = [
        {
            "request_id": i,
            "submitted_at": timestamp_at_minute(i),
            "short_description": texts[i % 2],
        }
        for i in range(300)
    ]
    write_table(tmp_path, "triage_requests", [FORM | request for request in requests])
    query_counts = []

    def spy_nearest(queries, items, k, original=live_search.nearest):
        query_counts.append(queries.count())
        return original(queries, items, k)

    monkeypatch.setattr(live_search, "nearest", spy_nearest)
    assert_matches_sql(
        live_index_search_stream(spark, str(tmp_path)), tmp_path, POINT_IN_TIME_HITS
    )
    assert query_counts == expected
