"""Streaming jobs match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.tables import (
    assert_matches_sql,
    read_rows,
    collect_dicts,
    write_table,
)
from ticketloom.plans import retrieval_sql, streams, streams_sql, tickets_sql
from ticketloom.sources.commits import CommitLog
from ticketloom.streaming.exports import ExportStreamProcessor
from ticketloom.streaming.runtime import STATE_SETTINGS, read_stream

# Maps each job to its streaming sources, its static tables and the reference SQL for its final result.
STREAMS = {
    streams.ticket_export_stream: (["raw_tickets"], [], streams_sql.TICKET_TOTALS),
    streams.kb_edit_stream: (["kb_edits"], ["kb_files"], streams_sql.EDITED_INDEX),
    streams.live_index_search_stream: (
        ["triage_requests", "kb_edits"],
        ["kb_files"],
        retrieval_sql.POINT_IN_TIME_HITS,
    ),
    streams.request_intake_stream: (["triage_requests"], [], streams_sql.HOURLY_INTAKE),
    streams.model_accuracy_stream: (["prediction_log"], [], streams_sql.WINDOW_METRICS),
    streams.answer_quality_stream: (
        ["answer_log"],
        [],
        streams_sql.DAILY_ANSWER_QUALITY,
    ),
    streams.triage_result_join_stream: (
        ["prediction_log", "answer_log"],
        ["model_runs"],
        streams_sql.JOINED_RESULTS,
    ),
}


def shuffle_and_split(data_dir: str, table_name: str) -> tuple[list[dict], list[dict]]:
    rows = read_rows(data_dir, table_name)
    random.Random(7).shuffle(rows)
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Inject a failure after a micro-batch is committed to one table but before the checkpoint records it."""
    original_publish = CommitLog.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped for the test")

    patch.setattr(CommitLog, "publish", publish_then_fail)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_data_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    stream_tables, static_tables, expected_sql = STREAMS[job]
    input_dir = str(tmp_path / "arrivals")
    out_dir = str(tmp_path / "out")
    for name in static_tables:
        write_table(input_dir, name, read_rows(awkward_dir, name))
    for name in stream_tables:
        write_table(input_dir, name, shuffle_and_split(awkward_dir, name)[0])
    assert_matches_sql(job(spark, input_dir, out_dir), input_dir, expected_sql)

    for name in stream_tables:
        write_table(input_dir, name, shuffle_and_split(awkward_dir, name)[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_after_first_write(patch)
        job(spark, input_dir, out_dir)
    assert_matches_sql(job(spark, input_dir, out_dir), awkward_dir, expected_sql)


def test_stream_reads_single_file_and_restores_session_config(spark, data_dir):
    assert Path(data_dir, "triage_requests.parquet").is_file()
    assert_matches_sql(
        streams.request_intake_stream(spark, data_dir),
        data_dir,
        streams_sql.HOURLY_INTAKE,
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_new_ticket_version_retracts_previous_version_from_totals(
    spark, awkward_dir, tmp_path
):
    earliest, *_, latest = sorted(
        read_rows(awkward_dir, "raw_tickets"), key=lambda row: row["exported_at"]
    )
    old_version = earliest | {
        "number": "T",
        "state": "New",
        "financial_impact": "1e300",
    }
    new_version = latest | {"number": "T", "state": "Closed", "financial_impact": "$1"}
    invalid_row = earliest | {"row_id": -1000, "number": ""}
    for batch in (
        [old_version],
        [new_version, invalid_row],
        [],
        [old_version | {"row_id": -1001}],
    ):
        write_table(tmp_path, "raw_tickets", batch)
    processor = ExportStreamProcessor(spark, str(tmp_path / "out"))
    processor.start(
        read_stream(spark, tmp_path / "raw_tickets.parquet", "raw_tickets", 1)
    ).awaitTermination()

    (total,) = collect_dicts(processor.totals.read())
    assert (total["state"], total["tickets"], total["financial_impact"]) == (
        "Closed",
        1,
        1.0,
    )
    assert_matches_sql(
        processor.store.tickets.read(), tmp_path, tickets_sql.CURRENT_TICKETS
    )
    assert collect_dicts(processor.store.quarantine.read()) == [invalid_row]
