"""Tests for the end-to-end triage jobs and the CLI."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    read_rows,
    collect_dicts,
    collect_tuples,
    write_table,
)
from tests.support.workbooks import build_workbook
from ticketloom import cli
from ticketloom.functions.answers import INSTRUCTIONS
from ticketloom.operators.classifier import ForestSettings
from ticketloom.operators.encoders import HashedWords
from ticketloom.operators.generation import LanguageModel
from ticketloom.operators.offline_replies import QUOTING_MODEL
from ticketloom.operators.retrieval import InvertedIndex
from ticketloom.operators.triage import Triage, TriageResultStore
from ticketloom.plans import knowledge_sql, requests_sql, retrieval_sql, tickets_sql
from ticketloom.plans.requests import request_completion
from ticketloom.plans.retrieval import kb_index_hosted_encoder
from ticketloom.plans.streams import kb_edit_stream, request_triage_stream
from ticketloom.plans.triage import (
    RunSettings,
    deploy_missing_artifacts,
    frequent_issue_answers,
    sample_ticket_triage,
    stale_answer_redraft,
    support_run_end_to_end,
    ticket_triage_batch,
    triage_hosted_answers,
)
from ticketloom.schemas import PRIORITIES, TABLE_TYPES, TICKET_COLUMNS
from ticketloom.sources.store import Table
from ticketloom.sources.tables import create_local_df
from ticketloom.streaming.triage import RequestDesk

FIELDS = "contact_type, category, short_description, regulatory_risk"


def held_out_priorities(data_dir: str) -> dict[int, str]:
    test_ids_sql = (
        f"SELECT row_id FROM ({tickets_sql.SPLIT_ASSIGNMENTS}) WHERE side = 'test'"
    )
    held_out_sql = f"SELECT row_id, priority FROM ({tickets_sql.CLEAN_TICKETS}) WHERE row_id IN ({test_ids_sql})"
    return dict(collect_tuples(query_duckdb(data_dir, held_out_sql)))


def majority_class_share(priorities: dict[int, str]) -> float:
    return max(Counter(priorities.values()).values()) / len(priorities)


@pytest.fixture(scope="module")
def context_of(awkward_dir):
    chunk_table = query_duckdb(
        awkward_dir, f"FROM ({knowledge_sql.CHUNKS}) ORDER BY source, chunk_no"
    )
    chunks = chunk_table["chunk_text"].to_pylist()
    chunk_vectors = brute_force.word_vectors(chunks)

    def retrieve_context(text: str) -> str:
        return "\n".join(
            chunks[i]
            for i, _ in brute_force.nearest(
                brute_force.word_vectors([text]), chunk_vectors, 2
            )
        )

    return retrieve_context


def test_every_ticket_is_triaged_even_if_its_generation_fails(
    spark, awkward_dir, context_of, tmp_path
):
    def echo_context_or_time_out(question):
        if question.issue == "Unknown":
            raise TimeoutError
        return question.context

    model = LanguageModel.local("picky", echo_context_or_time_out)
    results_df = ticket_triage_batch(spark, awkward_dir, str(tmp_path), model=model)
    expected_sql = f"SELECT row_id, number, {FIELDS} FROM ({tickets_sql.CLEAN_TICKETS})"
    assert_matches_sql(
        results_df.drop("predicted_priority", "answer", "overlap_score"),
        awkward_dir,
        expected_sql,
    )
    for text, answer, score in set(
        collect_tuples(
            results_df.select("short_description", "answer", "overlap_score")
        )
    ):
        context = context_of(text)
        words = set(text.lower().split())
        overlap_ratio = len(words & set(context.lower().split())) / (len(words) or 1)
        assert (answer, score) == (
            (None, None)
            if text == "Unknown"
            else (context, min(1, 0.5 + overlap_ratio))
        )
    partition_values = {
        path.name.partition("=")[2]
        for path in tmp_path.glob("triage_results/*/predicted_priority=*")
    }
    assert (
        partition_values
        == {
            priority
            for (priority,) in collect_tuples(results_df.select("predicted_priority"))
        }
        > {"Low"}
    )


def test_streaming_triage_matches_batch_after_restart(
    spark, awkward_dir, context_of, tmp_path, monkeypatch
):
    input_dir = f"{tmp_path}/arrivals"
    out_dir = f"{tmp_path}/out"
    (run,) = collect_dicts(support_run_end_to_end(spark, awkward_dir, out_dir))
    counts_sql = f"""SELECT (SELECT count(*) FROM raw_tickets),
        (SELECT count(*) FROM ({knowledge_sql.documents_sql(knowledge_sql.FILES)})),
        (SELECT count(*) FROM ({knowledge_sql.CHUNKS})),
        (SELECT count(*) FROM raw_tickets WHERE contact_type = 'ATM Alert')"""
    expected = (
        50,
        6,
        500,
        50,
        2,
        "hashed-words",
        *collect_tuples(query_duckdb(awkward_dir, counts_sql))[0],
    )
    assert tuple(run.values())[1:11] == expected
    assert (
        0 < run["f1_score"] <= 1
        and 0 < run["accuracy"] <= 1
        and 0.5 <= run["overlap_score"] <= 1
    )

    requests = read_rows(awkward_dir, "triage_requests")
    write_table(input_dir, "triage_requests", requests[100:])
    original_append = TriageResultStore.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(TriageResultStore, "append", append_then_fail)
        request_triage_stream(spark, input_dir, out_dir)
    write_table(input_dir, "triage_requests", requests[:150])
    results_df = request_triage_stream(spark, input_dir, out_dir)

    accepted_sql = f"SELECT request_id, sys_created_on AS submitted_at, {FIELDS} FROM ({requests_sql.COMPLETED_REQUESTS})"
    assert_matches_sql(
        results_df.drop("predicted_priority", "answer"), awkward_dir, accepted_sql
    )
    classifier = Triage.open(spark, f"{out_dir}/runs/{run['run_id']}").classifier
    batch_rows = collect_dicts(classifier.score(request_completion(spark, awkward_dir)))
    expected = [
        (
            row["request_id"],
            row["predicted_priority"],
            context_of(row["short_description"]),
        )
        for row in batch_rows
    ]
    assert_rows_equal(
        results_df.select("request_id", "predicted_priority", "answer"), expected
    )
    rejected_df = (
        Table(spark, f"{out_dir}/refused_requests")
        .read()
        .select("request_id", "failed_fields")
    )
    rejected_sql = f"SELECT request_id, failed_fields FROM ({requests_sql.REQUEST_VALIDATION_RESULTS}) WHERE NOT accepted"
    assert_matches_sql(rejected_df, awkward_dir, rejected_sql)


def test_custom_model_receives_instructions_context_and_issue(
    spark, awkward_dir, context_of
):
    echo_model = LanguageModel(
        "echo", lambda temperature: lambda question: f"{temperature}|{question}"
    )
    replies = triage_hosted_answers(spark, awkward_dir, model=echo_model)
    assert replies.count() == len(
        query_duckdb(awkward_dir, requests_sql.COMPLETED_REQUESTS)
    )
    for issue, answer in set(
        collect_tuples(replies.select("short_description", "answer"))
    ):
        assert (
            answer
            == f"0|{INSTRUCTIONS}\n\nContext:\n{context_of(issue)}\n\nIssue:\n{issue}"
        )


def test_returns_prompts_without_answers_when_no_model_is_given(
    spark, awkward_dir, context_of
):
    replies = collect_dicts(triage_hosted_answers(spark, awkward_dir))
    assert len(replies) == len(
        query_duckdb(awkward_dir, requests_sql.COMPLETED_REQUESTS)
    )
    for reply in replies:
        issue = reply["short_description"]
        context = context_of(reply["short_description"])
        assert (
            reply["prompt"]
            == f"{INSTRUCTIONS}\n\nContext:\n{context}\n\nIssue:\n{issue}"
        )
        assert (reply["context"], reply["answer"], reply["overlap_score"]) == (
            context,
            None,
            None,
        )


def test_batch_beats_majority_baseline_and_other_jobs_preserve_its_deployment(
    spark, data_dir, tmp_path
):
    out_dir = str(tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    predictions = dict(
        collect_tuples(
            ticket_triage_batch(spark, data_dir, out_dir).select(
                "row_id", "predicted_priority"
            )
        )
    )
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    labels = held_out_priorities(data_dir)
    assert (
        sum(predictions[row_id] == label for row_id, label in labels.items())
        / len(labels)
        >= majority_class_share(labels) + 0.15
    )

    kb_edit_stream(spark, data_dir, out_dir)
    logs = [
        Table(spark, f"{out_dir}/{name}").log
        for name in ("priority_model", "knowledge_index", "triage_results")
    ]
    commits_before = [log.commits() for log in logs]
    for job in (sample_ticket_triage, frequent_issue_answers, triage_hosted_answers):
        assert not job(spark, data_dir, out_dir).isEmpty()
    assert not kb_index_hosted_encoder(
        spark, data_dir, out_dir, HashedWords(64)
    ).isEmpty()
    assert [log.commits() for log in logs] == commits_before


def test_end_to_end_run_beats_majority_baseline(spark, data_dir):
    (run,) = collect_dicts(support_run_end_to_end(spark, data_dir))
    assert run["accuracy"] >= majority_class_share(held_out_priorities(data_dir)) + 0.15


def test_failed_requests_are_retried_and_answered_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    out_dir = str(tmp_path)
    accepted_sql = f"SELECT request_id FROM ({requests_sql.COMPLETED_REQUESTS})"
    deploy_missing_artifacts(
        spark, awkward_dir, out_dir, RunSettings(ForestSettings(num_trees=2))
    )
    flaky_model = replace(
        QUOTING_MODEL,
        connect=lambda temperature: lambda question: [question.context][
            len(question.issue) % 2
        ],
    )
    answered_df = request_triage_stream(
        spark, awkward_dir, out_dir, model=flaky_model
    ).select("request_id")
    processor = RequestDesk(spark, out_dir, HashedWords(), QUOTING_MODEL)
    pending_df = (
        processor.unanswered.read()
        .filter("error_message LIKE 'IndexError%'")
        .select("request_id")
    )
    assert not pending_df.isEmpty()
    assert_matches_sql(answered_df.union(pending_df), awkward_dir, accepted_sql)

    def fail_upsert(*args):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(processor.unanswered, "upsert", fail_upsert)
        processor.retry()
    answered_df = request_triage_stream(spark, awkward_dir, out_dir).dropna(
        subset=["answer"]
    )
    assert_matches_sql(answered_df.select("request_id"), awkward_dir, accepted_sql)
    assert processor.unanswered.read().dropna(subset=["error_message"]).isEmpty()


def test_failed_redraft_keeps_previous_answer_and_is_retried(
    spark, awkward_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"
    for name in ("triage_requests", "kb_files", "kb_edits"):
        write_table(
            tmp_path, name, [] if name == "kb_edits" else read_rows(awkward_dir, name)
        )
    original_answers = collect_tuples(
        stale_answer_redraft(spark, str(tmp_path), out_dir)
    )
    unavailable_model = replace(
        QUOTING_MODEL, connect=lambda temperature: lambda question: None
    )
    assert_rows_equal(
        stale_answer_redraft(spark, awkward_dir, out_dir, model=unavailable_model),
        original_answers,
    )
    redrafted_df = stale_answer_redraft(spark, awkward_dir, out_dir)
    assert not redrafted_df.filter("redrafted").isEmpty()
    assert_matches_sql(redrafted_df, awkward_dir, retrieval_sql.REDRAFTED_ANSWERS)


def test_sample_triage_answers_first_ticket_in_channel(spark, awkward_dir, context_of):
    sample_df = sample_ticket_triage(
        spark, awkward_dir, settings=RunSettings(ForestSettings(num_trees=2))
    )
    ((*ticket, priority, answer, _),) = collect_tuples(sample_df)
    assert [tuple(ticket)] == collect_tuples(
        query_duckdb(awkward_dir, tickets_sql.FIRST_ALERT_TICKET)
    )
    assert priority in PRIORITIES and answer == context_of(ticket[4])


def test_precomputed_answers_are_served_when_model_is_unavailable(
    spark, awkward_dir, context_of, tmp_path
):
    precomputed_df = frequent_issue_answers(spark, awkward_dir, str(tmp_path))
    answers = dict(collect_tuples(precomputed_df.select("short_description", "answer")))
    assert answers and all(
        answer == context_of(issue) for issue, answer in answers.items()
    )
    unavailable_model = replace(
        QUOTING_MODEL, connect=lambda temperature: lambda question: None
    )
    replies = collect_tuples(
        triage_hosted_answers(
            spark, awkward_dir, str(tmp_path), model=unavailable_model
        )
    )
    assert any(row[2] for row in replies) and all(
        answer == answers.get(issue) for _, issue, answer, *_ in replies
    )


def test_cli_runs_end_to_end_from_workbook_to_answer(spark, tmp_path, capsys):
    tickets = [
        {"number": f"T{i}", "priority": "High", "short_description": "card stuck"}
        for i in range(20)
    ]
    sheet = [
        list(TICKET_COLUMNS),
        *([ticket.get(name) for name in TICKET_COLUMNS] for ticket in tickets),
    ]
    Path(tmp_path, "ticket data.xlsx").write_bytes(build_workbook(sheet))
    Path(tmp_path, "docs").mkdir()
    common_args = ["--out", f"{tmp_path}/out"]
    run_args = [
        "run",
        "--tickets",
        f"{tmp_path}/ticket data.xlsx",
        "--format",
        "xlsx",
        "--knowledge",
        f"{tmp_path}/docs",
    ]

    with pytest.raises(SystemExit, match="cannot start"):
        cli.main(["serve", "--requests", str(tmp_path), *common_args])
    cli.main([*run_args, *common_args, "--trees", "2", "--channel", ""])
    Path(tmp_path, "docs", "cards.md").write_text("Open the card slot.")
    cli.main(
        [
            *run_args,
            *common_args,
            "--trees",
            "3",
            "--balanced",
            "--without-resolution-time",
        ]
    )
    runs = Table(spark, f"{tmp_path}/out/run_records").read()
    assert_rows_equal(
        runs.select("num_trees", "chunks", "answered", "overlap_score"),
        [(2, 0, 20, 0.5), (3, 1, 0, None)],
    )

    capsys.readouterr()
    cli.main(["ask", "My card is stuck", "--impact", "High", *common_args])
    assert capsys.readouterr().out == "Priority: High\n\nOpen the card slot.\n"
    with pytest.raises(SystemExit, match="affected_customers"):
        cli.main(
            ["ask", "My card is stuck", "--affected-customers", "-1", *common_args]
        )
    with pytest.raises(SystemExit, match="not been calibrated"):
        cli.main(["ask", "My card is stuck", "--approximate", *common_args])


def test_approximate_serving_reuses_inverted_index_until_a_file_is_edited(
    spark, awkward_dir, tmp_path, capsys
):
    common_args = ["--out", str(tmp_path), "--approximate"]
    table_paths = {name: f"{awkward_dir}/{name}.parquet" for name in TABLE_TYPES}
    cli.main(
        [
            "run",
            "--tickets",
            table_paths["raw_tickets"],
            "--knowledge",
            table_paths["kb_files"],
            "--trees",
            "2",
            *common_args,
        ]
    )
    processor = RequestDesk(
        spark, str(tmp_path), HashedWords(), QUOTING_MODEL, approximate=True
    )
    inverted_index = InvertedIndex(processor.triage.index)
    assert not inverted_index.current()[1].heads.isEmpty()

    cli.main(["serve", "--requests", table_paths["triage_requests"], *common_args])
    accepted_sql = f"SELECT request_id FROM ({requests_sql.COMPLETED_REQUESTS})"
    assert_matches_sql(
        processor.results.read().filter("answer != ''").select("request_id"),
        awkward_dir,
        accepted_sql,
    )
    assert len(inverted_index.log.commits()) == 1

    edit = 1, "zebras.md", datetime(2025, 1, 1), "put", "Zebras chew receipts."
    processor.triage.index.apply_edits(
        create_local_df(spark, [edit], TABLE_TYPES["kb_edits"])
    )
    capsys.readouterr()
    cli.main(["ask", "Zebras chew receipts.", *common_args])
    assert capsys.readouterr().out.splitlines()[2] == "Zebras chew receipts."
    assert len(inverted_index.log.commits()) == 2


def test_cli_runs_job_by_name(spark, awkward_dir, tmp_path):
    cli.main(
        ["job", "ticket_split", "--data", awkward_dir, "--save", f"{tmp_path}/sides"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/sides"),
        awkward_dir,
        tickets_sql.SPLIT_ASSIGNMENTS,
    )
