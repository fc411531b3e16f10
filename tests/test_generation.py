"""Test answer generation using fake language models."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    collect_tuples,
    write_table,
)
from ticketloom.operators.generation import AnswerStore, LanguageModel
from ticketloom.plans.answers import answer_generation, answer_retry_backfill
from ticketloom.plans.answers_sql import BACKFILLED_ANSWERS
from ticketloom.retries import RetryPolicy
from ticketloom.sources.tables import create_local_df


def make_logging_model(
    log_path: Path, calls_allowed: int = 100, **options
) -> LanguageModel:
    """Return a fake model that logs each prompt's issue and refuses connections after ``calls_allowed`` calls."""
    log_path.touch()

    def reply(question):
        with log_path.open("a") as log_file:
            log_file.write(f"{question.issue}\n")
        return {
            "message": SimpleNamespace(content="m"),
            "mapping": {"content": "d"},
            "nothing": None,
        }.get(question.issue, question.context)

    def connect(temperature):
        if temperature != 0 or len(log_path.read_text().split()) >= calls_allowed:
            raise ConnectionError("out of quota")
        return reply

    return LanguageModel("logging", connect, retries=RetryPolicy(1), **options)


def make_prompts_df(spark, *issues: str):
    return create_local_df(
        spark,
        [(issue, "c") for issue in issues],
        {"issue": "string", "context": "string"},
    )


def test_replay_answers_every_distinct_prompt_and_records_failures(spark, awkward_dir):
    expected_sql = """
    SELECT min(call_id) AS first_call_id, count(DISTINCT call_id) AS calls, coalesce(issue, '') AS issue,
        nullif(context, '') AS answer, nullif(context, '') IS NULL AS failed
    FROM answer_log GROUP BY ALL"""
    answers_df = answer_generation(spark, awkward_dir)
    assert_matches_sql(answers_df.drop("error_message"), awkward_dir, expected_sql)
    assert all(
        failed == bool(message)
        for failed, message in collect_tuples(
            answers_df.select("failed", "error_message")
        )
    )


def test_prompts_are_deduplicated_and_only_failures_are_retried(spark, tmp_path):
    store = AnswerStore(
        spark, f"{tmp_path}/store", make_logging_model(tmp_path / "asked")
    )
    prompts_df = make_prompts_df(spark, "text", "text", "message", "mapping", "nothing")
    for _ in range(2):
        answers_df = store.answer(prompts_df, "issue").selectExpr(
            "issue", "answer", "error_message IS NOT NULL"
        )
        expected = [
            ("text", "c"),
            ("text", "c"),
            ("message", "m"),
            ("mapping", "d"),
            ("nothing", None),
        ]
        assert_rows_equal(
            answers_df, [(issue, answer, answer is None) for issue, answer in expected]
        )
    assert sorted((tmp_path / "asked").read_text().split()) == [
        "mapping",
        "message",
        "nothing",
        "nothing",
        "text",
    ]


def test_resumed_job_sends_only_unanswered_prompts(spark, tmp_path):
    log_path = tmp_path / "asked"
    prompts_df = make_prompts_df(spark, *"abcdef")
    quota_limited_model = make_logging_model(
        log_path, calls_allowed=3, max_tasks=1, prompts_per_task=2
    )
    with pytest.raises(Exception, match="out of quota"):
        AnswerStore(spark, f"{tmp_path}/store", quota_limited_model).answer(
            prompts_df, "issue"
        )
    assert len(log_path.read_text().split()) == 3
    answers_df = AnswerStore(
        spark, f"{tmp_path}/store", make_logging_model(log_path)
    ).answer(prompts_df, "issue")
    assert answers_df.filter("answer = 'c'").count() == 6
    assert sorted(log_path.read_text().split()) == list("abcdef")


def test_backfill_retries_only_unanswered_tickets_and_is_idempotent(spark, tmp_path):
    calls = [
        ("T1", "answered", ""),
        ("T1", "later", None),
        ("T2", "earlier", None),
        ("T2", "open", None),
    ]
    rows = [
        {
            "call_id": i,
            "run_id": 1,
            "number": number,
            "issue": issue,
            "context": "c",
            "answer": answer,
        }
        for i, (number, issue, answer) in enumerate(calls)
    ]
    write_table(tmp_path, "answer_log", rows)
    for _ in range(2):
        answers_df = answer_retry_backfill(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            make_logging_model(tmp_path / "asked"),
        )
        assert_matches_sql(answers_df, tmp_path, BACKFILLED_ANSWERS)
    assert (tmp_path / "asked").read_text().split() == ["open"]


def test_transient_failures_are_retried():
    divisors = iter([0, 0, 1, 0, 0])
    assert RetryPolicy(3, pause_seconds=0).call(lambda: 1 / next(divisors)) == 1
    with pytest.raises(ZeroDivisionError):
        RetryPolicy(2, pause_seconds=0).call(lambda: 1 / next(divisors))
