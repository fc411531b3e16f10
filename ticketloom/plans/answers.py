"""Render prompts, generate answers, and score the answers in the call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, desc, isnotnull, isnull

from ticketloom.functions.answers import (
    INSTRUCTIONS,
    overlap_score,
    prompt,
    prompt_body,
)
from ticketloom.operators.call_log import (
    backfill_answers,
    distinct_prompts,
    quota_usage,
    with_groundedness,
    with_overlap,
)
from ticketloom.operators.generation import AnswerStore, LanguageModel
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.offline_replies import STRICT_QUOTING_MODEL
from ticketloom.operators.ranking import top_n_per_group
from ticketloom.operators.tickets import has_ticket_number, with_ticket_fields
from ticketloom.sources.layout import REPLY_FOLDER
from ticketloom.sources.store import KeyedTable
from ticketloom.sources.tables import read_feed, read_table, repartition_small_scan
from ticketloom.sources.workspace import materialize, resolve_output_folder


def prompt_render(
    spark: SparkSession, data_dir: str, instructions: str = INSTRUCTIONS
) -> DataFrame:
    """Render the exact prompt for each logged call, along with its ``body`` without the instructions.

    The issue and context are inserted verbatim; nothing in them is interpreted as a placeholder.
    """
    return read_feed(spark, data_dir, "answer_log").select(
        "call_id",
        prompt_body("issue", "context").alias("body"),
        prompt("issue", "context", instructions).alias("prompt"),
    )


def answer_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: LanguageModel = STRICT_QUOTING_MODEL,
) -> DataFrame:
    """Replay each distinct logged prompt against a language model to evaluate it on real traffic.

    Returns one row per prompt with its number of logged ``calls``. Failed prompts have a null answer and an
    ``error_message``. Responses are cached, so a rerun requests only the missing ones.
    """
    prompts = distinct_prompts(read_table(spark, data_dir, "answer_log"))
    answer_store = AnswerStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/{REPLY_FOLDER}", model
    )
    return answer_store.answer(
        materialize(prompts, "logged-prompts"), "first_call_id"
    ).select(
        "first_call_id",
        "calls",
        "issue",
        "answer",
        isnull("answer").alias("failed"),
        "error_message",
    )


def answer_retry_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: LanguageModel = STRICT_QUOTING_MODEL,
) -> DataFrame:
    """Backfill one answer per run and ticket, calling the model only where all logged calls failed.

    ``outcome`` is ``kept``, ``recovered`` or ``failed``. New or changed rows are upserted into ``ticket_answers``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    calls = read_table(spark, data_dir, "answer_log").filter(has_ticket_number())
    answers = backfill_answers(
        calls, AnswerStore(spark, f"{out_dir}/{REPLY_FOLDER}", model)
    )
    table = KeyedTable(spark, f"{out_dir}/ticket_answers", ["run_id", "number"])
    table.upsert(answers.subtract(table.read()) if table.exists() else answers)
    return table.read()


def generation_quota_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, failed and avoidable model calls per run and day.

    A call is avoidable if its run already had an answer to the same prompt, so a response cache would have served it.
    """
    return quota_usage(read_table(spark, data_dir, "answer_log"))


def answer_overlap_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged answer from 0.5 to 1 by its word overlap with the issue.

    Refusals and canned responses score 1, so check ``has_marker`` alongside the score. Failed calls have a null score.
    """
    scored_df = with_overlap(
        repartition_small_scan(read_table(spark, data_dir, "answer_log"))
    )
    # Deduplicate log rows after scoring, once the text columns have been dropped.
    metrics_df = scored_df.select(
        "call_id",
        "run_id",
        "issue_words",
        "shared_words",
        "has_marker",
        "overlap_score",
    )
    return metrics_df.dropDuplicates(["call_id"])


def answer_groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged answer by the fraction of its words that also occur in its context.

    A low score suggests hallucination, which the overlap score cannot detect.
    """
    scored_df = with_groundedness(
        repartition_small_scan(read_table(spark, data_dir, "answer_log")).filter(
            isnotnull("answer")
        )
    )
    metrics_df = scored_df.select(
        "call_id", "run_id", "answer_words", "grounded_words", "groundedness", "refused"
    )
    return metrics_df.dropDuplicates(["call_id"])


def weakest_answers_by_category(
    spark: SparkSession, data_dir: str, per_category: int = 10
) -> DataFrame:
    """Select the lowest-scoring answers in each ticket category for manual review.

    Ties are broken by most recent call. ``category_mean_score`` is computed over all answers in the category.
    """
    calls = read_table(spark, data_dir, "answer_log").filter(isnotnull("answer"))
    score_col = overlap_score("issue", "answer").alias("overlap_score")
    scores = materialize(
        repartition_small_scan(calls)
        .select("call_id", "number", "called_at", score_col)
        .distinct(),
        "answer-scores",
    )
    scores = with_ticket_fields(
        scores, read_table(spark, data_dir, "raw_tickets"), ["category"], "call_id"
    )
    scores = materialize(scores, "category-scores")
    sort_order = ["overlap_score", desc("called_at"), "call_id"]
    review_queue = top_n_per_group(
        scores, ["category"], sort_order, per_category, "review_rank"
    ).join(
        scores.groupBy("category").agg(
            avg("overlap_score").alias("category_mean_score")
        ),
        "category",
    )
    # Fetch the text columns from the log only for calls in the review queue.
    texts = calls.select("call_id", "issue", "answer")
    review_df = lookup_join(
        texts, materialize(review_queue, "queue"), ["call_id"], "call_id", "inner"
    ).dropDuplicates(["call_id"])
    return review_df.select(
        "category",
        "review_rank",
        "call_id",
        "number",
        "issue",
        "answer",
        "overlap_score",
        "category_mean_score",
    )
