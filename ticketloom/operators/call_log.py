"""Metrics and backfills for the LLM call log. The log may contain duplicate rows for a call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from ticketloom.functions.answers import (
    has_marker,
    is_refusal,
    overlap_score,
    prompt_key,
    shared_words,
    word_count,
)
from ticketloom.functions.text import null_to_empty
from ticketloom.operators.generation import AnswerStore
from ticketloom.operators.joins import salted_join
from ticketloom.sources.workspace import materialize


def with_overlap(calls_df: DataFrame) -> DataFrame:
    """Add each answer's ``overlap_score`` and the values it is computed from."""
    return calls_df.withColumns(
        {
            "issue_words": word_count("issue"),
            "shared_words": shared_words("issue", "answer"),
            "has_marker": has_marker("answer"),
            "overlap_score": overlap_score("issue", "answer"),
        }
    )


def with_groundedness(calls_df: DataFrame) -> DataFrame:
    """Add ``groundedness`` (the fraction of answer words found in the context), its word counts and ``refused``."""
    counts_df = calls_df.withColumns(
        {
            "answer_words": word_count("answer"),
            "grounded_words": shared_words("context", "answer"),
        }
    )
    return counts_df.withColumns(
        {
            "groundedness": try_divide("grounded_words", "answer_words"),
            "refused": is_refusal("answer"),
        }
    )


def distinct_prompts(log_df: DataFrame) -> DataFrame:
    """Return each distinct (``issue``, ``context``) pair with its ``first_call_id`` and number of ``calls``.

    Calls are counted by the pair's hash, so each task shuffles the full text only once per pair.
    """
    keyed_df = log_df.fillna("", ["issue", "context"]).withColumn(
        "pair", prompt_key("issue", "context")
    )
    counts_df = keyed_df.groupBy("pair").agg(
        F.min("call_id").alias("first_call_id"),
        count_distinct("call_id").alias("calls"),
    )
    return (
        keyed_df.select("pair", "issue", "context")
        .dropDuplicates(["pair"])
        .join(counts_df, "pair")
        .drop("pair")
    )


def quota_usage(log_df: DataFrame) -> DataFrame:
    """Aggregate total and avoidable calls and characters sent, per run and day.

    A call is avoidable if its prompt was already answered in the same run. Texts are reduced to a hash and a length
    before any shuffle, including the one that deduplicates log rows.
    """
    calls_df = log_df.select(
        "run_id",
        struct("called_at", "call_id").alias("turn"),
        prompt_key("issue", "context").alias("prompt_key"),
        (
            length(null_to_empty("issue")).cast("bigint")
            + length(null_to_empty("context"))
        ).alias("chars"),
        isnull("answer").alias("failed"),
    )
    calls_df = materialize(calls_df.distinct(), "calls")
    answered_df = (
        calls_df.filter(~col("failed"))
        .groupBy("run_id", "prompt_key")
        .agg(F.min("turn").alias("answered"))
    )
    is_avoidable = col("turn") > col("answered")
    return (
        salted_join(calls_df, answered_df, ["run_id", "prompt_key"], "turn")
        .groupBy("run_id", to_date("turn.called_at").alias("call_day"))
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            count_distinct("prompt_key").alias("distinct_prompts"),
            count_if(is_avoidable).alias("avoidable_calls"),
            F.sum("chars").alias("sent_chars"),
            F.sum(when(is_avoidable, col("chars")).otherwise(0)).alias(
                "avoidable_chars"
            ),
        )
    )


def backfill_answers(log_df: DataFrame, answer_store: AnswerStore) -> DataFrame:
    """Return the latest logged answer per run and ticket, retrying the latest prompt where there is none.

    ``outcome`` is ``kept``, ``recovered`` or ``failed``. The model is called only for tickets without an answer.
    """
    is_unanswered = isnull("answer")
    call = struct(
        "call_id",
        "answer",
        when(is_unanswered, struct("issue", "context")).alias("prompt"),
    )
    tickets_df = log_df.groupBy("run_id", "number").agg(
        count_distinct("call_id").alias("attempts"),
        max_by(call, struct(~is_unanswered, "called_at", "call_id")).alias("call"),
    )
    tickets_df = materialize(
        tickets_df.select("run_id", "number", "attempts", "call.*"), "ticket-calls"
    )
    answered_df = tickets_df.filter(~is_unanswered).withColumn("outcome", lit("kept"))
    retried_df = answer_store.answer(
        tickets_df.filter(is_unanswered).select("*", "prompt.*").drop("answer"),
        "call_id",
    )
    retried_df = retried_df.withColumn(
        "outcome", when(is_unanswered, "failed").otherwise("recovered")
    )
    columns = "run_id", "number", "attempts", "call_id", "outcome", "answer"
    return answered_df.select(*columns).union(retried_df.select(*columns))
