"""Support-agent prompt construction and word-level answer metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    concat,
    concat_ws,
    contains,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    when,
)

from ticketloom.functions.text import null_to_empty, text_key, distinct_words, words

INSTRUCTIONS = (
    "Act as a banking support agent. The context below is your only source: add nothing that it does not say.\n"
    "Write one reply with three parts, in this order:\n"
    "- an opening that is empathetic and formal;\n"
    "- the resolution steps;\n"
    "- every deadline, regulatory duty or escalation policy that applies."
)

# Phrases that mark a refusal and a simulated offline response. Either one forces a perfect overlap score.
REFUSAL_MARKER = "I do not know"
SIMULATED_MARKER = "[Simulated Response]"
BASE_SCORE = 0.5


def prompt_body(issue: Column | str, context: Column | str) -> Column:
    """Concatenate the context and issue under their headings, without truncation. Nulls become empty strings."""
    return concat(
        lit("Context:\n"),
        null_to_empty(context),
        lit("\n\nIssue:\n"),
        null_to_empty(issue),
    )


def prompt(
    issue: Column | str, context: Column | str, instructions: str = INSTRUCTIONS
) -> Column:
    """Build the full prompt: instructions, a blank line and the body."""
    return concat(lit(f"{instructions}\n\n"), prompt_body(issue, context))


def prompt_key(issue: Column | str, context: Column | str) -> Column:
    """Hash the issue and context. The issue is length-prefixed, so moving text between them changes the key."""
    issue = null_to_empty(issue)
    return text_key(concat_ws(":", octet_length(issue), issue, null_to_empty(context)))


def is_refusal(answer: Column | str) -> Column:
    """Return whether the answer contains the refusal marker."""
    return contains(answer, lit(REFUSAL_MARKER))


def is_simulated(answer: Column | str) -> Column:
    """Return whether the answer is marked as a simulated offline response."""
    return contains(answer, lit(SIMULATED_MARKER))


def has_marker(answer: Column | str) -> Column:
    """Return whether the answer is a refusal or a simulated response."""
    return is_refusal(answer) | is_simulated(answer)


def word_count(text: Column | str) -> Column:
    """Count the distinct words in the text, returning 0 for null."""
    return array_size(distinct_words(null_to_empty(text)))


def shared_words(source: Column | str, answer: Column | str) -> Column:
    """Count the distinct words of ``source`` that appear in the answer, returning null for a null answer."""
    return array_size(
        array_intersect(distinct_words(null_to_empty(source)), words(answer))
    )


def overlap_score(issue: Column | str, answer: Column | str) -> Column:
    """Return 0.5 plus the fraction of the issue's distinct words found in the answer, capped at 1.

    Refusals and simulated responses score 1. A null answer scores null, so a failed call never counts as a success.
    """
    overlap_ratio = shared_words(issue, answer) / greatest(word_count(issue), lit(1))
    return when(has_marker(answer), 1.0).when(
        isnotnull(answer), least(overlap_ratio + BASE_SCORE, lit(1.0))
    )
