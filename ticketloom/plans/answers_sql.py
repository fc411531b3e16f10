"""DuckDB SQL reference queries for the answer jobs."""

from ticketloom.functions.answers import INSTRUCTIONS
from ticketloom.functions.text_sql import words
from ticketloom.plans.tickets_sql import CURRENT_RAW_TICKETS

CALLS = "SELECT DISTINCT * FROM answer_log"
_NULL_FILLED_CALLS = f"SELECT * REPLACE (coalesce(issue, '') AS issue, coalesce(context, '') AS context) FROM ({CALLS})"
_WORD_SETS = f"""
SELECT *, list_distinct({words("issue")}) AS issue_set, list_distinct({words("context")}) AS context_set,
    list_distinct({words("answer")}) AS answer_set
FROM ({_NULL_FILLED_CALLS})"""

PROMPTS = f"""
SELECT call_id, 'Context:\n' || context || '\n\nIssue:\n' || issue AS body, $${INSTRUCTIONS}\n\n$$ || body AS prompt
FROM ({_NULL_FILLED_CALLS})"""

BACKFILLED_ANSWERS = f"""
SELECT run_id, number, count(*) OVER ticket AS attempts, call_id,
    CASE WHEN calls.answer IS NOT NULL THEN 'kept' WHEN context <> '' THEN 'recovered' ELSE 'failed' END AS outcome,
    coalesce(calls.answer, nullif(context, '')) AS answer
FROM ({CALLS}) calls
WHERE number <> ''
WINDOW ticket AS (PARTITION BY run_id, number)
QUALIFY row_number() OVER (ticket ORDER BY calls.answer IS NULL, called_at DESC, call_id DESC) = 1"""

QUOTA_USAGE = f"""
SELECT run_id, called_at::DATE AS call_day, count(*) AS calls, count(*) - count(answer) AS failed_calls,
    count(DISTINCT (issue, context)) AS distinct_prompts, count(*) FILTER (answered_before > 0) AS avoidable_calls,
    sum(chars)::BIGINT AS sent_chars, coalesce(sum(chars) FILTER (answered_before > 0), 0)::BIGINT AS avoidable_chars
FROM (
    SELECT *, length(issue) + length(context) AS chars, count(answer) OVER (
        PARTITION BY run_id, issue, context ORDER BY called_at, call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS answered_before
    FROM ({_NULL_FILLED_CALLS}))
GROUP BY 1, 2"""

OVERLAP_SCORES = f"""
SELECT call_id, run_id, len(issue_set)::INT AS issue_words,
    CASE WHEN answer IS NOT NULL THEN len(list_intersect(issue_set, answer_set))::INT END AS shared_words,
    contains(answer, 'I do not know') OR contains(answer, '[Simulated Response]') AS has_marker,
    CASE WHEN answer IS NULL THEN NULL WHEN has_marker THEN 1 WHEN issue_words = 0 THEN 0.5
        ELSE least(1, 0.5 + shared_words / issue_words) END AS overlap_score
FROM ({_WORD_SETS})"""

SCORED_CALLS = (
    f"SELECT * FROM ({CALLS}) JOIN ({OVERLAP_SCORES}) USING (call_id, run_id)"
)

GROUNDEDNESS = f"""
SELECT call_id, run_id, len(answer_set)::INT AS answer_words,
    len(list_intersect(answer_set, context_set))::INT AS grounded_words,
    grounded_words / nullif(answer_words, 0) AS groundedness, contains(answer, 'I do not know') AS refused
FROM ({_WORD_SETS}) WHERE answer IS NOT NULL"""

WEAKEST_ANSWERS = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY overlap_score, called_at DESC, call_id)::INT AS review_rank,
    call_id, number, issue, answer, overlap_score,
    avg(overlap_score) OVER (PARTITION BY category) AS category_mean_score
FROM (
    SELECT calls.*, coalesce(tickets.category, 'Unknown') AS category
    FROM ({SCORED_CALLS}) calls LEFT JOIN ({CURRENT_RAW_TICKETS}) tickets USING (number)
    WHERE answer IS NOT NULL)
QUALIFY review_rank <= 10"""
