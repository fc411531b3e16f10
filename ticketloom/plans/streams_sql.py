"""DuckDB SQL equivalents of the streaming jobs' output tables after all input has been processed."""

from ticketloom.plans.answers_sql import SCORED_CALLS
from ticketloom.plans.evaluation_sql import (
    DECODED_SCORES,
    EVALUABLE_SCORES,
    SCORES,
    grouped_metrics_sql,
)
from ticketloom.plans.knowledge_sql import (
    LATEST_EDITS,
    EDITED_FILES,
    embedded_chunks_sql,
)
from ticketloom.plans.requests_sql import REQUESTS, REQUEST_VALIDATION_RESULTS
from ticketloom.plans.tickets_sql import CURRENT_TICKETS

TICKET_TOTALS = f"""
SELECT priority, state, count(*) AS tickets, sum(affected_customers)::BIGINT AS affected_customers,
    sum(financial_impact) AS financial_impact, max(exported_at) AS last_exported_at
FROM ({CURRENT_TICKETS}) GROUP BY 1, 2"""

EDITED_INDEX = f"""
SELECT chunks.*, edit_id FROM ({embedded_chunks_sql(EDITED_FILES)}) chunks LEFT JOIN ({LATEST_EDITS}) USING (source)"""

HOURLY_INTAKE = f"""
SELECT date_trunc('hour', submitted_at) AS hour_start, coalesce(contact_type, 'Unknown') AS contact_type,
    count(*) AS requests, count(*) FILTER (v.accepted) AS accepted, count(*) FILTER (NOT v.accepted) AS rejected,
    count(*) FILTER (v.accepted AND regulatory_risk = 'Yes') AS regulatory_requests,
    coalesce(sum(affected_customers) FILTER (v.accepted), 0)::BIGINT AS affected_customers
FROM ({REQUESTS}) JOIN ({REQUEST_VALIDATION_RESULTS}) v USING (request_id) GROUP BY 1, 2"""

WINDOW_METRICS = grouped_metrics_sql(
    "run_id, window_start",
    f"SELECT *, scored_at::DATE - unnest(range(7))::INT AS window_start FROM ({EVALUABLE_SCORES})",
)

DAILY_ANSWER_QUALITY = f"""
SELECT run_id, called_at::DATE AS call_day, count(*) AS calls, count(*) - count(answer) AS failed_calls,
    count(*) FILTER (contains(answer, 'I do not know')) AS refusals,
    count(*) FILTER (contains(answer, '[Simulated Response]')) AS simulated,
    avg(overlap_score) AS mean_score, avg(overlap_score) FILTER (NOT has_marker) AS mean_unmarked_score
FROM ({SCORED_CALLS}) GROUP BY 1, 2"""

JOINED_RESULTS = f"""
SELECT run_id, number, score_id, predicted_priority, call_id, answer, overlap_score
FROM (
    SELECT * FROM ({SCORES}) JOIN ({DECODED_SCORES}) USING (score_id, run_id, number)
    WHERE number <> '' AND NOT isnan(prediction)
    QUALIFY row_number() OVER (PARTITION BY run_id, number ORDER BY scored_at DESC, score_id DESC) = 1)
FULL JOIN (
    SELECT * FROM ({SCORED_CALLS}) WHERE number <> '' AND answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, number ORDER BY called_at DESC, call_id DESC) = 1
) USING (run_id, number)"""
