"""DuckDB SQL equivalents of the retrieval jobs. They use brute-force search, so they only suit small tables."""

from ticketloom.functions.text_sql import is_blank, word_weights, words
from ticketloom.plans.knowledge_sql import (
    CHUNKS,
    EDITED_FILES,
    FILES,
    chunks_sql,
    documents_sql,
)
from ticketloom.plans.requests_sql import COMPLETED_REQUESTS, REQUESTS
from ticketloom.plans.tickets_sql import CURRENT_RAW_TICKETS

_REQUESTS_WITH_DESCRIPTION = f"SELECT *, short_description AS text, '' AS pool FROM ({REQUESTS}) WHERE short_description <> ''"


def _nearest_neighbours_sql(queries: str, candidates: str, tie_break: str) -> str:
    """Build SQL for the two nearest candidates per distinct ``query_text``. Both inputs need ``pool`` and ``text``."""
    return f"""
    WITH asked AS (SELECT DISTINCT pool, text FROM ({queries})), stored AS ({candidates}),
    products AS (
        SELECT q.text AS query_text, c.text, sum(q.weight * c.weight) AS product
        FROM ({word_weights("FROM asked")}) q JOIN ({word_weights("FROM stored")}) c USING (slot) GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY pool, query_text ORDER BY distance, {tie_break})::INT AS hit_rank
    FROM (
        SELECT *, abs(round(query_length + length - 2 * coalesce(product, 0), 9)) AS distance
        FROM (SELECT pool, text AS query_text, (NOT {is_blank("text")})::INT AS query_length FROM asked)
        JOIN (SELECT *, (NOT {is_blank("text")})::INT AS length FROM stored) USING (pool)
        LEFT JOIN products USING (query_text, text))
    QUALIFY hit_rank <= 2"""


def _chunk_hits_sql(chunks: str) -> str:
    return _nearest_neighbours_sql(
        _REQUESTS_WITH_DESCRIPTION,
        f"SELECT *, chunk_text AS text, '' AS pool FROM ({chunks})",
        "source, chunk_no",
    )


def _rare_word_hits_sql(chunks: str) -> str:
    """Build SQL like ``_chunk_hits_sql``, but with one vector slot per word and IDF-weighted query terms."""

    def word_counts_sql(table: str) -> str:
        tokens = f"SELECT text, unnest({words('text')}) AS word FROM (SELECT DISTINCT text FROM {table})"
        return f"(SELECT text, word, count(*) AS n FROM ({tokens}) GROUP BY ALL)"

    def l2_normalize_sql(weights: str) -> str:
        return f"(SELECT text, word, n / sqrt(sum(n * n) OVER (PARTITION BY text)) AS weight FROM {weights})"

    return f"""
    WITH stored AS (SELECT source, chunk_no, chunk_text AS text FROM ({chunks})), asked AS ({_REQUESTS_WITH_DESCRIPTION}),
    rarities AS (
        SELECT word, ln(1 + (SELECT count(*) FROM stored) / count(*)) AS rarity
        FROM stored JOIN {word_counts_sql("stored")} USING (text) GROUP BY word),
    questions AS {l2_normalize_sql(f"(SELECT text, word, n * rarity AS n FROM {word_counts_sql('asked')} JOIN rarities USING (word))")},
    products AS (
        SELECT q.text AS query_text, c.text, sum(q.weight * c.weight) AS product
        FROM questions q JOIN {l2_normalize_sql(word_counts_sql("stored"))} c USING (word) GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY query_text ORDER BY distance, source, chunk_no)::INT AS hit_rank
    FROM (
        SELECT *, abs(round(length + 1 - 2 * coalesce(product, 0), 9)) AS distance
        FROM (SELECT DISTINCT text AS query_text, (text IN (SELECT text FROM questions))::INT AS length FROM asked)
        CROSS JOIN stored LEFT JOIN products USING (query_text, text))
    QUALIFY hit_rank <= 2"""


def _hit_rate_sql(encoder_name: str, chunk_size: int, chunk_overlap: int) -> str:
    hits = (_chunk_hits_sql if encoder_name == "hashed" else _rare_word_hits_sql)(
        chunks_sql(FILES, chunk_size, chunk_overlap)
    )
    return f"""
    SELECT '{encoder_name}' AS encoder, {chunk_size} AS chunk_size, {chunk_overlap} AS chunk_overlap, count(*) AS requests,
        count(*) FILTER (best = 1) AS first_hits, count(best) AS hits, count(*) FILTER (judged = 0) AS unjudged,
        hits / nullif(requests, 0) AS hit_rate, (first_hits + hits) / nullif(2 * requests, 0) AS mean_reciprocal_rank
    FROM (
        SELECT request_id, min(hit_rank) FILTER (relevant) AS best, count(relevant) AS judged
        FROM ({_REQUESTS_WITH_DESCRIPTION}) LEFT JOIN ({hits}) ON short_description = query_text
        LEFT JOIN verdicts USING (request_id, source)
        WHERE request_id IN (SELECT request_id FROM verdicts JOIN ({documents_sql(FILES)}) USING (source) WHERE relevant)
        GROUP BY request_id)"""


def _contexts_sql(chunks: str, alias: str) -> str:
    context_expr = "string_agg(chunk_text, chr(10) ORDER BY hit_rank)"
    return f"SELECT query_text AS text, {context_expr} AS {alias} FROM ({_chunk_hits_sql(chunks)}) GROUP BY 1"


REQUEST_VECTORS = f"SELECT request_id, slot, weight FROM ({_REQUESTS_WITH_DESCRIPTION}) JOIN ({word_weights(_REQUESTS_WITH_DESCRIPTION)}) USING (text)"

REQUEST_HITS = f"""
SELECT request_id, hit_rank, source, chunk_no, distance
FROM ({_REQUESTS_WITH_DESCRIPTION}) JOIN ({_chunk_hits_sql(CHUNKS)}) ON short_description = query_text"""

COVERAGE_GAPS = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY distance DESC, requests DESC, short_description)::INT AS gap_rank,
    short_description, requests, distance, source, chunk_no
FROM (
    SELECT coalesce(category, 'Unknown') AS category, short_description, count(*) AS requests
    FROM ({REQUESTS}) WHERE NOT {is_blank("short_description")} GROUP BY 1, 2)
JOIN ({_chunk_hits_sql(CHUNKS)}) ON short_description = query_text AND hit_rank = 1
QUALIFY gap_rank <= 10"""

CHANGED_CONTEXTS = f"""
SELECT request_id, coalesce(was, '') AS old_context, coalesce(now, '') AS new_context
FROM ({_REQUESTS_WITH_DESCRIPTION})
LEFT JOIN ({_contexts_sql(CHUNKS, "was")}) USING (text)
LEFT JOIN ({_contexts_sql(chunks_sql(EDITED_FILES), "now")}) USING (text)
WHERE old_context <> new_context"""

RARE_WORD_HITS = f"""
SELECT request_id, hit_rank, source, chunk_no, distance
FROM ({_REQUESTS_WITH_DESCRIPTION}) JOIN ({_rare_word_hits_sql(CHUNKS)}) ON short_description = query_text"""

HIT_RATES = """
WITH verdicts AS (
    FROM relevance_judgements WHERE relevant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, source ORDER BY judged_at DESC, judgement_id DESC) = 1)
""" + " UNION ALL ".join(
    _hit_rate_sql(encoder, size, size // 10)
    for encoder in ("hashed", "fitted")
    for size in (250, 500, 1000)
)

REDRAFTED_ANSWERS = f"""
SELECT request_id, short_description, earlier <> answer AS redrafted,
    CASE WHEN redrafted THEN earlier END AS previous_answer, answer,
    CASE WHEN contains(answer, 'I do not know') OR contains(answer, '[Simulated Response]') THEN 1
        ELSE least(1, 0.5 + len(list_intersect(asked, {words("answer")})) / greatest(len(asked), 1))
    END AS overlap_score
FROM (
    SELECT *, coalesce(was, '') AS earlier, coalesce(now, '') AS answer, list_distinct({words("text")}) AS asked
    FROM ({_REQUESTS_WITH_DESCRIPTION})
    LEFT JOIN ({_contexts_sql(CHUNKS, "was")}) USING (text)
    LEFT JOIN ({_contexts_sql(chunks_sql(EDITED_FILES), "now")}) USING (text))"""

# Each file version is chunked under a unique source name, prefixed with its edit ID.
POINT_IN_TIME_HITS = f"""
WITH versions AS (
    SELECT *, 'v' || coalesce(edit_id::TEXT, '') || '/' || source AS name,
        lead(edited_at, 1, 'infinity') OVER (PARTITION BY source ORDER BY edited_at, edit_id) AS replaced_at
    FROM (
        SELECT source, text, '-infinity'::TIMESTAMP AS edited_at, NULL::BIGINT AS edit_id FROM kb_files
        UNION SELECT source, CASE WHEN edit_kind = 'put' THEN text END, edited_at, edit_id
        FROM kb_edits WHERE edit_kind IN ('put', 'delete'))
), stored AS (
    SELECT v.source, chunk_no, chunk_text, edit_id, edited_at, replaced_at
    FROM ({chunks_sql("SELECT name AS source, text FROM versions")}) c JOIN versions v ON c.source = name
), asked AS ({COMPLETED_REQUESTS}), products AS (
    SELECT q.text AS short_description, c.text AS chunk_text, sum(q.weight * c.weight) AS product
    FROM ({word_weights("SELECT short_description AS text FROM asked")}) q
    JOIN ({word_weights("SELECT chunk_text AS text FROM stored")}) c USING (slot) GROUP BY ALL)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, source, chunk_no)::INT AS hit_rank,
    source, chunk_no, chunk_text, distance, edit_id
FROM (
    SELECT *, abs(round((NOT {is_blank("short_description")})::INT + 1 - 2 * coalesce(product, 0), 9)) AS distance
    FROM asked JOIN stored ON edited_at <= sys_created_on AND sys_created_on < replaced_at
    LEFT JOIN products USING (short_description, chunk_text))
QUALIFY hit_rank <= 2"""

_VALID_REQUESTS = f"SELECT request_id, category AS pool, short_description AS text FROM ({COMPLETED_REQUESTS})"
_SOLVED_TICKETS = f"""
SELECT category AS pool, short_description AS text, row_id, number, priority, close_notes
FROM ({CURRENT_RAW_TICKETS})
WHERE state IN ('Resolved', 'Closed') AND short_description IS NOT NULL AND close_notes IS NOT NULL"""

SIMILAR_TICKETS = f"""
SELECT request_id, hit_rank, number, coalesce(priority, 'Unknown') AS priority, close_notes, distance
FROM ({_VALID_REQUESTS}) r
JOIN ({_nearest_neighbours_sql(_VALID_REQUESTS, _SOLVED_TICKETS, "row_id DESC")}) h ON r.pool = h.pool AND r.text = query_text"""
