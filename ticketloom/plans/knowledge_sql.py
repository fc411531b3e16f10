"""DuckDB SQL reference queries for the knowledge base jobs."""

from ticketloom.functions.text_sql import WHITE_SPACE, word_weights


def documents_sql(files_query: str) -> str:
    """Build SQL that selects ``source`` and ``text`` for each document in a file listing query."""
    return f"""
    SELECT source, replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text
    FROM ({files_query}) WHERE ends_with(source, '.md') AND NOT contains('/' || source, '/.') AND text <> ''"""


def chunks_sql(files_query: str, size: int = 500, overlap: int = 50) -> str:
    """Build SQL that chunks the listed documents, returning ``source``, ``chunk_no``, ``chunk_text`` and ``n_chars``.

    The ``pieces`` CTE splits long texts recursively, and ``windows`` slides a window over consecutive short pieces.
    """
    return f"""
    WITH RECURSIVE pieces(source, path, text, separators, is_long) AS (
        SELECT source, []::BIGINT[], text, [repeat(chr(10), 2), chr(10), ' ', ''], true FROM ({documents_sql(files_query)})
        UNION ALL
        SELECT source, list_append(path, place), CASE WHEN place > 1 THEN present[1] ELSE '' END || part AS piece,
            present[2:], length(piece) >= {size}
        FROM (
            SELECT source, path, present, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
            FROM (
                SELECT *, string_split(text, present[1]) AS parts
                FROM (SELECT *, list_filter(separators, lambda s: contains(text, s)) AS present FROM pieces)
                WHERE is_long))
    ), runs AS (
        SELECT source, min(path) AS path, string_agg(text, '' ORDER BY path) AS text, list(cut) AS cuts
        FROM (
            SELECT *, (sum(length(text)) OVER (PARTITION BY source, parent, run ORDER BY path))::BIGINT AS cut
            FROM (
                SELECT *, path[:-2] AS parent,
                    sum(is_long::INT) OVER (PARTITION BY source, path[:-2] ORDER BY path) AS run
                FROM pieces)
            WHERE NOT is_long)
        GROUP BY source, parent, run
    ), windows(source, path, start, stop) AS (
        SELECT source, path, 0::BIGINT, list_max(list_filter(cuts, lambda c: c <= {size})) FROM runs
        UNION ALL
        SELECT source, path, next_start, list_max(list_filter(cuts, lambda c: c <= next_start + {size}))
        FROM (
            SELECT *,
                list_min(list_filter(cuts, lambda c: c >= greatest(stop - {overlap}, reach - {size}))) AS next_start
            FROM (
                SELECT *, list_min(list_filter(cuts, lambda c: c > stop)) AS reach
                FROM windows JOIN runs USING (source, path) WHERE stop < length(text)))
    )
    SELECT source, (row_number() OVER (PARTITION BY source ORDER BY path, stop) - 1)::INT AS chunk_no, chunk_text,
        length(chunk_text)::INT AS n_chars
    FROM (
        SELECT *, regexp_replace(text[start + 1:stop], '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS chunk_text
        FROM windows JOIN runs USING (source, path))
    WHERE chunk_text <> ''"""


def embedded_chunks_sql(files_query: str, dim: int = 768) -> str:
    """Build SQL that embeds each chunk, returning ``source``, ``chunk_no``, ``chunk_text``, ``slots`` and ``weights``."""
    return f"""
    WITH chunks AS ({chunks_sql(files_query)})
    SELECT source, chunk_no, chunk_text, list(slot ORDER BY slot) AS slots, list(weight ORDER BY slot) AS weights
    FROM chunks JOIN ({word_weights("SELECT chunk_text AS text FROM chunks", dim)}) ON text = chunk_text
    GROUP BY ALL"""


FILES = "SELECT * FROM kb_files"

LATEST_EDITS = """
SELECT * FROM kb_edits WHERE edit_kind IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY source ORDER BY edited_at DESC, edit_id DESC) = 1"""

EDITED_FILES = f"""
SELECT source, text FROM kb_files ANTI JOIN ({LATEST_EDITS}) USING (source)
UNION ALL SELECT source, text FROM ({LATEST_EDITS}) WHERE edit_kind = 'put'"""

CHUNKS = chunks_sql(FILES)

CHUNKING_COSTS = " UNION ALL ".join(
    f"""
    SELECT {size} AS chunk_size, {overlap} AS chunk_overlap, count(DISTINCT source) AS documents,
        count(DISTINCT source) FILTER (chunk_no > 0) AS split_documents, count(*) AS chunks,
        count(DISTINCT chunk_text) AS distinct_chunks, coalesce(sum(n_chars), 0)::BIGINT AS total_chars,
        avg(n_chars) AS mean_chars, max(n_chars) AS max_chars
    FROM ({chunks_sql(FILES, size, overlap)})"""
    for size, overlap in ((250, 25), (500, 50), (1000, 100))
)

CHUNK_CHANGES = f"""
SELECT source, chunk_no,
    CASE WHEN was.chunk_text IS NULL THEN 'added' WHEN now.chunk_text IS NULL THEN 'removed'
        WHEN was.chunk_text = now.chunk_text THEN 'kept' ELSE 'changed' END AS chunk_change,
    now.chunk_text
FROM ({CHUNKS}) was FULL JOIN ({chunks_sql(EDITED_FILES)}) now USING (source, chunk_no)"""
