"""DuckDB SQL reference queries for the passage jobs. They use brute-force search, so they only suit small tables."""

_VALIDATION_STATUS = """CASE WHEN embedder IS NULL THEN 'no_embedder'
    WHEN embedding IS NULL OR len(embedding) = 0 THEN 'no_vector'
    WHEN dim IS DISTINCT FROM len(embedding) THEN 'wrong_width'
    WHEN len(list_filter(embedding, lambda x: isfinite(x))) < dim THEN 'not_finite'
    ELSE 'stored' END"""

STORE_VALIDATION_RESULTS = f"""
SELECT chunk_id, embedder, dim, {_VALIDATION_STATUS} AS verdict,
    CASE WHEN verdict = 'stored' THEN sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) END AS norm
FROM passage_vectors"""

NEAREST_PASSAGES = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id)::INT AS hit_rank,
    chunk_id, distance
FROM (
    SELECT query_id, chunk_id, round(
        list_sum(list_transform(list_zip(q.embedding, p.embedding), lambda x: (x[1]::DOUBLE - x[2]) ^ 2)), 9
    ) AS distance
    FROM (FROM query_vectors WHERE {_VALIDATION_STATUS} = 'stored') q
    JOIN (FROM passage_vectors WHERE {_VALIDATION_STATUS} = 'stored') p USING (embedder, dim))
QUALIFY hit_rank <= 2"""

QUESTION_CONTEXTS = f"""
SELECT query_id, query_text, count(hit_rank)::INT AS hits,
    string_agg(coalesce(chunk_text, ''), chr(10) ORDER BY hit_rank) AS context,
    arg_min(source, hit_rank) AS top_source
FROM query_vectors LEFT JOIN ({NEAREST_PASSAGES}) USING (query_id) LEFT JOIN passage_vectors USING (chunk_id)
GROUP BY 1, 2"""

RETRIEVAL_COUNTS = f"""
SELECT *, (sum(hits) OVER (PARTITION BY source))::BIGINT AS source_hits
FROM (
    SELECT chunk_id, source, chunk_no, {_VALIDATION_STATUS} = 'stored' AS usable, count(query_id) AS hits,
        count(*) FILTER (hit_rank = 1) AS first_hits, avg(distance) AS mean_distance
    FROM passage_vectors LEFT JOIN ({NEAREST_PASSAGES}) USING (chunk_id)
    GROUP BY 1, 2, 3, 4)"""
