"""Brute-force DuckDB reference queries for testing the corpus operators expressible in SQL."""

TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)]))
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
QUALIFY rank <= 10"""

SUFFIX_DEDUP = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
windows AS (
    SELECT doc_id, place, content[place:place + 49] AS string
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)),
repeats AS (
    SELECT doc_id, place, string[1:1] AS byte,
           octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeated
    FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
              AS removed
    FROM repeats),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place)
              AS opens
    FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
       AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""
