"""DuckDB reference implementations of the exact queries, used to validate their results on small tables."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

# Text is hex-encoded (two digits per byte) and split into chunks that each cover 1,000 window start positions.
REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), chunks AS MATERIALIZED (
    SELECT doc_id, origin, n_bytes, substr(digits, 2 * origin + 1, 2400) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 199, 1000)) AS origin FROM texts)
), repeated AS (
    SELECT doc_id, origin + place AS start
    FROM (SELECT *, unnest(range(least(1000, n_bytes - 199 - origin))) AS place FROM chunks)
    QUALIFY count(*) OVER (PARTITION BY md5_number(substr(digits, 2 * place + 1, 400))) > 1
), gaps AS (
    SELECT doc_id, is_window, start AS stop,
        lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered_until
    FROM (SELECT doc_id, start, true AS is_window FROM repeated UNION ALL SELECT doc_id, n_bytes, false FROM texts)
), kept AS (
    SELECT doc_id, is_window, coalesce(covered_until, 0) AS start, stop FROM gaps
    WHERE covered_until IS NULL OR covered_until < stop
)
SELECT doc_id, n_bytes, (n_bytes - sum(stop - start))::BIGINT AS n_removed, count_if(is_window)::BIGINT AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * start + 1, 2 * (stop - start)), '' ORDER BY start))) AS kept_sha256
FROM texts JOIN kept USING (doc_id)
GROUP BY doc_id, n_bytes
"""
