"""DuckDB reference queries used in tests, for the operators that can be expressed in SQL."""

NEAREST_VECTORS = """WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.row_no <> c.row_no WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5"""

ARCHIVED_PAGES = """WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) & 31)
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
       if(row_number() OVER copies = 1, NULL, first(page_id) OVER copies) AS refers_to
FROM payloads WINDOW copies AS (PARTITION BY payload ORDER BY page_id)"""
