"""Reference DuckDB SQL for selected queries, used by the tests to compute expected results."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(first < page_id, 'revisit', 'response') AS record_type,
       nullif(first, page_id) AS refers_to
FROM originals
"""

NEAREST_VECTORS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id ORDER BY sum(q.x * c.x) DESC, c.vec_id))::INT
           AS rank,
       c.vec_id, sum(q.x * c.x)::BIGINT AS score
FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
GROUP BY q.vec_id, c.vec_id
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4])
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), intersections AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM intersections JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""
