"""DuckDB SQL reference implementations of ``queries``, written for clarity rather than scalability."""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE
    split AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY 1, 2),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)),
    reached(doc_id, node) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON one = node)
    SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(node) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY 1
"""
