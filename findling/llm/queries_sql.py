"""DuckDB equivalents of the ``queries`` that can be expressed entirely in SQL."""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE
    split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)),
            lambda skipped: array_to_string(words[skipped + 1:skipped + 5], ' '))) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS size
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL),
    links AS (
        SELECT shared.doc_id, other_id
        FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * shared.size >= 75 * (a.size + b.size - shared.size)),
    reached(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT reached.doc_id, links.other_id
        FROM reached JOIN links ON links.doc_id = reached.other_id)
    SELECT doc_id, size AS n_shingles,
           (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
               AS rank,
           vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id,
                 list_inner_product(q.vector, c.vector)::BIGINT AS score
          FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
          WHERE q.vec_id % 100 = 0)
    QUALIFY rank <= 10"""
