"""DuckDB reference SQL for the ``ingestion`` queries that involve no PDFs or generated ids."""

from findling.queries.preparation_sql import CHUNK_TEXTS, cut, lexemes

INGEST_DOCUMENT_TABLE = rf"""
    WITH judged AS (
        SELECT doc_id, text, CASE
                   WHEN NOT coalesce(regexp_matches(text, '[^ \t\r\n]'), false) THEN 'failed'
                   WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'skipped'
                   ELSE 'processed' END AS status
        FROM documents),
    chunks AS (
        SELECT key,
               row_number() OVER (PARTITION BY content_hash ORDER BY key, chunk_index) AS arrival
        FROM {cut("SELECT doc_id, text FROM judged WHERE status = 'processed'")})
    SELECT doc_id, sha256(text) AS file_hash, status, count(key)::INT AS total_chunks,
           count(*) FILTER (arrival = 1) AS chunks_inserted
    FROM judged LEFT JOIN chunks ON key = doc_id GROUP BY ALL"""

CHUNK_TABLE_SETUP = f"""
    SELECT c.* EXCLUDE (content, embedding), len(embedding)::INT AS embedding_size,
           coalesce(distinct_lexemes, 0)::INT AS lexeme_count
    FROM document_chunks c
    LEFT JOIN (SELECT key, count(DISTINCT lexeme) AS distinct_lexemes
               FROM {lexemes(CHUNK_TEXTS)} GROUP BY key) ON key = id"""
