"""DuckDB reference SQL for the ``indexes`` queries that have exact results."""

from findling.queries.preparation_sql import CHUNK_TEXTS, NEW_INSERTS, lexemes
from findling.queries.search_sql import text_matches_sql
from findling.queries.upkeep_sql import after_deletes_sql

POSTINGS_INDEX_BUILD = f"""
    SELECT lexeme, count(DISTINCT id) AS chunk_count, count(*) AS occurrences,
           count(DISTINCT file_hash) AS file_count
    FROM {lexemes(CHUNK_TEXTS)} JOIN document_chunks ON key = id GROUP BY lexeme"""

POSTINGS_SEARCH = f"SELECT request_id, id, occurrences FROM {text_matches_sql()}"

POSTINGS_INDEX_REFRESH = f"""
    WITH grown AS (SELECT content_hash, content, file_hash FROM document_chunks
                   UNION ALL SELECT content_hash, content, file_hash FROM {NEW_INSERTS}),
    remaining AS {after_deletes_sql("grown")}
    SELECT lexeme,
           count(DISTINCT key) FILTER (key IN (SELECT content_hash FROM document_chunks))
               AS chunks_before,
           count(DISTINCT key) FILTER (key IN (SELECT content_hash FROM remaining)) AS chunks_after
    FROM {lexemes("SELECT content_hash, content FROM grown")}
    GROUP BY lexeme HAVING chunks_before != chunks_after"""

TRIGRAM_INDEX_BUILD = """
    SELECT trigram, count(DISTINCT id) AS chunk_count, min(id) AS first_id, max(id) AS last_id
    FROM (SELECT id, substring(lowered, unnest(range(1, length(lowered) - 1)), 3) AS trigram
          FROM (SELECT id, lower(content) AS lowered FROM document_chunks))
    GROUP BY trigram"""
