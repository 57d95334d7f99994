"""DuckDB SQL for the final results of the ``streams`` jobs that do not depend on arrival order."""

from findling.queries.preparation_sql import NEW_INSERTS
from findling.queries.search_sql import UNFILTERED_REQUESTS, best, text_matches_sql
from findling.queries.upkeep_sql import after_deletes_sql

STREAM_FILE_DELETES = f"""
    SELECT id, content_hash, file_hash, chunk_index FROM {after_deletes_sql("document_chunks")}"""

STREAM_SEARCH_CALLS = f"""
    WITH calls AS (
        SELECT DISTINCT search_id AS request_id, search_text, result_limit, filter_category
        FROM search_log WHERE search_kind = 'fulltext')
    SELECT request_id AS search_id, hit_rank, id, source_file, text_rank
    FROM {best(text_matches_sql("calls"), "text_rank")} JOIN document_chunks USING (id)"""

STREAM_SAVED_SEARCHES = f"""
    WITH arrived AS MATERIALIZED (SELECT content_hash AS id, content, category FROM {NEW_INSERTS})
    SELECT request_id, id AS content_hash, text_rank
    FROM {text_matches_sql(UNFILTERED_REQUESTS, "arrived")}"""

STREAM_INGEST_SUMMARY = """
    SELECT source_type, count(*) AS total_chunks, count(DISTINCT file_hash) AS total_files,
           max(ingested_at) AS newest
    FROM document_chunks GROUP BY source_type"""
