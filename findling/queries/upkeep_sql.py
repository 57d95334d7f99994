"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from findling.queries.preparation_sql import EMBED_CHUNKS, cut
from findling.queries.reports_sql import IS_COMPLETE, REASSEMBLE_DOCUMENTS


def after_deletes_sql(chunks: str) -> str:
    return f"""(
        FROM {chunks} ANTI JOIN (FROM file_calls WHERE call_kind = 'delete') USING (file_hash))"""


DELETE_FILE_CHUNKS = """
    SELECT call_id, file_hash, count(id) FILTER (turn = 1) AS deleted_count
    FROM (SELECT call_id, file_hash,
                 row_number() OVER (PARTITION BY file_hash ORDER BY called_at, call_id) AS turn
          FROM (SELECT DISTINCT * FROM file_calls WHERE call_kind = 'delete'))
    LEFT JOIN document_chunks USING (file_hash) GROUP BY call_id, file_hash"""

PURGE_SUPERSEDED_VERSIONS = f"""
    SELECT source_path, file_hash, first(file_hash) OVER newest_first AS current_hash, chunk_count,
           first(is_complete) OVER newest_first AS is_deleted
    FROM (SELECT source_path, file_hash, count(*) AS chunk_count, max(ingested_at) AS newest,
                 {IS_COMPLETE} AS is_complete
          FROM document_chunks WHERE source_path IS NOT NULL AND file_hash IS NOT NULL
          GROUP BY source_path, file_hash)
    WINDOW newest_first AS (
        PARTITION BY source_path ORDER BY newest DESC NULLS LAST, file_hash DESC)
    QUALIFY file_hash != current_hash"""

BACKFILL_MISSING_EMBEDDINGS = f"""
    SELECT id, content_hash, ingested_at, fresh.embedding
    FROM document_chunks stored JOIN ({EMBED_CHUNKS}) fresh USING (id)
    WHERE stored.embedding IS NULL"""

RECHUNK_STORED_FILES = f"""
    WITH files AS ({REASSEMBLE_DOCUMENTS})
    SELECT DISTINCT ON (content_hash)
           content_hash, file_hash, source_file, chunk_index, total_chunks, content
    FROM {cut("SELECT file_hash, text FROM files", 1200, 200)} JOIN files ON key = file_hash
    ORDER BY file_hash, chunk_index"""
