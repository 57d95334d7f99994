"""DuckDB SQL equivalents of the queries in ``reports``."""

from findling.queries.preparation_sql import is_usable_vector_sql

IS_COMPLETE = """(
    count(total_chunks) = count(*) AND list_distinct(list(total_chunks)) = [count(*)]
    AND list(chunk_index ORDER BY chunk_index) = range(count(*)))"""

INGEST_SUMMARY = """
    SELECT count(*) AS total_chunks, count(DISTINCT file_hash) AS total_files,
           string_agg(DISTINCT source_type, ', ' ORDER BY source_type) AS types,
           max(ingested_at) AS newest
    FROM document_chunks"""

INGEST_SUMMARY_BY_GROUP = """
    SELECT ['both', 'category', 'source_type', 'none'][grouping(category, source_type) + 1]
               AS grouped_by,
           category, source_type,
           count(*) AS total_chunks, count(DISTINCT file_hash) AS total_files,
           count(embedding) AS embedded_chunks, max(ingested_at) AS newest
    FROM document_chunks GROUP BY CUBE (category, source_type)"""

DAILY_INGEST_GROWTH = """
    WITH dated AS (
        SELECT ingested_at::DATE AS ingest_day, file_hash,
               min(ingested_at) OVER (PARTITION BY file_hash) = ingested_at AS is_first
        FROM document_chunks WHERE ingested_at IS NOT NULL),
    days AS (
        SELECT ingest_day, count(*) AS new_chunks,
               count(DISTINCT file_hash) FILTER (is_first) AS new_files
        FROM dated GROUP BY ingest_day)
    SELECT *, (sum(new_chunks) OVER (ORDER BY ingest_day))::BIGINT AS total_chunks,
           (sum(new_files) OVER (ORDER BY ingest_day))::BIGINT AS total_files
    FROM days"""

TAG_CATALOG = """
    SELECT tag, count(*) AS chunk_count, count(DISTINCT file_hash) AS file_count,
           first(category ORDER BY uses DESC, category) AS top_category, max(ingested_at) AS newest
    FROM (SELECT *, count(category) OVER (PARTITION BY tag, category) AS uses
          FROM (SELECT unnest(list_distinct(tags)) AS tag, category, file_hash, ingested_at
                FROM document_chunks))
    GROUP BY tag"""

STORE_INTEGRITY_AUDIT = f"""
    FROM (SELECT id, unnest([
              if(content_hash != sha256(content), 'hash mismatch', NULL),
              if(embedding IS NULL, 'no embedding', NULL),
              if(embedding IS NOT NULL AND NOT {is_usable_vector_sql("embedding")}, 'unusable embedding', NULL),
              if(file_hash IS NULL, 'no file hash', NULL),
              if(chunk_index < 0 OR chunk_index >= total_chunks, 'index out of range', NULL),
              if(count(file_hash) OVER (PARTITION BY file_hash, chunk_index) > 1,
                 'repeated index', NULL)]) AS finding, file_hash
          FROM document_chunks)
    WHERE finding IS NOT NULL"""

CHECK_FILE_INGESTED = """
    SELECT call_id, file_hash, count(id) > 0 AS is_ingested, count(id) AS chunk_count,
           min(ingested_at) AS ingested_at
    FROM (SELECT DISTINCT call_id, file_hash FROM file_calls WHERE call_kind = 'check')
    LEFT JOIN document_chunks USING (file_hash) GROUP BY call_id, file_hash"""

FILE_CATALOG = """
    SELECT file_hash, first(source_file ORDER BY id) AS source_file,
           first(source_type ORDER BY id) AS source_type, first(category ORDER BY id) AS category,
           count(*) AS chunk_count, count(*) - count(embedding) AS unembedded_chunks,
           total AS total_chunks,
           len(range(total))
               - count(DISTINCT chunk_index) FILTER (chunk_index BETWEEN 0 AND total - 1)
               AS missing_chunks,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM (SELECT *, max(total_chunks) OVER (PARTITION BY file_hash) AS total FROM document_chunks)
    WHERE file_hash IS NOT NULL GROUP BY file_hash, total"""

REASSEMBLE_DOCUMENTS = f"""
    SELECT *, sha256(text) = file_hash AS hash_matches
    FROM (SELECT file_hash, first(source_file ORDER BY chunk_index) AS source_file,
                 count(*) AS chunk_count,
                 string_agg(if(chunk_index = 0, content, substring(content, 321)), ''
                            ORDER BY chunk_index) AS text
          FROM document_chunks WHERE file_hash IS NOT NULL
          GROUP BY file_hash HAVING {IS_COMPLETE})"""
