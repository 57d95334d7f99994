"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from findling import schemas

TABLE_SCHEMAS = {
    "document_chunks": schemas.DOCUMENT_CHUNKS,
    "chunk_inserts": schemas.CHUNK_INSERTS,
    "inbox_files": schemas.INBOX_FILES,
    "webhook_payloads": schemas.WEBHOOK_PAYLOADS,
    "documents": schemas.DOCUMENTS,
    "file_calls": schemas.FILE_CALLS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "search_log": schemas.SEARCH_LOG,
    "pattern_requests": schemas.PATTERN_REQUESTS,
    "tag_requests": schemas.TAG_REQUESTS,
    "relevance_labels": schemas.RELEVANCE_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
