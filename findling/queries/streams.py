"""Streaming jobs that each replay a table in micro-batches until all input is processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from findling.indexes.postings import PostingsIndex
from findling.queries.workspace import (
    read_chunks_and_requests,
    clone_indexed_store,
    create_warehouse,
    clone_store,
)
from findling.sources.tables import read_table, table_path
from findling.streaming import ingestion, monitoring, searching
from findling.streaming.sources import replay_table


def stream_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of inbox files and return the newly inserted chunks."""
    store = clone_store(spark, data_dir)
    is_new = f"id >= {store.next_id()}"
    files = _read_table_stream(spark, data_dir, "inbox_files")
    ingestion.ingest_file_stream(store, files).awaitTermination()
    new_chunks = store.chunks().filter(is_new)
    return new_chunks.select(
        "content_hash", "content", "source_path", "file_hash", "chunk_index"
    )


def stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of webhook payloads and return the newly inserted chunks."""
    store = clone_store(spark, data_dir)
    is_new = f"id >= {store.next_id()}"
    payloads = _read_table_stream(spark, data_dir, "webhook_payloads")
    ingestion.ingest_payload_stream(store, payloads).awaitTermination()
    new_chunks = store.chunks().filter(is_new)
    return new_chunks.select(
        "content_hash", "content", "source_file", "file_hash", "chunk_index"
    )


def stream_chunk_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of chunk inserts and return the new chunks with their insert IDs."""
    store = clone_store(spark, data_dir)
    inserts = _read_table_stream(spark, data_dir, "chunk_inserts")
    ingestion.append_chunk_stream(store, inserts).awaitTermination()
    new_chunks = store.chunks().filter("insert_id IS NOT NULL")
    return new_chunks.select(
        "content_hash", "content", "insert_id", "source_file", "file_hash"
    )


def stream_file_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of delete calls and return the remaining chunks."""
    store = clone_store(spark, data_dir)
    calls = _read_table_stream(spark, data_dir, "file_calls").filter(
        "call_kind = 'delete'"
    )
    ingestion.delete_file_stream(store, calls).awaitTermination()
    return store.chunks().select("id", "content_hash", "file_hash", "chunk_index")


def stream_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of full-text search calls and return all hits written to the sink."""
    chunks = read_table(spark, data_dir, "document_chunks")
    warehouse = create_warehouse(spark)
    index = PostingsIndex(warehouse)
    index.build(chunks)
    search_log = _read_table_stream(
        spark, data_dir, "search_log", without=["query_embedding"]
    )
    calls = search_log.filter("search_kind = 'fulltext'")
    searching.answer_search_stream(warehouse, calls, index, chunks).awaitTermination()
    return warehouse.read(searching.SEARCH_HITS)


def stream_hybrid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of semantic and hybrid calls using the indexes and return all hits."""
    store = clone_indexed_store(spark, data_dir)
    warehouse = create_warehouse(spark)
    calls = _read_table_stream(spark, data_dir, "search_log")
    searching.answer_vector_stream(warehouse, calls, store).awaitTermination()
    return warehouse.read(searching.VECTOR_SEARCH_HITS)


def stream_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming chunks against the saved searches and return the resulting alerts."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    warehouse = create_warehouse(spark)
    inserts = _read_table_stream(spark, data_dir, "chunk_inserts")
    searching.alert_stream(warehouse, inserts, requests, chunks).awaitTermination()
    return warehouse.read(searching.ALERTS)


def stream_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of chunks by file type and return the final summary."""
    warehouse = create_warehouse(spark)
    chunks = _read_table_stream(
        spark, data_dir, "document_chunks", without=["content", "embedding"]
    )
    monitoring.summary_stream(warehouse, chunks).awaitTermination()
    return warehouse.read(monitoring.TYPE_SUMMARY)


def stream_payload_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming webhook payloads per hour and return the final report."""
    warehouse = create_warehouse(spark)
    payloads = _read_table_stream(spark, data_dir, "webhook_payloads")
    monitoring.traffic_stream(warehouse, payloads).awaitTermination()
    return warehouse.read(monitoring.HOURLY_TRAFFIC)


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, without: Sequence[str] = ()
) -> DataFrame:
    """Read a table as a stream, excluding the columns in ``without``.

    Spark does not prune columns for micro-batches, so they are dropped from the read schema.
    """
    schema = read_table(spark, data_dir, name).drop(*without).schema
    return replay_table(spark, table_path(data_dir, name), schema)
