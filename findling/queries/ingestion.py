"""Ingestion queries for files, payloads, document tables and precomputed chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import settings
from findling.models.hashing import HashingModel
from findling.operators.embedding import Embedder
from findling.operators.sizing import spread
from findling.plans import files, payloads
from findling.plans.documents import IngestOptions, ingest_documents
from findling.plans.inserts import append_chunks, receive_load_files
from findling.queries.workspace import create_store, create_warehouse, clone_store
from findling.reports.store import totals_by
from findling.session import create_work_folder
from findling.sources.inbox import FAILED
from findling.sources.load_files import export_chunks
from findling.sources.tables import read_table

_CHUNK = ("content_hash", "id", "content", "source_file")
_PLACE = ("source_type", "file_hash", "chunk_index", "total_chunks")
_OUTCOME = ("file_path", "file_hash", "status", "reason", "chunks_inserted")

# Context length in tokens, set low enough that the longest chunks exceed it.
_SHORT_CONTEXT = 120


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending files and return the inserted chunks."""
    result = files.ingest_files(
        clone_store(spark, data_dir), _read_inbox(spark, data_dir)
    )
    return result.inserted.frame.select(
        *_CHUNK, "source_path", *_PLACE, "source_modified_at"
    )


def ingest_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending files and return each file's outcome and target path."""
    result = files.ingest_files(
        clone_store(spark, data_dir), _read_inbox(spark, data_dir)
    )
    return result.outcomes.select(*_OUTCOME, "target_path")


def retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the files in the failed folder and return their outcomes with any failure reasons."""
    result = files.ingest_files(
        clone_store(spark, data_dir), _read_inbox(spark, data_dir), folder=FAILED
    )
    return result.outcomes.select(*_OUTCOME)


def resume_interrupted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume partially ingested pending files and return the inserted chunks."""
    result = files.resume_interrupted_files(
        clone_store(spark, data_dir), _read_inbox(spark, data_dir)
    )
    return result.inserted.frame.select(
        "content_hash",
        "file_hash",
        "source_path",
        "chunk_index",
        "total_chunks",
        "content",
    )


def replace_edited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored versions of edited files and return deleted and inserted chunk counts."""
    result = files.replace_edited_files(
        clone_store(spark, data_dir), _read_inbox(spark, data_dir)
    )
    return result.outcomes.select(
        "file_path", "file_hash", "chunks_deleted", "total_chunks", "chunks_inserted"
    )


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest webhook payloads and return the inserted chunks."""
    result = payloads.ingest_payloads(
        clone_store(spark, data_dir), _read_payloads(spark, data_dir)
    )
    return result.inserted.frame.select(*_CHUNK, *_PLACE, "category", "tags")


def ingest_payload_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest webhook payloads and return the response for each payload."""
    return payloads.ingest_payloads(
        clone_store(spark, data_dir), _read_payloads(spark, data_dir)
    ).outcomes


def ingest_both_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files and payloads into one store and return totals by origin and source type."""
    store = clone_store(spark, data_dir)
    first_new_id = store.next_id()
    file_result, _ = payloads.ingest_files_and_payloads(
        store, _read_inbox(spark, data_dir), _read_payloads(spark, data_dir)
    )
    origin = (
        F.when(F.col("id") < first_new_id, "stored")
        .when(F.col("id") <= F.lit(file_result.inserted.metrics.get("last_id")), "file")
        .otherwise("payload")
    )
    chunks = store.chunks().withColumn("origin", origin)
    return totals_by(chunks, "origin", "source_type").drop("newest")


def ingest_with_model_failures(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Ingest files and payloads with a model that rejects some texts, and return all outcomes."""
    embedder = embedder or Embedder(
        HashingModel(settings.dimension(spark), _SHORT_CONTEXT), 64
    )
    inputs = _read_inbox(spark, data_dir), _read_payloads(spark, data_dir)
    options = IngestOptions(embedder=embedder)
    results = payloads.ingest_files_and_payloads(
        clone_store(spark, data_dir), *inputs, options
    )
    file_outcomes, payload_outcomes = (result.outcomes for result in results)
    columns = ("status", "reason", "chunks_inserted")
    return file_outcomes.selectExpr(
        "'file' AS origin", "file_path AS input_key", *columns
    ).union(payload_outcomes.selectExpr("'payload'", "string(payload_id)", *columns))


def ingest_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the documents table into a new store and return each document's outcome."""
    documents = read_table(spark, data_dir, "documents")
    return ingest_documents(create_store(spark).create(), documents).outcomes


def chunk_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store and load the chunk table, twice to exercise idempotency, then read it back."""
    store = create_store(spark)
    for _ in range(2):
        store.create().load(read_table(spark, data_dir, "document_chunks"))
    return store.chunks().selectExpr(
        "* EXCEPT (content, embedding, content_tsv, has_embedding, insert_id)",
        "array_size(embedding) AS embedding_size",
        "size(content_tsv) AS lexeme_count",
    )


def store_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the chunks through bulk-load files, also returning three raw serialised fields."""
    chunks = read_table(spark, data_dir, "document_chunks")
    folder = create_work_folder(spark)
    export_chunks(spread(chunks), folder)
    raw_columns = ("content", "tags", "ingested_at")
    raw_exprs = [
        f"fields[{chunks.columns.index(name)}] AS {name}_field" for name in raw_columns
    ]
    imported = receive_load_files(create_warehouse(spark), folder)
    return imported.selectExpr("id", *raw_exprs, *chunks.columns[1:])


def chunk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge precomputed chunks into the store and return the newly inserted ones."""
    inserts = read_table(spark, data_dir, "chunk_inserts")
    inserted = append_chunks(clone_store(spark, data_dir), inserts).frame
    return inserted.select(
        *_CHUNK, *_PLACE, "category", "tags", "ingested_at", "has_embedding"
    )


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "webhook_payloads")
