"""Store maintenance: deletion, repair, migration and recovery."""

from pyspark.sql import DataFrame, SparkSession

from findling.operators.chunking import Chunking
from findling.operators.embedding import Embedder
from findling.plans import upkeep
from findling.plans.documents import IngestOptions
from findling.plans.files import restore_processed_files
from findling.plans.recovery import replay_changes
from findling.queries.workspace import (
    apply_changes,
    file_calls,
    create_store,
    clone_store,
)
from findling.sources.tables import read_table


def delete_file_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete calls and return the number of chunks deleted by each."""
    return upkeep.delete_files(
        clone_store(spark, data_dir), file_calls(spark, data_dir, "delete")
    )


def restore_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete calls, then restore the chunks missing from the other processed files."""
    store = clone_store(spark, data_dir)
    upkeep.delete_files(store, file_calls(spark, data_dir, "delete"))
    restored = restore_processed_files(
        store, read_table(spark, data_dir, "inbox_files")
    )
    return restored.inserted.frame.select(
        "content_hash",
        "file_hash",
        "source_path",
        "chunk_index",
        "total_chunks",
        "content",
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inserts and deletes, compact the store and return its chunks."""
    store = clone_store(spark, data_dir)
    apply_changes(store, data_dir)
    return store.compact().frame.selectExpr(
        "content_hash", "file_hash", "chunk_index", "size(content_tsv) AS lexeme_count"
    )


def purge_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List superseded file versions and delete them where the current version is complete."""
    return upkeep.purge_superseded_versions(clone_store(spark, data_dir))


def backfill_missing_embeddings(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Backfill missing embeddings and return the updated chunks."""
    updated = upkeep.backfill_embeddings(clone_store(spark, data_dir), embedder)
    return updated.frame.select("id", "content_hash", "ingested_at", "embedding")


def rechunk_stored_files(
    spark: SparkSession,
    data_dir: str,
    chunking: Chunking = Chunking(size=1200, overlap=200),
) -> DataFrame:
    """Rechunk the complete files into a new store with the given options and return its chunks."""
    chunks = read_table(spark, data_dir, "document_chunks")
    inserted = upkeep.rechunk(chunks, create_store(spark), IngestOptions(chunking))
    return inserted.frame.select(
        "content_hash",
        "file_hash",
        "source_file",
        "chunk_index",
        "total_chunks",
        "content",
    )


def replay_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the store from its snapshot and logs, reporting the insert ID of each new chunk."""
    store = clone_store(spark, data_dir)
    inserts = read_table(spark, data_dir, "chunk_inserts")
    replay_changes(store, inserts, file_calls(spark, data_dir, "delete"))
    recovered = store.chunks()
    return recovered.select(
        "content_hash", "insert_id", "file_hash", "source_file", "chunk_index"
    )
