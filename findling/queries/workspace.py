"""Input readers and working-copy helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from findling.plans.inserts import append_chunks
from findling.plans.upkeep import delete_files
from findling.session import create_work_folder
from findling.sources.tables import read_table, table_path
from findling.storage.store import ChunkStore
from findling.storage.warehouse import Warehouse


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_work_folder(spark))


def create_store(spark: SparkSession) -> ChunkStore:
    return ChunkStore(spark, create_work_folder(spark))


def clone_store(spark: SparkSession, data_dir: str) -> ChunkStore:
    """Create a store as a shallow clone of ``document_chunks``, sharing its files read-only."""
    return create_store(spark).adopt(table_path(data_dir, "document_chunks"))


def clone_indexed_store(spark: SparkSession, data_dir: str) -> ChunkStore:
    """Create a store with ``clone_store`` and build its postings and vector indexes."""
    store = clone_store(spark, data_dir)
    for index in (store.postings, store.vectors):
        index.build(read_table(spark, data_dir, "document_chunks"))
    return store


def apply_changes(store: ChunkStore, data_dir: str) -> None:
    """Apply all inserts and then all delete calls to a store and its indexes, in one commit."""
    with store.warehouse.transaction():
        append_chunks(store, read_table(store.spark, data_dir, "chunk_inserts"))
        delete_files(store, file_calls(store.spark, data_dir, "delete"))


def file_calls(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the file calls of the given kind: 'check', 'delete' or 'lookup'."""
    calls = read_table(spark, data_dir, "file_calls")
    return calls.filter(calls.call_kind == kind)


def search_calls(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the logged search calls of the given kinds: 'semantic', 'fulltext' or 'hybrid'."""
    calls = read_table(spark, data_dir, "search_log")
    return calls.filter(calls.search_kind.isin(*kinds))


def read_chunks_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored chunks and the saved search requests."""
    chunks = read_table(spark, data_dir, "document_chunks")
    return chunks, read_table(spark, data_dir, "search_requests")
