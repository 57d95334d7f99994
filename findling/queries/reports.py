"""Reports on the store and its files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling.functions.text import sha256
from findling.operators.reassembly import reassemble
from findling.queries.workspace import file_calls
from findling.reports import files, store
from findling.sources.tables import read_table


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the store."""
    return store.ingest_summary(_chunks(spark, data_dir))


def ingest_summary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the store by the search filter columns, category and type, with subtotals."""
    return store.summary_by_group(_chunks(spark, data_dir))


def daily_ingest_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative counts of ingested chunks and files."""
    return store.daily_growth(_chunks(spark, data_dir))


def tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each filterable tag with its chunk count, file count and most frequent category."""
    return store.tag_catalog(_chunks(spark, data_dir))


def approx_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statistics per file type, for sizing the store and its indexes."""
    return store.size_profile(_chunks(spark, data_dir))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored chunks with integrity issues that affect deduplication or search."""
    return store.integrity_audit(_chunks(spark, data_dir))


def check_file_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file's ingest status, chunk count and first ingest time for each check call."""
    return files.check_files(
        _chunks(spark, data_dir), file_calls(spark, data_dir, "check")
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored files with their size, completeness and ingest times."""
    return files.file_catalog(_chunks(spark, data_dir))


def reassemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the text of each complete file and check it against the file hash."""
    hash_matches = (sha256("text") == F.col("file_hash")).alias("hash_matches")
    documents = reassemble(_chunks(spark, data_dir))
    return documents.select(
        "file_hash", "source_file", "chunk_count", "text", hash_matches
    )


def reconcile_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the content of each file in the processed folder is in the store."""
    return files.reconcile_processed(
        _chunks(spark, data_dir), _read_inbox(spark, data_dir)
    )


def delete_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the other processed files that would lose content if the delete calls were applied."""
    calls = file_calls(spark, data_dir, "delete")
    return files.delete_impact(
        _chunks(spark, data_dir), _read_inbox(spark, data_dir), calls
    )


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inbox files that share chunks and should be deleted or ingested together."""
    return files.find_linked_groups(_read_inbox(spark, data_dir))


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "document_chunks")


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")
