"""Inbox file ingestion: regular runs, retries, recovery and replacement of edited files."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.functions.text import too_long
from findling.operators.joins import (
    filter_existing_rows,
    lookup_join,
    prefilter_by_keys,
    filter_new_rows,
)
from findling.operators.shaping import first_per_group
from findling.operators.sizing import (
    SizedFrame,
    broadcast_if_small,
    materialize,
    measure,
)
from findling.plans.documents import (
    IngestOptions,
    IngestResult,
    StoredChunks,
    count_inserted_by,
    store_documents,
)
from findling.plans.upkeep import FILE_DELETIONS
from findling.sources.extraction import extract_text
from findling.sources.inbox import PENDING, PROCESSED, scan_inbox
from findling.storage.store import CHUNKS, ChunkStore
from findling.storage.warehouse import Table

FILE_OUTCOMES = Table(
    "file_outcomes",
    "file_path string, file_hash string, reason string, chunks_inserted bigint, "
    "target_path string, status string",
    key=("file_path",),
    partition_by="status",
)

_FileFilter = Callable[[DataFrame], DataFrame]

# Each window partition has at most one row per file type.
_FIRST_PATH_SQL = """
    min(if(error IS NULL AND NOT too_long, file_path, NULL))
        OVER (PARTITION BY file_hash) AS first_path"""
_REASON_SQL = """
    CASE WHEN file_hash IS NULL THEN 'unreadable'
         WHEN was_read IS NULL THEN 'known'
         WHEN error IS NOT NULL THEN error
         WHEN too_long THEN 'too long'
         WHEN file_path != first_path THEN 'copy'
    END AS reason"""
_STATUS_SQL = """
    CASE WHEN reason IS NULL THEN 'processed'
         WHEN reason IN ('known', 'copy') THEN 'skipped'
         ELSE 'failed'
    END AS status"""

# Skipping a file on a later run must not overwrite the outcome of the run that processed it.
_IS_NEW_OUTCOME_SQL = """
    earlier.file_hash IS DISTINCT FROM file_hash OR chunks_inserted > 0
        OR status != 'skipped' AND earlier.reason IS DISTINCT FROM reason AS is_news"""


@dataclass(frozen=True)
class _ClassifiedFiles:
    """The ``status`` and ``reason`` of every file, plus the extracted documents to ingest."""

    verdicts: DataFrame
    documents: DataFrame
    has_documents: bool
    paths: SizedFrame


def ingest_files(
    store: ChunkStore,
    inbox: DataFrame,
    options: IngestOptions = IngestOptions(),
    folder: str = PENDING,
) -> IngestResult:
    """Ingest new files under ``folder``. Pass the failed folder to retry failed files.

    Each file is recorded as 'processed', 'skipped' or 'failed' in the same commit as the chunks.
    Files are not moved: ``target_path`` tells the inbox owner where to move each one.
    A read or embedding error fails only the affected file; a model outage fails the job.
    """
    with store.warehouse.transaction():
        classified = _classify_files(
            inbox, folder, options, _new_hash_filter(store.chunks())
        )
        return _record_outcomes(
            store, _store_files(store, classified, options), classified.paths, folder
        )


def resume_interrupted_files(
    store: ChunkStore, inbox: DataFrame, options: IngestOptions = IngestOptions()
) -> IngestResult:
    """Insert the missing chunks of partially ingested pending files.

    A single stored chunk marks a file as ingested, so regular runs skip another writer's partial
    writes.
    """
    with store.warehouse.transaction():
        classified = _classify_files(
            inbox, PENDING, options, _existing_hash_filter(store.chunks())
        )
        resumable = replace(
            classified, verdicts=classified.verdicts.filter("status = 'processed'")
        )
        return _record_outcomes(
            store, _store_files(store, resumable, options), classified.paths, PENDING
        )


def restore_processed_files(
    store: ChunkStore, inbox: DataFrame, options: IngestOptions = IngestOptions()
) -> IngestResult:
    """Restore the missing chunks of processed files, excluding explicitly deleted files.

    Chunks are deduplicated, so deleting the file that owns a shared chunk also removes it from the
    other files. This reinserts it under the first remaining file.
    """
    with store.warehouse.transaction():
        deletions = store.warehouse.read(FILE_DELETIONS)
        classified = _classify_files(
            inbox, PROCESSED, options, _new_hash_filter(deletions)
        )
        return _store_files(store, classified, options)


def replace_edited_files(
    store: ChunkStore, inbox: DataFrame, options: IngestOptions = IngestOptions()
) -> IngestResult:
    """Replace the stored chunks of edited pending files, matched by path, in a single commit.

    A file that fails keeps its old version. The outcomes also include ``chunks_deleted`` and
    ``total_chunks``.
    """
    with store.warehouse.transaction():
        chunks = store.chunks()
        pending = scan_inbox(inbox).selectExpr("file_path AS source_path", "file_hash")
        resubmitted = measure(
            filter_existing_rows(pending, chunks, "source_path")
        ).for_join()

        def filter_changed(files: DataFrame) -> DataFrame:
            return filter_new_rows(
                files.join(resubmitted, "file_hash", "semi"), chunks, "file_hash"
            )

        classified = _classify_files(inbox, PENDING, options, filter_changed)
        edited = measure(classified.documents.join(resubmitted, "source_path", "semi"))
        return _record_outcomes(
            store, _replace_versions(store, edited, options), classified.paths, PENDING
        )


def _replace_versions(
    store: ChunkStore, edited: SizedFrame, options: IngestOptions
) -> IngestResult:
    """Replace stored versions. If the model rejects any files, roll back and retry without them."""
    paths = edited.select("source_path")
    rollback = store.warehouse.savepoint()
    delete_counts = (
        prefilter_by_keys(store.chunks(), paths)
        .groupBy(F.col("source_path").alias("file_path"))
        .agg(F.count("*").alias("chunks_deleted"))
    )
    initial_outcomes = edited.frame.select(
        "file_path",
        "file_hash",
        options.chunking.count("text").alias("total_chunks"),
        F.expr("string(NULL) AS reason"),
    ).join(delete_counts, "file_path")
    store.delete(paths.frame)
    stored = store_documents(store, edited.frame, ["file_path"], options)
    outcomes = _resolve_outcomes(initial_outcomes, stored)
    if not stored.refused:
        return IngestResult(stored.inserted, outcomes)
    rollback()
    accepted = edited.frame.join(stored.refused.for_join(), "file_hash", "anti")
    retry_result = _replace_versions(store, measure(accepted), options)
    failed = outcomes.filter("status = 'failed'").withColumn("chunks_deleted", F.lit(0))
    return IngestResult(
        retry_result.inserted, retry_result.outcomes.unionByName(failed)
    )


def _existing_hash_filter(existing: DataFrame) -> _FileFilter:
    return lambda files: filter_existing_rows(files, existing, "file_hash")


def _new_hash_filter(existing: DataFrame) -> _FileFilter:
    return lambda files: filter_new_rows(files, existing, "file_hash")


def _classify_files(
    inbox: DataFrame, folder: str, options: IngestOptions, file_filter: _FileFilter
) -> _ClassifiedFiles:
    """Classify all files, extracting those that pass ``file_filter`` once per hash and type.

    Filtering and deduplication use only names and hashes. Content is reread only for extraction.
    """
    files = (
        scan_inbox(inbox, folder)
        .selectExpr(
            "*", "file_path AS source_path", "modified_at AS source_modified_at"
        )
        .withColumn("too_long", too_long("source_file", "source_path"))
    )
    dedup_keys = ["file_hash", "source_type"]
    listing = measure(files.select(*dedup_keys, "file_path", "too_long"))
    readable = listing.frame.filter("file_hash IS NOT NULL")
    selected = file_filter(
        first_per_group(readable, dedup_keys, ["too_long", "file_path"])
    )
    to_extract = files.join(
        broadcast_if_small(selected.select("file_path")), "file_path", "semi"
    )
    texts = materialize(extract_text(to_extract, options.pdf))

    extraction_status = measure(
        texts.selectExpr(*dedup_keys, "error", "true AS was_read", _FIRST_PATH_SQL),
        readable="count(first_path)",
    )
    initial_outcomes = (
        lookup_join(
            listing.frame, extraction_status, dedup_keys, "left", salt_by="file_path"
        )
        .selectExpr("file_path", "file_hash", _REASON_SQL)
        .selectExpr("*", _STATUS_SQL)
    )
    canonical_paths = (
        extraction_status.select("first_path").for_join().dropna().toDF("file_path")
    )
    tags = None if options.tags is None else list(options.tags)
    labels = {"category": F.lit(options.category), "tags": F.lit(tags)}
    documents = texts.join(canonical_paths, "file_path", "semi").withColumns(labels)
    has_documents = extraction_status.metrics["readable"] > 0
    return _ClassifiedFiles(
        initial_outcomes, documents, has_documents, listing.select("file_path")
    )


def _store_files(
    store: ChunkStore, classified: _ClassifiedFiles, options: IngestOptions
) -> IngestResult:
    if classified.has_documents:
        stored = store_documents(store, classified.documents, ["file_path"], options)
    else:
        stored = StoredChunks(store.warehouse.nothing_written(CHUNKS))
    return IngestResult(stored.inserted, _resolve_outcomes(classified.verdicts, stored))


def _resolve_outcomes(initial_outcomes: DataFrame, stored: StoredChunks) -> DataFrame:
    """Add insert counts, and mark files the model rejected and their duplicates as failed."""
    reason = F.expr(
        "if(is_refused AND coalesce(reason, 'copy') = 'copy', 'embedding', reason)"
    )
    counts = count_inserted_by(stored.inserted, "source_path").toDF(
        "file_path", "chunks_inserted"
    )
    return (
        stored.with_is_refused(initial_outcomes, "file_path")
        .withColumn("reason", reason)
        .drop("is_refused", "status")
        .selectExpr("*", _STATUS_SQL)
        .join(counts, "file_path", "left")
        .fillna(0, "chunks_inserted")
    )


def _record_outcomes(
    store: ChunkStore, result: IngestResult, paths: SizedFrame, folder: str
) -> IngestResult:
    previous_outcomes = prefilter_by_keys(
        store.warehouse.read(FILE_OUTCOMES), paths
    ).selectExpr("file_path", "struct(file_hash, reason) AS earlier")
    target_sql = f"concat(status, '/', substring(file_path, {len(folder) + 1}))"
    outcomes = measure(
        result.outcomes.join(previous_outcomes, "file_path", "left").selectExpr(
            "*",
            f"if(status = 'skipped', NULL, {target_sql}) AS target_path",
            _IS_NEW_OUTCOME_SQL,
        ),
        news="count_if(is_news)",
        outdated="count_if(is_news AND earlier IS NOT NULL)",
    )
    upserts = outcomes.frame.filter("is_news")
    if outcomes.metrics["outdated"]:
        store.warehouse.remove(
            FILE_OUTCOMES, upserts.filter("earlier IS NOT NULL").select("file_path")
        )
    if outcomes.metrics["news"]:
        store.warehouse.append(FILE_OUTCOMES, upserts)
    return IngestResult(result.inserted, outcomes.frame.drop("earlier", "is_news"))
