"""Store maintenance: deleting files, purging old versions, re-embedding and rechunking."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.operators.chunking import chunk_documents
from findling.operators.embedding import Embedder
from findling.operators.joins import lookup_join, prefilter_by_keys
from findling.operators.reassembly import (
    CHUNKS_PER_SECTION,
    IS_COMPLETE_SQL,
    file_completeness,
    build_sections,
)
from findling.operators.recutting import chunk_sections
from findling.operators.shaping import first_per_group
from findling.operators.sizing import materialize, measure
from findling.plans.documents import IngestOptions, store_chunks
from findling.settings import CHUNK_OVERLAP
from findling.storage.store import ChunkStore
from findling.storage.warehouse import Table, WriteResult

# One row per delete call that actually removed chunks.
FILE_DELETIONS = Table(
    "file_deletions",
    "call_id bigint, called_at timestamp_ntz, file_hash string, deleted_count bigint",
)
INCOMPLETE_FILES = Table("incomplete_files", "file_hash string, chunk_count bigint")
REFUSED_FILES = Table("refused_files", "file_hash string")


def delete_files(store: ChunkStore, calls: DataFrame) -> DataFrame:
    """Delete all chunks with each call's ``file_hash`` and return a ``deleted_count`` per call.

    The earliest call for a file gets the count; later calls get 0. Shared chunks are deleted with
    the file that owns them; use ``delete_impact`` to preview the effect.
    """
    calls = calls.select("call_id", "called_at", "file_hash")
    with store.warehouse.transaction():
        earliest_calls = measure(
            first_per_group(calls, ["file_hash"], ["called_at", "call_id"])
        )
        deletions = (
            prefilter_by_keys(store.chunks(), earliest_calls.select("file_hash"))
            .groupBy("file_hash")
            .agg(F.count("*").alias("deleted_count"))
            .join(earliest_calls.for_join(), "file_hash")
        )
        write_result = store.warehouse.append(FILE_DELETIONS, deletions)
        if write_result.rows:
            store.delete(write_result.frame.select("file_hash"))
    return (
        calls.select("call_id", "file_hash")
        .distinct()
        .join(write_result.frame.select("call_id", "deleted_count"), "call_id", "left")
        .fillna(0, "deleted_count")
    )


def purge_superseded_versions(store: ChunkStore) -> DataFrame:
    """Return the superseded versions of each path, deleting those that are safe to remove.

    An old version may own chunks shared with the current version, so it is deleted only if the
    current version is complete on its own.
    """
    with store.warehouse.transaction():
        version_keys = ["source_path", "file_hash"]
        versions = materialize(
            store.chunks()
            .dropna(subset=version_keys)
            .groupBy(*version_keys)
            .agg(
                F.expr("count(*) AS chunk_count"),
                F.expr("max(ingested_at) AS newest"),
                F.expr(f"{IS_COMPLETE_SQL} AS is_complete"),
            )
        )
        current_versions = (
            versions.groupBy("source_path")
            .agg(
                F.expr("max(struct(newest, file_hash, is_complete)) AS last"),
                F.expr("count(*) AS version_count"),
            )
            .filter("version_count > 1")
            .selectExpr(
                "source_path",
                "last.file_hash AS current_hash",
                "last.is_complete AS is_deleted",
            )
        )
        stale_versions = materialize(
            lookup_join(versions, current_versions, "source_path", salt_by="file_hash")
            .filter("file_hash != current_hash")
            .select(*version_keys, "current_hash", "chunk_count", "is_deleted")
        )
        store.delete(stale_versions.filter("is_deleted").select(*version_keys))
    return stale_versions


def backfill_embeddings(
    store: ChunkStore, embedder: Embedder = Embedder(), slice_rows: int = 100_000
) -> WriteResult:
    """Embed only the chunks with missing embeddings and merge the results back by id.

    Each batch of about ``slice_rows`` chunks is committed separately, so an interrupted run keeps
    its progress. Chunks that the model rejects remain without an embedding.
    """
    missing = measure(store.chunks().filter("NOT has_embedding").select("id"))
    num_batches = math.ceil(missing.rows / slice_rows)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        missing.frame.approxQuantile("id", quantiles, 0.1 / num_batches)
        if quantiles
        else []
    )
    updated_count = 0
    for low, high in pairwise(
        [-(2**63), *map(int, bounds), 2**63] if num_batches else []
    ):
        with store.warehouse.transaction():
            batch = store.chunks().filter(
                f"NOT has_embedding AND id BETWEEN {low} AND {high - 1}"
            )
            embedded = embedder.embed_chunks(materialize(batch), allow_refusals=True)
            updated_count += store.update_embeddings(embedded).rows
    return WriteResult(
        store.chunks().join(missing.for_join(), "id", "semi"), updated_count, {}
    )


def reembed(store: ChunkStore, embedder: Embedder = Embedder()) -> WriteResult:
    """Re-embed all chunks, e.g. after a model change. Searches never mix old and new vectors."""
    return store.rewrite(embedder.embed_chunks)


def rechunk(
    chunks: DataFrame,
    target: ChunkStore,
    options: IngestOptions,
    old_overlap: int = CHUNK_OVERLAP,
) -> WriteResult:
    """Reassemble the complete files in ``chunks`` and rechunk them into ``target`` per ``options``.

    The source files are not needed. Files that cannot be reassembled or embedded are recorded in
    the target's ``INCOMPLETE_FILES`` and ``REFUSED_FILES`` tables, respectively. A multi-section
    file is never collected in a single task.
    """
    is_long_sql = f"is_complete AND chunk_count > {CHUNKS_PER_SECTION}"
    files = measure(file_completeness(chunks), long=f"count_if({is_long_sql})")

    def build_sections_where(condition: str) -> DataFrame:
        return build_sections(
            chunks, files.derive(files.frame.filter(condition)), old_overlap
        )

    short_files = build_sections_where(f"is_complete AND NOT ({is_long_sql})")
    rechunked = chunk_documents(
        short_files.select("file_hash", "text", "metadata.*"), options.chunking
    )
    if files.metrics["long"]:
        long_file_chunks = chunk_sections(
            build_sections_where(is_long_sql), options.chunking
        )
        rechunked = rechunked.unionByName(long_file_chunks, allowMissingColumns=True)
    with target.warehouse.transaction():
        target.warehouse.replace(
            INCOMPLETE_FILES, files.frame.filter("NOT is_complete")
        )
        stored = store_chunks(target, rechunked, ["file_hash"], options)
        target.warehouse.clear(REFUSED_FILES)
        if stored.refused:
            target.warehouse.append(REFUSED_FILES, stored.refused.frame)
    return stored.inserted
