"""File-level reports, derived from the chunks and the inbox because there is no files table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.operators.chunking import Chunking, chunk_documents
from findling.operators.components import connected_components
from findling.operators.embedding import with_has_embedding
from findling.operators.joins import lookup_join, prefilter_by_keys
from findling.operators.shaping import first_per_group
from findling.operators.sizing import SizedFrame, materialize, measure
from findling.sources.extraction import PdfExtractor, extract_distinct_texts
from findling.sources.inbox import ANY_FOLDER, PROCESSED, scan_inbox

_EXTRACTION_KEYS = ["file_hash", "source_type"]


def check_files(chunks: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ingestion status, chunk count and first ingestion time of each call's file."""
    lookups = measure(calls.select("call_id", "file_hash").distinct())
    file_stats = (
        prefilter_by_keys(
            chunks.select("file_hash", "ingested_at"), lookups.select("file_hash")
        )
        .groupBy("file_hash")
        .agg(
            F.expr("count(*) AS chunk_count"), F.expr("min(ingested_at) AS ingested_at")
        )
    )
    sized_stats = lookups.derive(file_stats, ingested_at=8 * lookups.rows)
    return lookup_join(
        lookups.frame, sized_stats, "file_hash", "left", salt_by="call_id"
    ).selectExpr(
        "call_id",
        "file_hash",
        "chunk_count IS NOT NULL AS is_ingested",
        "coalesce(chunk_count, 0) AS chunk_count",
        "ingested_at",
    )


def inbox_overview(chunks: DataFrame, inbox: DataFrame) -> DataFrame:
    """List pending files with an ``is_ingested`` flag and the number of pending ``copies``."""
    listing = materialize(scan_inbox(inbox).drop("content", "modified_at"))
    hashes = measure(listing.groupBy("file_hash").agg(F.count("*").alias("copies")))
    stored_hashes = prefilter_by_keys(
        chunks.select("file_hash"), hashes.select("file_hash")
    )
    ingested = stored_hashes.distinct().selectExpr("*", "true AS is_ingested")
    status = hashes.frame.join(ingested, "file_hash", "left")
    sized_status = hashes.derive(status, is_ingested=8 * hashes.rows)
    return lookup_join(
        listing, sized_status, "file_hash", salt_by="file_path"
    ).selectExpr(
        *listing.columns, "coalesce(is_ingested, false) AS is_ingested", "copies"
    )


def file_catalog(chunks: DataFrame) -> DataFrame:
    """List stored files with their metadata, chunk counts, missing chunks and ingestion times."""
    file_chunks = chunks.filter("file_hash IS NOT NULL")
    files = measure(
        with_has_embedding(file_chunks)
        .groupBy("file_hash")
        .agg(
            F.expr(
                "min_by(struct(source_file, source_type, category), id) AS first_chunk"
            ),
            F.expr("count(*) AS chunk_count"),
            F.expr("count_if(NOT has_embedding) AS unembedded_chunks"),
            F.expr("max(total_chunks) AS total_chunks"),
            F.expr("min(ingested_at) AS first_ingested_at"),
            F.expr("max(ingested_at) AS last_ingested_at"),
        )
    )
    indices = file_chunks.select("id", "file_hash", "chunk_index")
    present_counts = (
        lookup_join(
            indices,
            files.select("file_hash", "total_chunks"),
            "file_hash",
            salt_by="id",
        )
        .filter("chunk_index >= 0 AND chunk_index < total_chunks")
        .groupBy("file_hash")
        .agg(F.count_distinct("chunk_index").alias("present"))
    )
    return files.frame.join(present_counts, "file_hash", "left").selectExpr(
        "file_hash",
        "first_chunk.*",
        "chunk_count",
        "unembedded_chunks",
        "total_chunks",
        "if(total_chunks < 0, 0, total_chunks - coalesce(present, 0)) AS missing_chunks",
        "first_ingested_at",
        "last_ingested_at",
    )


def reconcile_processed(
    chunks: DataFrame,
    inbox: DataFrame,
    chunking: Chunking = Chunking(),
    pdf: PdfExtractor = PdfExtractor(),
) -> DataFrame:
    """Check whether each processed file's content is stored, under its own hash or another."""
    files = scan_inbox(inbox, PROCESSED)
    expected = _distinct_chunks(extract_distinct_texts(files, pdf), chunking)
    stored_chunks = prefilter_by_keys(
        chunks.selectExpr("content_hash", "file_hash AS owner", "true AS is_stored"),
        expected.select("content_hash"),
    )
    counts = (
        lookup_join(
            expected.frame, stored_chunks, "content_hash", "left", salt_by="file_hash"
        )
        .groupBy(*_EXTRACTION_KEYS, "content_hash")
        .agg(
            F.expr("any(owner <=> file_hash) AS is_own"),
            F.expr("any(is_stored) AS is_stored"),
        )
        .groupBy(*_EXTRACTION_KEYS)
        .agg(
            F.expr("count_if(is_own) AS own_chunks"),
            F.expr("count_if(is_stored AND NOT is_own) AS borrowed_chunks"),
            F.expr("count_if(is_stored IS NULL) AS missing_chunks"),
        )
    )
    count_columns = ["own_chunks", "borrowed_chunks", "missing_chunks"]
    verdict_sql = """
        CASE WHEN own_chunks + borrowed_chunks + missing_chunks = 0 THEN 'unreadable'
             WHEN missing_chunks = 0 THEN 'complete'
             WHEN own_chunks + borrowed_chunks = 0 THEN 'absent'
             ELSE 'partial'
        END AS verdict"""
    listing = files.select("file_path", *_EXTRACTION_KEYS)
    return (
        lookup_join(listing, counts, _EXTRACTION_KEYS, "left", salt_by="file_path")
        .fillna(0, count_columns)
        .selectExpr("file_path", "file_hash", *count_columns, verdict_sql)
    )


def delete_impact(
    chunks: DataFrame,
    inbox: DataFrame,
    calls: DataFrame,
    chunking: Chunking = Chunking(),
    pdf: PdfExtractor = PdfExtractor(),
) -> DataFrame:
    """Find other processed files that would lose shared chunks if the calls' files were deleted."""
    delete_keys = measure(calls.select("file_hash").dropna().distinct())
    remaining = lookup_join(
        scan_inbox(inbox, PROCESSED),
        delete_keys,
        "file_hash",
        "anti",
        salt_by="file_path",
    )
    required = _distinct_chunks(extract_distinct_texts(remaining, pdf), chunking).frame
    chunk_keys = chunks.select("id", "content_hash", "file_hash")
    to_delete = lookup_join(
        chunk_keys, delete_keys, "file_hash", "semi", salt_by="id"
    ).selectExpr("content_hash", "file_hash AS deleted_hash")
    impact = (
        lookup_join(required, to_delete, "content_hash", salt_by="file_hash")
        .groupBy(*_EXTRACTION_KEYS, "deleted_hash")
        .agg(F.count_distinct("content_hash").alias("lost_chunks"))
        .join(
            required.groupBy(*_EXTRACTION_KEYS).agg(F.count("*").alias("file_chunks")),
            _EXTRACTION_KEYS,
        )
    )
    return lookup_join(
        remaining.select("file_path", *_EXTRACTION_KEYS),
        impact,
        _EXTRACTION_KEYS,
        salt_by="file_path",
    ).drop(*_EXTRACTION_KEYS)


def find_linked_groups(
    inbox: DataFrame,
    chunking: Chunking = Chunking(),
    pdf: PdfExtractor = PdfExtractor(),
) -> DataFrame:
    """Group readable files into connected components based on shared chunks.

    Files that share a chunk are linked to the one with the lowest hash rather than pairwise,
    so the edge count stays linear even for boilerplate that appears in a million files.
    """
    readable = extract_distinct_texts(scan_inbox(inbox, ANY_FOLDER), pdf).filter(
        "error IS NULL"
    )
    chunks = _distinct_chunks(
        first_per_group(readable, ["file_hash"], ["file_path"]), chunking
    ).frame
    hubs = (
        chunks.groupBy("content_hash")
        .agg(F.min("file_hash").alias("hub"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    chunks_with_hub = lookup_join(
        chunks, hubs, "content_hash", "left", salt_by="file_hash"
    )
    edges = chunks_with_hub.filter("file_hash != hub").selectExpr(
        "file_hash AS a", "hub AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "file_hash")
    files = materialize(
        chunks_with_hub.groupBy("file_hash")
        .agg(F.count("hub").alias("shared_chunks"))
        .join(components, "file_hash", "left")
    )
    groups = files.groupBy("component").agg(
        F.min("file_hash").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(
        files, groups, "component", "left", salt_by="file_hash"
    ).selectExpr(
        "file_hash",
        "coalesce(lowest, file_hash) AS group_hash",
        "coalesce(size, 1) AS group_size",
        "shared_chunks",
    )


def _distinct_chunks(texts: DataFrame, chunking: Chunking) -> SizedFrame:
    chunks = chunk_documents(texts.select(*_EXTRACTION_KEYS, "text"), chunking)
    return measure(chunks.select(*_EXTRACTION_KEYS, "content_hash").distinct())
