"""Shared ingestion pipeline: chunk, deduplicate, embed, analyse and store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.functions.text import sha256
from findling.functions.times import timestamp_literal, utc_now
from findling.operators.chunking import Chunking, chunk_documents
from findling.operators.embedding import Embedder
from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, materialize, measure, spread
from findling.sources.extraction import PdfExtractor
from findling.storage.store import ChunkStore
from findling.storage.warehouse import Table, WriteResult

DOCUMENT_OUTCOMES = Table(
    "document_outcomes",
    "doc_id bigint, file_hash string, status string, total_chunks int, chunks_inserted bigint",
    key=("doc_id",),
)


@dataclass(frozen=True)
class IngestOptions:
    """Options for reading, chunking and embedding. ``now`` sets the ingest time of new chunks.

    Files have no ``category`` or ``tags`` of their own and use the values given here.
    """

    chunking: Chunking = Chunking()
    embedder: Embedder = Embedder()
    pdf: PdfExtractor = PdfExtractor()
    category: str | None = None
    tags: tuple[str, ...] | None = None
    now: datetime | None = None


@dataclass(frozen=True)
class IngestResult:
    """The chunks inserted by a run, read back from the store, and the outcome of each input."""

    inserted: WriteResult
    outcomes: DataFrame


@dataclass(frozen=True)
class StoredChunks:
    """The inserted chunks, and the ``file_hash`` of any texts that the model ``refused``."""

    inserted: WriteResult
    refused: SizedFrame | None = None

    def with_is_refused(self, inputs: DataFrame, key: str) -> DataFrame:
        """Add ``is_refused`` by ``file_hash``. ``key`` identifies each row and salts the join."""
        if self.refused is None:
            return inputs.withColumn("is_refused", F.lit(False))
        refusal_flags = self.refused.derive(
            self.refused.frame.withColumn("is_refused", F.lit(True))
        )
        flagged = lookup_join(inputs, refusal_flags, "file_hash", "left", salt_by=key)
        return flagged.fillna(False, "is_refused")


def store_documents(
    store: ChunkStore,
    documents: DataFrame,
    order_by: Sequence[str],
    options: IngestOptions,
) -> StoredChunks:
    """Chunk ``text`` and store the new chunks, along with the documents' other chunk columns.

    Deduplication keeps the chunk from the first document by ``order_by``. If the model refuses a
    new chunk, its whole document is dropped, and any shared chunks go to the next one in order.
    """
    return store_chunks(
        store, chunk_documents(documents, options.chunking), order_by, options
    )


def store_chunks(
    store: ChunkStore,
    chunks: DataFrame,
    order_by: Sequence[str],
    options: IngestOptions,
) -> StoredChunks:
    """Like ``store_documents``, for documents that are already chunked.

    Existing content is dropped before embedding, the most expensive step, and the vectors go
    straight into a staged write. If any text is refused, that write is not committed and instead
    supplies the vectors for a second write, so no text is embedded twice.
    """
    order_by = [*order_by, "chunk_index"]
    with store.warehouse.transaction():
        new_chunks = store.unknown(chunks, order_by)
        timestamped = new_chunks.withColumn(
            "ingested_at", timestamp_literal(options.now or utc_now())
        )
        embedded = options.embedder.embed_chunks(
            timestamped, allow_refusals=True, analyse=True
        )
        staged = store.stage(embedded, refused="count_if(NOT has_embedding)")
        if not staged.metrics.get("refused"):
            return StoredChunks(store.accept(staged))

        refused_hashes = staged.frame.filter("NOT has_embedding").select("content_hash")
        refused_chunks = lookup_join(
            chunks, refused_hashes, "content_hash", "semi", salt_by="file_hash"
        )
        refused_files = measure(refused_chunks.select("file_hash").distinct())
        valid_chunks = lookup_join(
            chunks, refused_files, "file_hash", "anti", salt_by=", ".join(order_by)
        )
        embeddings = staged.frame.select(
            "content_hash", "embedding", "content_tsv", "ingested_at"
        )
        to_insert = (
            store.unknown(valid_chunks, order_by)
            .drop("ingested_at")
            .join(embeddings, "content_hash")
        )
        return StoredChunks(store.insert(to_insert), refused_files)


def count_inserted_by(inserted: WriteResult, column: str) -> DataFrame:
    """Return the ``chunks_inserted`` count for each value of a chunk column."""
    return inserted.frame.groupBy(column).agg(F.count("*").alias("chunks_inserted"))


def ingest_documents(
    store: ChunkStore, documents: DataFrame, options: IngestOptions = IngestOptions()
) -> IngestResult:
    """Ingest a table of ``doc_id`` and ``text``, each row as a txt file named after its id.

    A document is 'failed' if its text is blank or the model refuses it, 'skipped' if a lower id has
    the same text, and otherwise 'processed'. Full texts are never shuffled: the chunks of a skipped
    duplicate are dropped by chunk-level deduplication.
    """
    source_docs = spread(documents).select(
        "doc_id",
        "text",
        sha256("text").alias("file_hash"),
        F.expr("concat(doc_id, '.txt') AS source_file"),
        F.expr("'txt' AS source_type"),
    )
    chunk_count = options.chunking.count("text").alias("cuts")
    manifest = materialize(source_docs.select("doc_id", "file_hash", chunk_count))
    with store.warehouse.transaction():
        stored = store_documents(store, source_docs, ["doc_id"], options)
        inserted = stored.inserted
        canonical_docs = (
            stored.with_is_refused(manifest, "doc_id")
            .filter("cuts > 0 AND NOT is_refused")
            .groupBy("file_hash")
            .agg(F.min("doc_id").alias("first_id"))
            .join(count_inserted_by(inserted, "file_hash"), "file_hash", "left")
        )
        joined = lookup_join(
            manifest, canonical_docs, "file_hash", "left", salt_by="doc_id"
        )
        outcomes = joined.selectExpr(
            "doc_id",
            "file_hash",
            "nvl2(first_id, if(doc_id = first_id, 'processed', 'skipped'), 'failed') AS status",
            "if(doc_id = first_id, cuts, 0) AS total_chunks",
            "if(doc_id = first_id, coalesce(chunks_inserted, 0), 0) AS chunks_inserted",
        )
        return IngestResult(
            inserted, store.warehouse.upsert(DOCUMENT_OUTCOMES, outcomes).frame
        )
