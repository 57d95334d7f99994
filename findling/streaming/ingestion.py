"""Streaming writes to the store. Each query runs the corresponding batch job per micro-batch.

Deduplication joins against the store instead of using streaming state, which would not reflect
inserts or deletes made by other jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from findling.plans.documents import IngestOptions
from findling.plans.files import ingest_files
from findling.plans.inserts import append_chunks
from findling.plans.payloads import ingest_payloads
from findling.plans.upkeep import delete_files
from findling.storage.store import ChunkStore
from findling.streaming.batches import for_each_batch


def ingest_file_stream(
    store: ChunkStore,
    inbox: DataFrame,
    options: IngestOptions = IngestOptions(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each incoming inbox file once and record its outcome."""
    return for_each_batch(
        inbox,
        store.warehouse,
        "files",
        lambda batch_df: ingest_files(store, batch_df, options),
        trigger_interval,
    )


def ingest_payload_stream(
    store: ChunkStore,
    payloads: DataFrame,
    options: IngestOptions = IngestOptions(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each posted document once and record a single response for it."""

    def process_batch(batch_df: DataFrame) -> None:
        ingest_payloads(store, batch_df, options)

    return for_each_batch(
        payloads, store.warehouse, "payloads", process_batch, trigger_interval
    )


def append_chunk_stream(
    store: ChunkStore, inserts: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream of prebuilt chunks, deduplicating by content and keeping the earliest."""
    return for_each_batch(
        inserts,
        store.warehouse,
        "inserts",
        lambda batch_df: append_chunks(store, batch_df),
        trigger_interval,
    )


def delete_file_stream(
    store: ChunkStore, requests: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply incoming file delete requests and record what was deleted for each file."""
    return for_each_batch(
        requests,
        store.warehouse,
        "deletes",
        lambda batch_df: delete_files(store, batch_df),
        trigger_interval,
    )
