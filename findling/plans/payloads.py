"""Webhook payload ingestion, on its own or combined with inbox files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.operators.shaping import first_per_group
from findling.operators.sizing import broadcast_if_small, materialize, spread
from findling.plans.documents import (
    IngestOptions,
    IngestResult,
    count_inserted_by,
    store_documents,
)
from findling.plans.files import ingest_files
from findling.sources.payloads import parse_payloads
from findling.storage.store import ChunkStore
from findling.storage.warehouse import Table, Warehouse

PAYLOAD_RESPONSES = Table(
    "payload_responses",
    "payload_id bigint, status string, reason string, source_file string, total_chunks int, "
    "chunks_inserted bigint",
    key=("payload_id",),
)
REJECTED_PAYLOADS = Table(
    "rejected_payloads",
    "payload_id bigint, received_at timestamp_ntz, body string, reason string",
    key=("payload_id",),
)

_ARRIVAL_ORDER = ("received_at", "payload_id")


def receive_payloads(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Parse the payloads and quarantine each rejected payload once, with its raw body."""
    parsed = materialize(parse_payloads(spread(payloads)))
    _quarantine(warehouse, parsed.filter("reason IS NOT NULL"))
    return parsed


def ingest_payloads(
    store: ChunkStore, payloads: DataFrame, options: IngestOptions = IngestOptions()
) -> IngestResult:
    """Store new chunks from the payloads and record a response per payload in the same commit.

    Unlike files, payloads are chunked even if their hash is already stored. A payload that already
    has a response keeps it and is excluded from this run's outcomes. A payload whose text the model
    rejects fails and is quarantined with the reason 'embedding'.
    """
    with store.warehouse.transaction():
        parsed = receive_payloads(store.warehouse, payloads)
        accepted = parsed.filter("reason IS NULL").drop("reason", "body")
        documents = accepted.withColumnRenamed("content", "text")
        stored = store_documents(store, documents, _ARRIVAL_ORDER, options)
        inserted = stored.inserted
        if stored.refused:
            reason = F.expr("if(is_refused, 'embedding', reason)")
            parsed = stored.with_is_refused(parsed, "payload_id").withColumn(
                "reason", reason
            )
            rejected = (
                parsed.filter("is_refused").select("payload_id", "reason").distinct()
            )
            _quarantine(
                store.warehouse,
                payloads.join(broadcast_if_small(rejected), "payload_id"),
            )
        # Among payloads with identical content, only the earliest can have inserted chunks.
        arrivals = accepted.select("file_hash", *_ARRIVAL_ORDER)
        earliest_payloads = first_per_group(arrivals, ["file_hash"], _ARRIVAL_ORDER)
        counts = earliest_payloads.join(
            count_inserted_by(inserted, "file_hash"), "file_hash"
        )
        responses = (
            parsed.withColumn("total_chunks", options.chunking.count("content"))
            .select("payload_id", "reason", "source_file", "total_chunks")
            .distinct()
            .join(counts.select("payload_id", "chunks_inserted"), "payload_id", "left")
            .selectExpr("*", "nvl2(reason, 'failed', 'processed') AS status")
            .fillna(0, "chunks_inserted")
        )
        write_result = store.warehouse.append_new(PAYLOAD_RESPONSES, responses)
    return IngestResult(inserted, write_result.frame)


def ingest_files_and_payloads(
    store: ChunkStore,
    inbox: DataFrame,
    payloads: DataFrame,
    options: IngestOptions = IngestOptions(),
) -> tuple[IngestResult, IngestResult]:
    """Ingest inbox files before payloads, so files take precedence for duplicate content."""
    return ingest_files(store, inbox, options), ingest_payloads(
        store, payloads, options
    )


def _quarantine(warehouse: Warehouse, rejected: DataFrame) -> None:
    warehouse.append_new(REJECTED_PAYLOADS, rejected.dropDuplicates(["payload_id"]))
