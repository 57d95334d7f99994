"""Directory polling. Each poll rescans the directory and detects changes by content.

Spark's file source processes each path once and ignores some file names, so it would miss a file
updated in place. Polling catches these at the cost of a full scan each time, so move files out
once they have an outcome. Processed files are tracked in the store, so any later poll can resume.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from findling.operators.joins import filter_new_rows
from findling.operators.sizing import measure
from findling.plans.documents import IngestOptions
from findling.plans.files import ingest_files
from findling.plans.payloads import PAYLOAD_RESPONSES, ingest_payloads
from findling.session import create_work_folder
from findling.sources.inbox import PENDING, read_inbox_folder, scan_inbox
from findling.sources.payloads import read_payload_folder
from findling.storage.store import ChunkStore
from findling.storage.warehouse import ConcurrentWriteError, Table

FILE_VERSIONS = Table(
    "file_versions",
    "file_path string, file_hash string, status string, reason string, chunks_inserted bigint",
)

# An unreadable file has no hash. It is reported once, then ingested when it becomes readable.
_VERSION_KEY_EXPRS = ("file_path", "coalesce(file_hash, '') AS version")


def poll_inbox(
    store: ChunkStore, root: str, options: IngestOptions = IngestOptions()
) -> DataFrame:
    """Ingest the pending files whose (path, hash) pair was not processed by an earlier poll.

    Returns their outcomes, which are committed to ``FILE_VERSIONS`` atomically with their chunks.
    """
    inbox = read_inbox_folder(store.spark, root, PENDING)
    warehouse = store.warehouse
    with warehouse.transaction():
        current_df = scan_inbox(inbox).selectExpr(*_VERSION_KEY_EXPRS)
        processed_df = warehouse.read(FILE_VERSIONS).selectExpr(*_VERSION_KEY_EXPRS)
        new_paths = measure(
            filter_new_rows(current_df, processed_df, *current_df.columns).select(
                "file_path"
            )
        )
        if not new_paths.rows:
            return warehouse.nothing_written(FILE_VERSIONS).frame
        result = ingest_files(
            store, inbox.join(new_paths.for_join(), "file_path", "semi"), options
        )
        return warehouse.append(FILE_VERSIONS, result.outcomes).frame


def poll_payloads(
    store: ChunkStore, folder: str, options: IngestOptions = IngestOptions()
) -> DataFrame:
    """Ingest the JSON payloads in ``folder`` that have no response yet and return the responses."""
    payloads = read_payload_folder(store.spark, folder)
    warehouse = store.warehouse
    with warehouse.transaction():
        responses = warehouse.read(PAYLOAD_RESPONSES)
        new_ids = measure(
            filter_new_rows(payloads.select("payload_id"), responses, "payload_id")
        )
        if not new_ids.rows:
            return warehouse.nothing_written(PAYLOAD_RESPONSES).frame
        new_payloads = payloads.join(new_ids.for_join(), "payload_id", "semi")
        return ingest_payloads(store, new_payloads, options).outcomes


def start_polling(
    spark: SparkSession, poll: Callable[[], object], trigger_interval: str
) -> StreamingQuery:
    """Call ``poll`` at an interval such as '5 minutes' until the returned query is stopped.

    If a poll hits a write conflict, the next poll picks up its files.
    """

    def run_poll(*_) -> None:
        with suppress(ConcurrentWriteError):
            poll()

    return (
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        .writeStream.foreachBatch(run_poll)
        .option("checkpointLocation", create_work_folder(spark))
        .trigger(processingTime=trigger_interval)
        .start()
    )
