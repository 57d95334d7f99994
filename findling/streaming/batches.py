"""Run a batch job on each micro-batch of a stream with exactly-once semantics."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from findling.storage.warehouse import ConcurrentWriteError, Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or with ``availableNow`` if it is unset.

    Warehouse writes made by ``process_batch`` are committed atomically with the batch id. If Spark
    replays the last batch after a restart, it is detected and skipped. Progress is checkpointed
    in the warehouse under ``name``, so restarting resumes the stream.

    On a write conflict, the batch is retried against the latest state, so multiple streams can
    write to the same store.

    No watermarks are used: state is stored in tables, and late data is never dropped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"last batch of {name} {query_id}"
        while batch_id > warehouse.note(progress_key, -1):
            with suppress(ConcurrentWriteError), warehouse.transaction():
                process_batch(batch_df)
                warehouse.set_note(progress_key, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.path}/progress/{name}")
        .trigger(**trigger)
        .start()
    )
