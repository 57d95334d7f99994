"""Incremental reports. Each micro-batch is aggregated and merged into the report table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from findling.functions.times import hour_start
from findling.operators.sizing import materialize
from findling.sources.payloads import parse_payloads
from findling.storage.warehouse import Table, Warehouse
from findling.streaming.batches import for_each_batch

TYPE_SUMMARY = Table(
    "type_summary",
    "source_type string, total_chunks bigint, total_files bigint, newest timestamp_ntz",
    key=("source_type",),
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    "hour_start timestamp_ntz, deliveries bigint, payloads bigint, accepted bigint, "
    "rejected bigint, malformed bigint",
    key=("hour_start",),
)
_SEEN_FILES = Table(
    "seen_files",
    "source_type string, file_hash string",
    key=("source_type", "file_hash"),
)
_SEEN_PAYLOADS = Table(
    "seen_payloads",
    "payload_id bigint, hour_start timestamp_ntz, reason string",
    key=("payload_id",),
)


def summary_stream(
    warehouse: Warehouse, chunks: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain exact chunk and file counts per file type as chunks are added."""

    def process_batch(batch_df: DataFrame) -> None:
        file_stats = materialize(
            batch_df.groupBy("source_type", "file_hash").agg(
                F.expr("count(*) AS total_chunks"), F.expr("max(ingested_at) AS newest")
            )
        )
        new_files = warehouse.append_new(
            _SEEN_FILES, file_stats.filter("file_hash IS NOT NULL")
        ).frame
        _merge_increments(
            warehouse,
            TYPE_SUMMARY,
            file_stats.drop("file_hash"),
            new_files.selectExpr("source_type", "1L AS total_files"),
            newest="max(newest)",
        )

    return for_each_batch(chunks, warehouse, "summary", process_batch, trigger_interval)


def traffic_stream(
    warehouse: Warehouse, payloads: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count deliveries and distinct payloads per hour. Late rows update their event-time hour."""

    def process_batch(batch_df: DataFrame) -> None:
        delivery_counts = materialize(
            parse_payloads(batch_df)
            .groupBy(
                "payload_id", hour_start("received_at").alias("hour_start"), "reason"
            )
            .agg(F.expr("count(*) AS deliveries"))
        )
        new_payloads = warehouse.append_new(
            _SEEN_PAYLOADS, delivery_counts
        ).frame.selectExpr(
            "hour_start",
            "1L AS payloads",
            "bigint(reason IS NULL) AS accepted",
            "bigint(reason IS NOT NULL) AS rejected",
            "bigint(reason = 'malformed') AS malformed",
        )
        _merge_increments(
            warehouse,
            HOURLY_TRAFFIC,
            delivery_counts.select("hour_start", "deliveries"),
            new_payloads,
        )

    return for_each_batch(
        payloads, warehouse, "traffic", process_batch, trigger_interval
    )


def _merge_increments(
    warehouse: Warehouse, table: Table, *increments: DataFrame, **agg_overrides: str
) -> None:
    """Merge increments into a report table, summing each column not listed in ``agg_overrides``."""
    df = warehouse.read(table)
    default_aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in df.columns
        if name not in table.key
    }
    for increment in increments:
        df = df.unionByName(increment, allowMissingColumns=True)
    agg_exprs = (
        F.expr(f"{sql} AS {name}")
        for name, sql in (default_aggs | agg_overrides).items()
    )
    warehouse.replace(table, df.groupBy(*table.key).agg(*agg_exprs))
