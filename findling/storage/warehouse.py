"""A directory of Parquet tables with atomic multi-table transactions.

Spark writes each change to a new batch directory, and a small versioned manifest lists the batches
in each table. Readers use the latest manifest, so uncommitted writes are never visible and a
DataFrame remains a valid snapshot after later commits. Files are never overwritten or deleted.
Concurrency control is optimistic: when two jobs write at the same time, the second commit fails.

Each commit compacts accumulated small batches to keep manifests small under streaming writes.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import settings
from findling.operators.joins import (
    filter_existing_rows,
    lookup_join,
    filter_new_by_unique_key,
)
from findling.operators.shaping import column_types, conform_to_schema
from findling.operators.sizing import materialize, observe_metrics, total_bytes_sql
from findling.storage.folder import Folder

# Embedding statistics are unused and account for a quarter of the write cost. Small pages let a
# lookup on a sorted column skip most of a file.
_WRITE_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled#embedding": "false",
    "parquet.column.statistics.enabled#embedding.list.element": "false",
    "parquet.page.row.count.limit": "256",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(256 * 1024),
}

# Compact once this many batches have row counts of the same order of magnitude. Skip large batches.
_MERGE_FACTOR = 10
_LARGE_BATCH_ROWS = 1_000_000


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's changes are visible; it is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, unique key and partition column.

    Compacted files are sorted by the ``sort_by`` columns. The ``looked_up_by`` columns get Bloom
    filters.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    def removals(self, columns: Sequence[str]) -> "Table":
        """Return the table of tombstones, which apply to batches older than their ``before``."""
        schema = ", ".join(
            f"{name} {column_types(self.schema)[name]}" for name in columns
        )
        return Table(
            f"{self.name}_removed_by_{'_'.join(columns)}", f"{schema}, before string"
        )


@dataclass(frozen=True)
class WriteResult:
    """The result of a write, including a DataFrame backed by the written files."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    batch: str | None = None


class Warehouse:
    """Reads and writes the tables under ``path``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._manifests = Folder(spark, f"{path}/manifests")
        self.path = self._manifests.uri.removesuffix("/manifests")
        self._this_thread = threading.local()
        self._last_seen_version = 0

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically. Nested transactions join the outer one."""
        if self._draft is not None:
            yield
            return
        self._this_thread.draft = self._manifest()
        self._this_thread.grown = set()
        initial_json = json.dumps(self._draft)
        try:
            yield
            while self._this_thread.grown:
                self._merge_small_batches(self._this_thread.grown.pop())
            if json.dumps(self._draft) != initial_json:
                self._commit(self._draft)
        finally:
            self._this_thread.draft = None

    def savepoint(self) -> Callable[[], None]:
        """Return a callback that rolls the open transaction back to this point."""
        snapshot = json.dumps(
            {section: self._draft[section] for section in ("tables", "notes")}
        )
        return lambda: self._draft.update(json.loads(snapshot))

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the manifest, such as a counter or a stream's progress."""
        return self._manifest()["notes"].get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        with self.transaction():
            self._draft["notes"][name] = value

    def has_files(self, table: Table) -> bool:
        return table.name in self._manifest()["tables"]

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, including changes made in the open transaction."""
        manifest = self._manifest()
        batches = manifest["tables"].get(table.name, {}).get("batches", [])
        return self._read(table, batches, manifest)

    def _read(self, table: Table, batches: list[str], manifest: dict) -> DataFrame:
        state = manifest["tables"].get(table.name, {})
        rows = self._scan(table, batches)
        for columns in state.get("removed_by", []):
            tombstone_table = table.removals(columns)
            tombstones = self._scan(
                tombstone_table, manifest["tables"][tombstone_table.name]["batches"]
            )
            tombstones = tombstones.select(
                *columns, F.coalesce("before", "batch").alias("batch")
            )
            if self._outgrows_broadcast(state):
                rows = _apply_large_deletes(
                    rows, tombstones, columns, salt_by=table.key[0]
                )
            else:
                rows = _apply_small_deletes(rows, tombstones, columns)
        return rows.drop("batch")

    def link(self, table: Table, path: str) -> None:
        """Point a table at existing Parquet data without copying or modifying the files."""
        with self.transaction():
            self.clear(table)
            self._draft["tables"][table.name] = {
                "batches": [Folder(self.spark, path).uri]
            }

    def append(self, table: Table, rows: DataFrame, **metrics: str) -> WriteResult:
        """Append rows. ``metrics`` are SQL aggregates computed during the write."""
        with self.transaction():
            return self.accept(table, self.stage(table, rows, **metrics))

    def stage(self, table: Table, rows: DataFrame, **metrics: str) -> WriteResult:
        """Write a batch without adding it to the table (``append`` step 1)."""
        batch = f"batch={self._manifest()['writes']:012d}x{uuid.uuid4().hex}"
        observed_df, observation = observe_metrics(
            conform_to_schema(rows, table.schema), rows="count(*)", **metrics
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in table.looked_up_by
        }
        observed_df.write.options(**_WRITE_OPTIONS, **bloom_options).parquet(
            f"{self.path}/{table.name}/{batch}", partitionBy=table.partition_by
        )
        metric_values = observation.get
        if not metric_values["rows"]:
            return self.nothing_written(table)
        return WriteResult(
            self._scan(table, [batch]).drop("batch"),
            metric_values["rows"],
            metric_values,
            batch,
        )

    def accept(self, table: Table, staged: WriteResult) -> WriteResult:
        """Register a staged batch (``append`` step 2), in the staging transaction."""
        if staged.rows:
            self._draft["writes"] += 1
            state = self._draft["tables"].setdefault(table.name, {"batches": []})
            state["batches"].append(staged.batch)
            if staged.rows < _LARGE_BATCH_ROWS:
                state.setdefault("small", {})[staged.batch] = staged.rows
                self._this_thread.grown.add(table)
        return staged

    def nothing_written(self, table: Table) -> WriteResult:
        """Return an empty ``WriteResult``, as ``append`` does for empty input."""
        return WriteResult(self._scan(table, []).drop("batch"), 0, {})

    def append_new(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append the rows whose key is not yet in the table. Keys must be unique in ``rows``."""
        with self.transaction():
            if self.has_files(table):
                rows = filter_new_by_unique_key(rows, self.read(table), *table.key)
            return self.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> WriteResult:
        """Insert rows, replacing any with the same key. Keys must be unique in ``rows``."""
        with self.transaction():
            if self.has_files(table):
                rows = materialize(rows)
                matched_keys = filter_existing_rows(
                    rows.select(*table.key), self.read(table), *table.key
                )
                self.remove(table, matched_keys)
            return self.append(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self.transaction():
            self.clear(table)
            return self.append(table, rows)

    def compact(self, table: Table) -> None:
        """Compact a table's batches into well-sized files, e.g. after many streaming writes."""
        with self.transaction():
            if self.has_files(table):
                self.replace(table, _apply_write_layout(self.read(table), table))

    def clear(self, table: Table) -> None:
        with self.transaction():
            for columns in (
                self._draft["tables"].pop(table.name, {}).get("removed_by", [])
            ):
                self.clear(table.removals(columns))

    def remove(self, table: Table, delete_keys: DataFrame) -> None:
        """Delete the existing rows that match a row of ``delete_keys`` on all of its columns.

        Deletes are merge-on-read: the keys are written as tombstones and applied on every read.
        The table is rewritten only once the tombstones exceed the broadcast threshold.
        """
        with self.transaction():
            state = self._draft["tables"].get(table.name)
            columns = delete_keys.columns
            if state is None:
                return
            tombstones = delete_keys.withColumn(
                "before", F.lit(f"{self._draft['writes']:012d}")
            )
            result = self.append(
                table.removals(columns), tombstones, size=total_bytes_sql(delete_keys)
            )
            if not result.rows:
                return
            if columns not in state.setdefault("removed_by", []):
                state["removed_by"].append(columns)
            state["removed_bytes"] = (
                state.get("removed_bytes", 0) + result.metrics["size"]
            )
            if self._outgrows_broadcast(state):
                self.replace(table, self.read(table))

    def obsolete_batches(self) -> list[str]:
        """List the batch directories that are no longer referenced or were never committed.

        While no job is running, they can be deleted to reclaim space and purge deleted rows.
        """
        tables = self._manifest()["tables"]
        referenced = {
            f"{name}/{batch}" for name in tables for batch in tables[name]["batches"]
        }
        all_batches = Folder(self.spark, self.path).find("*/batch=*")
        return [
            f"{self.path}/{batch}" for batch in all_batches if batch not in referenced
        ]

    @property
    def _draft(self) -> dict | None:
        """The open transaction's manifest. It is thread-local, so streams do not share it."""
        return getattr(self._this_thread, "draft", None)

    def _outgrows_broadcast(self, state: dict) -> bool:
        return state.get("removed_bytes", 0) > settings.broadcast_bytes(self.spark)

    def _manifest(self) -> dict:
        if self._draft is not None:
            return self._draft
        if version := self._newest_version():
            return json.loads(self._manifests.read(_manifest_name(version)))
        return {"version": 0, "writes": 0, "tables": {}, "notes": {}}

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""
        version, step = self._last_seen_version, 1
        while step:
            if self._manifests.holds(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._last_seen_version = version
        return version

    def _merge_small_batches(self, table: Table) -> None:
        """Run size-tiered compaction, rewriting a row once per order of magnitude of batch size."""
        state = self._draft["tables"].get(table.name, {})
        batches_by_tier = {}
        for batch, row_count in state.get("small", {}).items():
            batches_by_tier.setdefault(len(str(row_count)), []).append(batch)
        batches = max(batches_by_tier.values(), key=len, default=[])
        if len(batches) >= _MERGE_FACTOR:
            self.append(
                table,
                _apply_write_layout(self._read(table, batches, self._draft), table),
            )
            for batch in batches:
                state["batches"].remove(batch)
                del state["small"][batch]

    def _commit(self, manifest: dict) -> None:
        manifest["version"] += 1
        try:
            self._manifests.publish(
                _manifest_name(manifest["version"]), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job"
            ) from exc

    def _scan(self, table: Table, batches: list[str]) -> DataFrame:
        """Read the given batches, including a ``batch`` name column that sorts in write order."""
        schema = f"{table.schema}, batch string"
        table_path = f"{self.path}/{table.name}"
        external_paths = [batch for batch in batches if "://" in batch]
        managed_paths = [
            f"{table_path}/{batch}" for batch in batches if batch not in external_paths
        ]
        dfs = [self.spark.read.schema(schema).parquet(path) for path in external_paths]
        if managed_paths:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", table_path)
                .parquet(*managed_paths)
            )
        if not dfs:
            return conform_to_schema(self.spark.sql("SELECT 1 LIMIT 0"), schema)
        return reduce(DataFrame.unionByName, dfs)


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _apply_write_layout(rows: DataFrame, table: Table) -> DataFrame:
    partition_cols = [table.partition_by] if table.partition_by else []
    rebalanced_df = rows.hint("rebalance", *partition_cols)
    sort_cols = [*partition_cols, *table.sort_by]
    return (
        rebalanced_df.sortWithinPartitions(*sort_cols) if sort_cols else rebalanced_df
    )


def _apply_small_deletes(
    rows: DataFrame, tombstones: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Anti-join rows against newer tombstones. Linked rows have no batch and count as oldest."""
    broadcast_df = F.broadcast(
        tombstones.toDF(*(f"removed_{name}" for name in tombstones.columns))
    )
    key_condition = " AND ".join(f"{name} = removed_{name}" for name in join_keys)
    return rows.join(
        broadcast_df,
        F.expr(f"{key_condition} AND coalesce(batch < removed_batch, true)"),
        "anti",
    )


def _apply_large_deletes(
    rows: DataFrame, tombstones: DataFrame, join_keys: list[str], salt_by: str
) -> DataFrame:
    latest_tombstones = tombstones.groupBy(*join_keys).agg(
        F.max("batch").alias("removed_batch")
    )
    joined_df = lookup_join(rows, latest_tombstones, join_keys, "left", salt_by=salt_by)
    return joined_df.filter("removed_batch IS NULL OR batch > removed_batch").select(
        rows.columns
    )
