"""Base classes for indexes. A store updates its built indexes as part of each commit."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.operators.joins import push_down_key_filter
from findling.operators.shaping import is_one_of
from findling.operators.sizing import SizedFrame, measure, source_bytes, spread
from findling.storage.warehouse import Table, Warehouse

_BUCKETS_PER_CORE = 4
_MIN_BUCKET_BYTES = 512 * 1024
_MAX_BUCKET_BYTES = 4 * 1024**3
_HASH_BITS = 40


class IndexNotBuiltError(RuntimeError):
    """Raised when an index is used before ``build``."""


class Index(ABC):
    """A table of entries that are derived from chunks and reference them by ``id``."""

    table: Table

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def exists(self) -> bool:
        return self.warehouse.note(self.table.name) is not None

    @abstractmethod
    def build(self, chunks: DataFrame) -> None:
        """Build the index from the chunks, replacing any existing entries."""

    @abstractmethod
    def add(self, chunks: DataFrame) -> None:
        """Index chunks with new ids, leaving existing entries unchanged."""

    @abstractmethod
    def remove(self, ids: DataFrame) -> None:
        """Remove all entries for the given chunk ids."""

    def _layout(self) -> dict[str, int]:
        layout = self.warehouse.note(self.table.name)
        if layout is None:
            raise IndexNotBuiltError(
                f"{self.warehouse.path} has no index {self.table.name}"
            )
        return layout


def define_term_table(name: str, row_schema: str) -> Table:
    """Define the table for a ``TermIndex`` whose rows have the DDL schema ``row_schema``."""
    schema = f"{row_schema}, term_hash bigint, bucket int"
    return Table(name, schema, partition_by="bucket", sort_by=("term_hash",))


class TermIndex(Index):
    """An inverted index from terms to chunks, partitioned by the term's hash bucket.

    Each row holds one term's postings for one batch of chunks, aggregated before the shuffle. A
    frequent term spans many rows and as many files as needed, and is never collected in one task.
    Buckets are ranges of ``term_hash`` and files are sorted by it, so a lookup reads about one page.
    Removed chunks are recorded in a tombstone table and filtered out on read until the next build.
    """

    term: str

    def build(self, chunks: DataFrame, num_buckets: int | None = None) -> None:
        """Rebuild the index. The default bucket count scales with the input and cluster size."""
        target_parallelism = (
            _BUCKETS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        parallel_buckets = min(
            target_parallelism, 1 + source_bytes(chunks) // _MIN_BUCKET_BYTES
        )
        default_buckets = max(
            parallel_buckets, source_bytes(chunks, files_only=True) // _MAX_BUCKET_BYTES
        )
        layout = {"buckets": num_buckets or default_buckets, "removed": 0}
        with self.warehouse.transaction():
            self.warehouse.clear(self.table)
            self.warehouse.clear(self._removed)
            self.warehouse.set_note(self.table.name, layout)
            self.add(chunks)

    def add(self, chunks: DataFrame) -> None:
        index_df = self._addressed(self._rows_of(spread(chunks)))
        sorted_df = index_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "term_hash"
        )
        self.warehouse.append(self.table, sorted_df)

    def remove(self, ids: DataFrame) -> None:
        with self.warehouse.transaction():
            removed_count = (
                self._layout()["removed"]
                + self.warehouse.append(self._removed, ids).rows
            )
            self.warehouse.set_note(
                self.table.name, self._layout() | {"removed": removed_count}
            )

    @abstractmethod
    def _rows_of(self, chunks: DataFrame) -> DataFrame:
        """Build the index rows for the given chunks, without the bucket columns."""

    @property
    def _removed(self) -> Table:
        return Table(f"{self.table.name}_removed", "id bigint")

    def _without_removed(self, df: DataFrame) -> DataFrame:
        count = self._layout()["removed"]
        if not count:
            return df
        tombstones = SizedFrame(
            self.warehouse.read(self._removed), count, {"id": 8 * count}, {}
        )
        return df.join(tombstones.for_join(), "id", "anti")

    def _addressed(self, df: DataFrame) -> DataFrame:
        term_hash = F.shiftrightunsigned(F.xxhash64(self.term), 64 - _HASH_BITS)
        bucket = F.shiftright(term_hash * self._layout()["buckets"], _HASH_BITS).cast(
            "int"
        )
        return df.withColumns({"term_hash": term_hash, "bucket": bucket})

    def _rows_for(self, terms_df: DataFrame) -> tuple[DataFrame, SizedFrame]:
        """Return the candidate index rows for ``terms_df``, and ``terms_df`` sized for a join."""
        terms = measure(self._addressed(terms_df), used="collect_set(bucket)")
        index_df = self.warehouse.read(self.table).filter(
            is_one_of("bucket", terms.metrics["used"])
        )
        pruned_df = push_down_key_filter(index_df, terms.select("term_hash"))
        return pruned_df.drop("term_hash", "bucket"), terms.select(*terms_df.columns)
