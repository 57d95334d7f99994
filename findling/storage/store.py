"""The chunk store: a table of chunks with unique ids and content hashes, plus its indexes."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import schemas
from findling.indexes.base import Index
from findling.indexes.metadata import MetadataIndex
from findling.indexes.postings import PostingsIndex
from findling.indexes.trigrams import TrigramIndex
from findling.indexes.vectors import VectorIndex
from findling.operators.analysis import with_analysed_text
from findling.operators.embedding import with_has_embedding
from findling.operators.joins import lookup_join, filter_new_by_unique_key
from findling.operators.shaping import conform_to_schema, first_per_group
from findling.operators.sizing import measure, spread, task_count
from findling.storage.warehouse import Table, Warehouse, WriteResult

CHUNKS = Table(
    "chunks",
    schemas.STORED_CHUNKS,
    key=("id",),
    sort_by=("id",),
    looked_up_by=("file_hash", "source_file"),
)
_ADOPTED_CHUNKS = Table("adopted_chunks", schemas.DOCUMENT_CHUNKS, key=("id",))

# Bounds on the number of chunks per data file after compaction.
_MIN_CHUNKS_PER_FILE = 1000
_MAX_CHUNKS_PER_FILE = 50_000


class ChunkStore:
    """Manages the chunks stored under ``path``. Every write also updates any existing indexes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, path)
        self.metadata = MetadataIndex(self.warehouse)
        self.postings = PostingsIndex(self.warehouse)
        self.trigrams = TrigramIndex(self.warehouse)
        self.vectors = VectorIndex(self.warehouse)

    def exists(self) -> bool:
        return self.warehouse.note("chunk_schema") is not None

    def create(self) -> Self:
        """Create the store with its declared schema if it does not exist."""
        if not self.exists():
            self.warehouse.set_note("chunk_schema", CHUNKS.schema)
        return self

    def chunks(self) -> DataFrame:
        """Return a snapshot of all chunks, with their analysed text in ``content_tsv``."""
        with self.warehouse.transaction():
            if not self.warehouse.has_files(_ADOPTED_CHUNKS):
                return self.warehouse.read(CHUNKS)
            external_df = conform_to_schema(
                _with_generated_columns(self.warehouse.read(_ADOPTED_CHUNKS)),
                CHUNKS.schema,
            )
            if not self.warehouse.has_files(CHUNKS):
                return external_df
            return external_df.union(self.warehouse.read(CHUNKS))

    def next_id(self) -> int:
        """Return the next available id. Existing ids are lower; future ids are at least this."""
        return self.warehouse.note("next_id", 1)

    def adopt(self, path: str) -> Self:
        """Initialise an empty store from another store's Parquet export, without copying files.

        The export is never modified and must remain in place until ``compact`` has run. Until
        then, its text is analysed at query time.
        """
        with self.warehouse.transaction():
            if not self._is_empty():
                raise ValueError(
                    "Only an empty store can adopt an export; load it instead."
                )
            self.create().warehouse.link(_ADOPTED_CHUNKS, path)
            max_id_row = (
                self.warehouse.read(_ADOPTED_CHUNKS)
                .select("id")
                .orderBy(F.desc("id"))
                .first()
            )
            if max_id_row:
                self._reserve_ids(max_id_row.id)
        return self

    def load(self, chunks: DataFrame) -> WriteResult:
        """Idempotently load chunks that already have ids.

        A chunk is skipped if its id or content hash is already stored, or if a lower id has the
        same hash. Deduplication uses only these two columns, so the embeddings are not shuffled.
        """
        with self.warehouse.transaction():
            df = conform_to_schema(chunks, schemas.DOCUMENT_CHUNKS)
            row_count, distinct_id_count = df.agg(
                F.count("*"), F.count_distinct("id")
            ).first()
            if distinct_id_count < row_count:
                raise ValueError("Every chunk to load needs an id of its own.")
            candidate_ids = self.unknown(
                df.select("id", "content_hash"), ["id"]
            ).select("id")
            new_ids = measure(
                filter_new_by_unique_key(candidate_ids, self.chunks(), "id")
            )
            if not new_ids.rows:
                return self.warehouse.nothing_written(CHUNKS)
            if new_ids.rows < row_count:
                df = df.join(new_ids.for_join(), "id", "semi")
            result = self._accept(self._stage(spread(df)))
            # A load may reuse old ids, which an incremental index refresh does not support.
            self._rebuild_indexes()
        return result

    def unknown(self, chunks: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate on ``content_hash``, keeping the first by ``order_by``; drop stored hashes."""
        deduplicated_df = first_per_group(chunks, ["content_hash"], order_by)
        return filter_new_by_unique_key(deduplicated_df, self.chunks(), "content_hash")

    def insert(self, chunks: DataFrame) -> WriteResult:
        """Insert chunks returned by ``unknown``, assigning previously unused ids."""
        with self.warehouse.transaction():
            return self.accept(self.stage(chunks))

    def stage(self, chunks: DataFrame, **metrics: str) -> WriteResult:
        """Assign ids and write the chunks without adding them to the store (``insert`` step 1)."""
        new_id = F.monotonically_increasing_id() + self.next_id()
        return self._stage(chunks.withColumn("id", new_id), **metrics)

    def accept(self, staged: WriteResult) -> WriteResult:
        """Register and index staged chunks (``insert`` step 2), in the staging transaction."""
        if self._accept(staged).rows:
            for index in self._built_indexes():
                index.add(staged.frame)
        return staged

    def update_embeddings(self, chunks: DataFrame) -> WriteResult:
        """Upsert rows from ``chunks()`` by ``id``. Only their embeddings may have changed."""
        with self.warehouse.transaction():
            self._remove_rows(chunks.select("id"))
            result = self.warehouse.append(CHUNKS, _with_generated_columns(chunks))
            if result.rows and self.vectors.exists():
                self.vectors.remove(result.frame.select("id"))
                self.vectors.add(result.frame)
        return result

    def delete(self, delete_keys: DataFrame) -> None:
        """Delete the chunks that match a row of ``delete_keys`` on all of its columns."""
        with self.warehouse.transaction():
            if indexes := self._built_indexes():
                matched_df = lookup_join(
                    self.chunks(),
                    delete_keys,
                    delete_keys.columns,
                    "semi",
                    salt_by="id",
                )
                ids = measure(matched_df.select("id"))
                if not ids.rows:
                    return
                for index in indexes:
                    index.remove(ids.frame)
            self._remove_rows(delete_keys)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> WriteResult:
        """Overwrite all chunks with the result of ``transform`` and rebuild the indexes."""
        with self.warehouse.transaction():
            result = self.warehouse.replace(
                CHUNKS, _with_generated_columns(transform(self.chunks()))
            )
            self.warehouse.clear(_ADOPTED_CHUNKS)
            self._rebuild_indexes()
        return result

    def compact(self) -> WriteResult:
        """Compact the store into well-sized files, sorted by the ids that the indexes reference."""

        def cluster_by_id(chunks: DataFrame) -> DataFrame:
            row_count = chunks.count()
            num_files = task_count(
                self.spark, row_count, _MIN_CHUNKS_PER_FILE, _MAX_CHUNKS_PER_FILE
            )
            return chunks.repartitionByRange(num_files, "id").sortWithinPartitions("id")

        return self.rewrite(cluster_by_id)

    def _stage(self, chunks: DataFrame, **metrics: str) -> WriteResult:
        return self.warehouse.stage(
            CHUNKS, _with_generated_columns(chunks), last_id="max(id)", **metrics
        )

    def _accept(self, staged: WriteResult) -> WriteResult:
        self.create()
        if staged.rows:
            self._reserve_ids(staged.metrics["last_id"])
        return self.warehouse.accept(CHUNKS, staged)

    def _rebuild_indexes(self) -> None:
        for index in self._built_indexes():
            index.build(self.chunks())

    def _remove_rows(self, delete_keys: DataFrame) -> None:
        self.warehouse.remove(CHUNKS, delete_keys)
        self.warehouse.remove(_ADOPTED_CHUNKS, delete_keys)

    def _reserve_ids(self, last_id: int) -> None:
        self.warehouse.set_note("next_id", max(self.next_id(), last_id + 1))

    def _is_empty(self) -> bool:
        return not self.warehouse.has_files(CHUNKS) and not self.warehouse.has_files(
            _ADOPTED_CHUNKS
        )

    def _built_indexes(self) -> list[Index]:
        indexes = (self.metadata, self.postings, self.trigrams, self.vectors)
        return [index for index in indexes if index.exists()]


def _with_generated_columns(chunks: DataFrame) -> DataFrame:
    """Add analysed text and recompute ``has_embedding``; unlike content, embeddings can change."""
    return with_has_embedding(with_analysed_text(chunks).drop("has_embedding"))
