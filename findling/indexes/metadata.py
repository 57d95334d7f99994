"""Inverted index from file names, file hashes, categories, file types and tags to chunks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from findling.indexes.base import TermIndex, define_term_table
from findling.operators.joins import lookup_join
from findling.search.requests import with_chunk_columns

_COLUMNS = ("source_file", "file_hash", "category", "source_type")
FIELDS = (*_COLUMNS, "tag")

_KEY = ["field_name", "field_value"]
_ROW_SCHEMA = "field_name string, field_value string, ids array<bigint>"


class MetadataIndex(TermIndex):
    """An exact-match index on ``FIELDS``. Empty strings are indexed; nulls are not."""

    table = define_term_table("metadata_postings", _ROW_SCHEMA)
    term = "field_value"

    def entries(self) -> DataFrame:
        """Return one ``field_name``, ``field_value``, ``id`` row per value of each chunk."""
        return self._unnested(self.warehouse.read(self.table))

    def fetch(self, chunks: DataFrame, field_name: str, field_value: str) -> DataFrame:
        """Return the chunks that have the given field value."""
        query = "SELECT string(?) AS field_name, string(?) AS field_value"
        return self.fetch_each(
            chunks, self.spark.sql(query, [field_name, field_value])
        ).drop(*_KEY)

    def fetch_each(self, chunks: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return the chunks for each distinct ``field_name`` and ``field_value`` in ``keys_df``."""
        index_df, lookup_keys = self._rows_for(keys_df.select(*_KEY))
        matches_df = self._unnested(
            lookup_join(index_df, lookup_keys, _KEY, "semi", salt_by="ids")
        )
        return with_chunk_columns(matches_df, chunks, *chunks.drop("id").columns)

    def _unnested(self, index_df: DataFrame) -> DataFrame:
        return self._without_removed(index_df.selectExpr(*_KEY, "explode(ids) AS id"))

    def _rows_of(self, chunks: DataFrame) -> DataFrame:
        def build_index_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = pa.table(batch).group_by(_KEY, use_threads=False)
                posting_lists = grouped.aggregate([("id", "list")])
                yield from posting_lists.rename_columns({"id_list": "ids"}).to_batches()

        map_args = ", ".join(f"'{name}', array({name})" for name in _COLUMNS)
        return (
            chunks.selectExpr(
                "id", f"explode(map({map_args}, 'tag', tags)) AS (field_name, given)"
            )
            .selectExpr(
                "id", "field_name", "explode(array_distinct(given)) AS field_value"
            )
            .filter("field_value IS NOT NULL")
            .mapInArrow(build_index_rows, _ROW_SCHEMA)
        )
