"""Inverted index from trigrams to chunks, used to select candidates for a pattern search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.functions.patterns import required_trigrams
from findling.indexes.base import TermIndex, define_term_table
from findling.operators.blocks import slice_batches
from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, measure
from findling.search.patterns import (
    normalize_patterns,
    verify_candidates,
    scan_for_patterns,
)

# Ids are stored as two-byte offsets within blocks of 65,536 consecutive ids.
_OFFSET_BITS = 16
_ROW_SCHEMA = "trigram string, block bigint, offsets binary, chunks int, first_id bigint, last_id bigint"

_CHUNKS_PER_SORT = 4096
_CODE_POINT_BITS = 21

# Maximum number of trigrams looked up per pattern. Candidate verification covers the rest.
_TRIGRAMS_PER_PATTERN = 16


class TrigramIndex(TermIndex):
    """Maps each sequence of three code points in lower-cased content to the chunks containing it."""

    table = define_term_table("trigram_postings", _ROW_SCHEMA)
    term = "trigram"

    def selectivity(self) -> DataFrame:
        """Return the chunk count and the minimum and maximum chunk id for each trigram."""
        index_df = self.warehouse.read(self.table)
        if self._layout()["removed"]:
            postings_df = index_df.select(
                "trigram", _explode_matching_ids("block", F.array("offsets"))
            )
            index_df = self._without_removed(postings_df).selectExpr(
                "trigram", "1 AS chunks", "id AS first_id", "id AS last_id"
            )
        return index_df.groupBy("trigram").agg(
            F.sum("chunks").alias("chunk_count"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )

    def search(
        self, chunks: DataFrame, patterns: DataFrame, *columns: str
    ) -> DataFrame:
        """Return the same rows as ``pattern_search`` over the indexed chunks."""
        return self._search(chunks, patterns, *columns)[0]

    def match_counts(self, chunks: DataFrame, patterns: DataFrame) -> DataFrame:
        """Count the matching chunks, matching files and candidates checked for each pattern."""
        matches_df, candidate_counts_df = self._search(chunks, patterns, "file_hash")
        return (
            matches_df.unionByName(candidate_counts_df, allowMissingColumns=True)
            .unionByName(patterns.select("pattern_id"), allowMissingColumns=True)
            .groupBy("pattern_id")
            .agg(
                F.expr("count(id) AS match_count"),
                F.expr("count(DISTINCT file_hash) AS file_count"),
                F.expr("min(id) AS first_id"),
                F.expr("coalesce(sum(candidates), 0) AS candidate_count"),
            )
        )

    def _search(
        self, chunks: DataFrame, patterns: DataFrame, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return matches, and rows whose ``candidates`` sum to the chunks checked per pattern."""
        queries = measure(
            normalize_patterns(patterns).withColumn(
                "trigrams", _lookup_trigrams("like_pattern")
            ),
            short="count_if(size(trigrams) = 0)",
        )
        candidates = measure(self._candidates(queries))
        matches_df = verify_candidates(chunks, candidates, queries, *columns)
        candidate_counts_df = candidates.frame.selectExpr(
            "pattern_id", "1L AS candidates"
        )
        if queries.metrics["short"]:
            # Patterns without three consecutive literal characters fall back to a full scan.
            short_queries = queries.derive(queries.frame.filter("size(trigrams) = 0"))
            matches_df = matches_df.union(
                scan_for_patterns(chunks, short_queries, *columns)
            )
            chunk_count = chunks.select(F.count("*")).scalar()
            candidate_counts_df = candidate_counts_df.union(
                short_queries.frame.select("pattern_id", chunk_count)
            )
        return matches_df, candidate_counts_df

    def _candidates(self, queries: SizedFrame) -> DataFrame:
        index_df, query_trigrams = self._rows_for(
            queries.frame.selectExpr(
                "pattern_id", "size(trigrams) AS needed", "explode(trigrams) AS trigram"
            )
        )
        return self._without_removed(
            lookup_join(index_df, query_trigrams, "trigram", salt_by="first_id")
            .groupBy("pattern_id", "needed", "block")
            .agg(F.collect_list("offsets").alias("lists"))
            .filter("size(lists) >= needed")
            .select("pattern_id", _explode_matching_ids("block", "lists", "needed"))
        )

    def _rows_of(self, chunks: DataFrame) -> DataFrame:
        def build_index_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _CHUNKS_PER_SORT):
                yield _build_postings(batch.sort_by("id"))

        return chunks.select("id", "content").mapInArrow(build_index_rows, _ROW_SCHEMA)


def _lookup_trigrams(column: str) -> Column:
    @F.arrow_udf("array<string>")
    def lookup_trigrams(patterns: pa.Array) -> pa.Array:
        required = map(required_trigrams, patterns.to_pylist())
        sampled = [
            trigrams[:: len(trigrams) // _TRIGRAMS_PER_PATTERN + 1]
            for trigrams in required
        ]
        return pa.array(sampled, pa.list_(pa.string()))

    return lookup_trigrams(column)


def _explode_matching_ids(
    block_col: str, offsets_col: Column | str, count_col: str | None = None
) -> Column:
    """Explode to one row per ``id`` found in ``count_col`` of a block's offset lists (default 1)."""

    @F.arrow_udf("array<bigint>")
    def find_matching_ids(
        blocks: pa.Array, offsets: pa.Array, required_counts: pa.Array
    ) -> pa.Array:
        matching_ids = []
        for block, buffers, required_count in zip(
            *(a.to_pylist() for a in (blocks, offsets, required_counts))
        ):
            unique_offsets, counts = np.unique(
                np.frombuffer(b"".join(buffers), "<u2"), return_counts=True
            )
            matching_ids.append(
                (block << _OFFSET_BITS)
                + unique_offsets[counts == required_count].astype(np.int64)
            )
        return pa.array(matching_ids, pa.list_(pa.int64()))

    return F.explode(
        find_matching_ids(block_col, offsets_col, count_col or F.lit(1))
    ).alias("id")


def _build_postings(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Build index rows from chunks sorted by id. Each trigram is processed as a single integer."""
    texts = [text.lower() for text in chunks["content"].fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    char_to_chunk = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    starts = np.flatnonzero(char_to_chunk[:-2] == char_to_chunk[2:])
    codes = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    encoded = pa.array(codes[starts]).dictionary_encode()

    pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + char_to_chunk[starts]
    )
    trigram_indices, chunk_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
    )
    ids = chunks["id"].to_numpy()[chunk_indices]
    blocks = ids >> _OFFSET_BITS
    group_starts = np.flatnonzero(
        np.diff(trigram_indices, prepend=-1) | np.diff(blocks, prepend=0)
    )
    bounds = np.append(group_starts, len(ids))
    buffers = [
        None,
        pa.py_buffer(2 * bounds.astype(np.int32)),
        pa.py_buffer(ids.astype("<u2")),
    ]
    return pa.record_batch(
        {
            "trigram": _decode_trigrams(encoded.dictionary.to_numpy()).take(
                trigram_indices[group_starts]
            ),
            "block": blocks[group_starts],
            "offsets": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
            "chunks": np.diff(bounds).astype(np.int32),
            "first_id": ids[group_starts],
            "last_id": ids[bounds[1:] - 1],
        }
    )


def _decode_trigrams(codes: np.ndarray) -> pa.Array:
    code_points = codes[:, None] >> _CODE_POINT_BITS * np.array([2, 1, 0]) & (
        2**_CODE_POINT_BITS - 1
    )
    text = code_points.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array(
        [text[start : start + 3] for start in range(0, len(text), 3)], pa.string()
    )
