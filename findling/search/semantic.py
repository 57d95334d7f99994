"""Exact vector search by cosine similarity."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling import settings
from findling.operators.blocks import Kernel, score_blocks
from findling.operators.joins import lookup_join
from findling.operators.shaping import get_ddl_schema, first_per_group
from findling.operators.sizing import materialize, measure
from findling.search.kernels import RequestBlock
from findling.search.requests import (
    HIT_COLUMNS,
    SearchBatch,
    prepare_requests,
    with_chunk_columns,
)


def semantic_search(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the chunks nearest to each ``query_embedding``, ranked by similarity, then ``id``.

    Optional request columns are ``result_limit`` (default 5), ``min_similarity`` (default 0.3),
    ``filter_category``, ``filter_source_type``, and ``filter_tags`` with ``match_all``. Use
    ``create_single_request`` to build the input for a single search.
    """
    hits = semantic_hits(chunks, prepare_requests(requests))
    columns = (*HIT_COLUMNS, "chunk_index")
    return with_chunk_columns(hits, chunks, *columns).select(
        "request_id", "hit_rank", "id", *columns, "similarity"
    )


def semantic_hits(chunks: DataFrame, batch: SearchBatch) -> DataFrame:
    """Return the ``request_id``, ``id``, ``similarity`` and ``hit_rank`` of each hit.

    A single scan serves the whole batch, and each task emits only its local top-k hits.
    """
    kernel = make_top_k_kernel(settings.dimension(chunks.sparkSession), ["id"])
    candidates = score_blocks(
        _select_searchable_chunks(chunks, batch),
        batch,
        kernel,
        hit_schema(chunks, ["id"]),
    )
    return batch.best(candidates, "similarity")


def file_level_search(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank files by their most similar chunk and count the matching chunks in each.

    Adjacent chunks overlap, so chunk-level results tend to be dominated by a single file.
    """
    batch = prepare_requests(requests)
    dimension = settings.dimension(chunks.sparkSession)
    columns = ["id", "file_hash"]

    def find_top_chunk_per_file(block: pa.Table, batches: Iterator[pa.RecordBatch]):
        return RequestBlock(block, dimension, columns).best_per("file_hash", batches)

    candidates = score_blocks(
        _select_searchable_chunks(
            chunks.filter("file_hash IS NOT NULL"), batch, "file_hash"
        ),
        batch,
        find_top_chunk_per_file,
        hit_schema(chunks, columns, "matching_chunks bigint"),
    )
    file_scores = (
        candidates.groupBy("request_id", "result_limit", "file_hash")
        .agg(
            F.expr("min(struct(-similarity, id, similarity)) AS best"),
            F.expr("sum(matching_chunks) AS matching_chunks"),
        )
        .select("*", "best.id", "best.similarity")
        .drop("best")
    )
    return with_chunk_columns(
        batch.best(file_scores, "similarity"), chunks, "source_file"
    ).selectExpr(
        "request_id",
        "hit_rank",
        "file_hash",
        "source_file",
        "id AS best_id",
        "similarity",
        "matching_chunks",
    )


def with_context(
    hits: DataFrame, chunks: DataFrame, overlap: int = settings.CHUNK_OVERLAP
) -> DataFrame:
    """Add ``previous_id``, ``next_id`` and a ``passage`` merging each hit with its adjacent chunks.

    Overlapping text appears once. Chunks separated by a gap in ``chunk_index`` are not merged.
    """
    enriched_hits = materialize(
        with_chunk_columns(hits, chunks, "file_hash", "chunk_index", "content")
    )
    join_keys = ["file_hash", "chunk_index"]
    neighbour_keys = enriched_hits.selectExpr(
        "file_hash", "explode(array(chunk_index - 1L, chunk_index + 1L)) AS chunk_index"
    )
    adjacent_chunks = lookup_join(
        chunks.select("id", "content", *join_keys),
        neighbour_keys.distinct(),
        join_keys,
        "semi",
        salt_by="id",
    )
    neighbours = measure(first_per_group(adjacent_chunks, join_keys, ["id"])).for_join()

    def get_neighbours_at(offset: int, alias: str) -> DataFrame:
        return neighbours.selectExpr(
            "file_hash",
            f"chunk_index - {offset}L AS chunk_index",
            f"struct(id, content) AS {alias}",
        )

    passage_sql = f"""concat(
        coalesce(concat(before.content, substring(content, {overlap + 1})), content),
        coalesce(substring(after.content, {overlap + 1}), ''))"""
    return (
        enriched_hits.join(get_neighbours_at(-1, "before"), join_keys, "left")
        .join(get_neighbours_at(1, "after"), join_keys, "left")
        .selectExpr(
            *hits.columns,
            "before.id AS previous_id",
            "after.id AS next_id",
            f"{passage_sql} AS passage",
        )
    )


def make_top_k_kernel(dimension: int, columns: Sequence[str]) -> Kernel:
    """Build a kernel that keeps each request's top-k hits, breaking ties by the first column."""
    return lambda block, batches: RequestBlock(block, dimension, columns).nearest(
        batches
    )


def hit_schema(chunks: DataFrame, columns: Sequence[str], *extra_fields: str) -> str:
    """Return the DDL schema of a ``RequestBlock``'s output for the given chunk columns."""
    score_fields = ", ".join(["similarity double", *extra_fields])
    return f"{get_ddl_schema(chunks, columns)}, {score_fields}, request_id bigint, result_limit int"


def _select_searchable_chunks(
    chunks: DataFrame, batch: SearchBatch, *columns: str
) -> DataFrame:
    return batch.within_reach(chunks).select(
        "id", "embedding", *batch.filtered_columns, *columns
    )
