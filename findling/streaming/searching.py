"""Streaming search: match requests against stored chunks, and new chunks against saved searches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from findling.indexes.postings import PostingsIndex
from findling.operators.joins import filter_new_rows
from findling.operators.shaping import conform_to_schema
from findling.operators.sizing import materialize, measure
from findling.operators.validation import validate_chunks
from findling.search.approximate import approximate_hits_of_both_kinds
from findling.search.fulltext import find_text_matches, with_terms, with_text_rank
from findling.search.requests import (
    answer_distinct_requests,
    prepare_requests,
    with_chunk_columns,
)
from findling.storage.store import ChunkStore
from findling.storage.warehouse import Table, Warehouse
from findling.streaming.batches import for_each_batch

SEARCH_HITS = Table(
    "search_hits",
    "search_id bigint, hit_rank int, id bigint, source_file string, text_rank double",
    key=("search_id", "hit_rank"),
)
VECTOR_SEARCH_HITS = Table(
    "vector_search_hits",
    "search_id bigint, id bigint, search_kind string, hit_rank int, content string, "
    "source_file string, vector_place int, text_place int, vector_similarity double, "
    "text_rank double, combined_score double",
    key=("search_id", "id"),
)
ALERTS = Table(
    "alerts",
    "request_id bigint, content_hash string, text_rank double",
    key=("request_id", "content_hash"),
)
_ANSWERED_CALLS = Table(
    "answered_calls",
    "search_id bigint, search_text string, result_limit int, filter_category string",
    key=("search_id",),
)
_ANSWERED_VECTOR_CALLS = Table(
    "answered_vector_calls", "search_id bigint, search_kind string", key=("search_id",)
)

# Up to this batch size, deduplicating identical requests takes longer than running them all.
_SMALL_CALL_BATCH_SIZE = 500


def answer_search_stream(
    warehouse: Warehouse,
    request_stream: DataFrame,
    index: PostingsIndex,
    chunks: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run each incoming full-text search request once against the index of ``chunks``."""

    def search(requests: DataFrame) -> DataFrame:
        hits = index.hits(prepare_requests(requests, needs_vector=False))
        return with_chunk_columns(hits, chunks, "source_file")

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = conform_to_schema(batch_df, _ANSWERED_CALLS.schema).distinct()
        inserted = warehouse.append_new(_ANSWERED_CALLS, deduplicated_df)
        if not inserted.rows:
            return
        requests = inserted.frame.withColumnRenamed("search_id", "request_id")
        hits = (
            search(requests)
            if inserted.rows <= _SMALL_CALL_BATCH_SIZE
            else answer_distinct_requests(requests, search)
        )
        warehouse.append(SEARCH_HITS, hits.withColumnRenamed("request_id", "search_id"))

    return for_each_batch(
        request_stream, warehouse, "searches", process_batch, trigger_interval
    )


def answer_vector_stream(
    warehouse: Warehouse,
    request_stream: DataFrame,
    store: ChunkStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run each incoming semantic or hybrid search request once against the indexes of ``store``."""

    def search(requests: DataFrame) -> DataFrame:
        requests_by_kind = [
            requests.filter(requests.search_kind == kind)
            for kind in ("semantic", "hybrid")
        ]
        semantic_hits, hybrid_hits = approximate_hits_of_both_kinds(
            store.vectors, store.postings, *requests_by_kind
        )
        aligned_semantic_hits = semantic_hits.selectExpr(
            "*", "hit_rank AS vector_place", "similarity AS vector_similarity"
        )
        hits = hybrid_hits.unionByName(aligned_semantic_hits, allowMissingColumns=True)
        return with_chunk_columns(hits, store.chunks(), "content", "source_file")

    def process_batch(batch_df: DataFrame) -> None:
        vector_requests = materialize(
            batch_df.filter("search_kind IN ('semantic', 'hybrid')")
        )
        search_kinds = vector_requests.select("search_id", "search_kind").distinct()
        inserted = warehouse.append_new(_ANSWERED_VECTOR_CALLS, search_kinds)
        if inserted.rows:
            new_requests = vector_requests.join(
                inserted.frame, "search_id", "semi"
            ).drop("called_at")
            hits = answer_distinct_requests(
                new_requests.withColumnRenamed("search_id", "request_id"), search
            )
            renamed_hits = hits.withColumnRenamed("request_id", "search_id")
            warehouse.append(
                VECTOR_SEARCH_HITS, renamed_hits.join(inserted.frame, "search_id")
            )

    return for_each_batch(
        request_stream, warehouse, "vector_searches", process_batch, trigger_interval
    )


def alert_stream(
    warehouse: Warehouse,
    inserts: DataFrame,
    saved_searches: DataFrame,
    existing_chunks: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Alert once per saved search and content hash when a valid new chunk matches every term."""
    search_texts = measure(saved_searches.select("request_id", "search_text"))
    searches = measure(with_terms(search_texts).frame)

    def process_batch(batch_df: DataFrame) -> None:
        valid_df = validate_chunks(batch_df).filter("is_valid")
        deduplicated_df = valid_df.select("content_hash", "content").distinct()
        new_chunks = filter_new_rows(deduplicated_df, existing_chunks, "content_hash")
        matches = find_text_matches(
            new_chunks.withColumnRenamed("content_hash", "id"), searches
        )
        ranked_matches = with_text_rank(matches).selectExpr(
            "request_id", "id AS content_hash", "text_rank"
        )
        warehouse.append_new(ALERTS, ranked_matches)

    return for_each_batch(inserts, warehouse, "alerts", process_batch, trigger_interval)
