"""Exact search and filter queries that process all saved requests in one batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from findling.operators.embedding import Embedder
from findling.operators.sizing import materialize, spread
from findling.plans.payloads import ingest_payloads
from findling.plans.upkeep import delete_files
from findling.queries.workspace import (
    read_chunks_and_requests,
    file_calls,
    clone_indexed_store,
    search_calls,
    clone_store,
)
from findling.search import assistance, filters, fulltext, hybrid, patterns, semantic
from findling.search.hybrid import SCORE_COLUMNS
from findling.search.requests import (
    prepare_requests,
    rejected_requests,
    with_chunk_columns,
)
from findling.search.sql_functions import register_functions, register_store, use_calls
from findling.sources.tables import read_table

_ALL_SAVED_SEARCHES = """
    SELECT request_id, 'semantic' AS search_kind, hit_rank, id, similarity AS score
    FROM semantic_search_calls()
    UNION ALL
    SELECT request_id, 'fulltext', hit_rank, id, rank
    FROM search_calls, LATERAL fulltext_search(search_text, result_limit, filter_category)
    UNION ALL
    SELECT request_id, 'hybrid', hit_rank, id, combined_score
    FROM hybrid_search_calls()"""


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks nearest to each saved search's query vector."""
    return semantic.semantic_search(*read_chunks_and_requests(spark, data_dir))


def fulltext_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top German full-text matches for each saved search."""
    return fulltext.fulltext_search(*read_chunks_and_requests(spark, data_dir))


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse vector and text matches by rank for each saved search (the recommended mode)."""
    return hybrid.hybrid_search(*read_chunks_and_requests(spark, data_dir))


def hybrid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid search's scored vector and text candidates before the result limit."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    return hybrid.fuse(
        hybrid.hybrid_candidates(chunks, prepare_requests(requests))
    ).select(
        "request_id", "id", "vector_place", "text_place", *SCORE_COLUMNS, "is_returned"
    )


def rejected_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid semantic and hybrid calls in the search log, with the rejection reason."""
    calls = search_calls(spark, data_dir, "semantic", "hybrid")
    rejected = rejected_requests(calls.withColumnRenamed("search_id", "request_id"))
    return rejected.withColumnRenamed("request_id", "search_id").distinct()


def plain_text_search(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Run hybrid search from query text, embedding chunks and queries with the same model."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    hits = hybrid.plain_text_search(
        embedder.embed_chunks(spread(chunks)), requests, embedder
    )
    return hits.select("request_id", "hit_rank", "id", "source_file", *SCORE_COLUMNS)


def sql_search_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL table functions and use them to run each saved search in all three modes."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    use_calls(requests)
    register_functions(chunks)
    return spark.sql(_ALL_SAVED_SEARCHES)


def sql_indexed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged search in its requested mode, using SQL against the store's indexes."""
    register_store(clone_indexed_store(spark, data_dir))
    results = []
    for kind in ("semantic", "fulltext", "hybrid"):
        calls = search_calls(spark, data_dir, kind).dropDuplicates(["search_id"])
        use_calls(materialize(calls).withColumnRenamed("search_id", "request_id"))
        results.append(
            spark.sql(f"SELECT '{kind}' AS search_kind, * FROM {kind}_search_calls()")
        )
    hits = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    hit_columns = ("id", "search_kind", "hit_rank", "content", "source_file")
    all_score_columns = ("similarity", "rank", *SCORE_COLUMNS)
    return hits.selectExpr("request_id AS search_id", *hit_columns, *all_score_columns)


def search_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the webhook payloads, then run full-text search, breaking ties by content hash."""
    store = clone_store(spark, data_dir)
    first_new_id = store.next_id()
    ingest_payloads(store, read_table(spark, data_dir, "webhook_payloads"))
    requests = prepare_requests(
        read_table(spark, data_dir, "search_requests"), needs_vector=False
    )
    hits = fulltext.fulltext_hits(store.chunks(), requests, tie_break="content_hash")
    return with_chunk_columns(
        hits, store.chunks(), "source_file", "category"
    ).selectExpr(
        "request_id",
        "hit_rank",
        "content_hash",
        "source_file",
        "category",
        "text_rank",
        f"id >= {first_new_id} AS is_new",
    )


def search_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete calls and run hybrid search over the remaining chunks."""
    store = clone_store(spark, data_dir)
    delete_files(store, file_calls(spark, data_dir, "delete"))
    requests = prepare_requests(read_table(spark, data_dir, "search_requests"))
    hits = hybrid.hybrid_hits(store.chunks(), requests)
    return with_chunk_columns(hits, store.chunks(), "file_hash").select(
        "request_id", "hit_rank", "id", "file_hash", *SCORE_COLUMNS
    )


def search_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each semantic hit with its adjacent chunks into one passage."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    hits = semantic.semantic_hits(chunks, prepare_requests(requests))
    return semantic.with_context(
        hits.select("request_id", "hit_rank", "id", "similarity"), chunks
    )


def file_level_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top files for each saved search, ranked by their most similar chunk."""
    return semantic.file_level_search(*read_chunks_and_requests(spark, data_dir))


def tagged_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each tag filter's saved search over the chunks that match the filter."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    tag_requests = read_table(spark, data_dir, "tag_requests")
    requests_with_tags = tag_requests.join(requests, "request_id").selectExpr(
        "tag_request_id AS request_id",
        "coalesce(tags, array()) AS filter_tags",
        "* EXCEPT (request_id)",
    )
    return (
        semantic.semantic_search(chunks, requests_with_tags)
        .withColumnRenamed("request_id", "tag_request_id")
        .join(tag_requests.select("tag_request_id", "request_id"), "tag_request_id")
        .select("tag_request_id", "hit_rank", "request_id", "id", "tags", "similarity")
    )


def tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks that match each saved tag filter."""
    chunks = read_table(spark, data_dir, "document_chunks").select(
        "id", "source_file", "tags"
    )
    return filters.filter_by_tags(chunks, read_table(spark, data_dir, "tag_requests"))


def file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks that match the lookup calls by file name, file hash or both."""
    chunks = read_table(spark, data_dir, "document_chunks")
    return filters.lookup_file_chunks(
        chunks, file_calls(spark, data_dir, "lookup")
    ).select("call_id", "id", "file_hash", "source_file", "chunk_index", "content")


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks that match each saved LIKE pattern."""
    chunks = read_table(spark, data_dir, "document_chunks")
    requests = read_table(spark, data_dir, "pattern_requests")
    return patterns.pattern_search(chunks, requests, "source_file", "chunk_index")


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's text matches by category, file type and tag."""
    return assistance.search_facets(*read_chunks_and_requests(spark, data_dir))


def fuzzy_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest similar stored words for out-of-vocabulary words in saved searches."""
    return assistance.word_suggestions(*read_chunks_and_requests(spark, data_dir))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged searches with no full-text matches, to reveal gaps in the knowledge base."""
    chunks = read_table(spark, data_dir, "document_chunks")
    calls = search_calls(spark, data_dir, "fulltext", "hybrid")
    return assistance.find_unanswered_searches(chunks, calls)
