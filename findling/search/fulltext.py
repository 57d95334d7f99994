"""German full-text search. A chunk matches if it contains every lexeme of the search text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.functions.analysis import extract_query_terms
from findling.functions.ranking import contains_all_terms_sql, text_rank_sql
from findling.operators.analysis import with_analysed_text
from findling.operators.joins import lookup_join
from findling.operators.shaping import optimization_barrier, first_per_group
from findling.operators.sizing import SizedFrame, materialize, spread
from findling.search.requests import (
    HIT_COLUMNS,
    SearchBatch,
    prepare_requests,
    with_chunk_columns,
)

# Up to this many searches, an extra pass to count lexemes costs more than the checks it saves.
_SMALL_SEARCH_BATCH_SIZE = 1000


def fulltext_search(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top matches for each ``search_text``, ranked by ``text_rank`` and then ``id``.

    A request may set ``result_limit`` (default 5) and ``filter_category``. Use
    ``create_single_request`` to build the requests DataFrame for a single search.
    """
    hits = fulltext_hits(chunks, prepare_requests(requests, needs_vector=False))
    return with_chunk_columns(hits, chunks, *HIT_COLUMNS).select(
        "request_id", "hit_rank", "id", *HIT_COLUMNS, "text_rank"
    )


def fulltext_hits(
    chunks: DataFrame, batch: SearchBatch, tie_break: str = "id"
) -> DataFrame:
    """Return ``request_id``, ``id``, ``text_rank`` and ``hit_rank`` for each hit."""
    extra_columns = [] if tie_break == "id" else [tie_break]
    searches = with_terms(batch, "result_limit", "filter_category")
    ranked = with_text_rank(
        find_text_matches(batch.within_reach(chunks), searches, *extra_columns)
    )
    scored = ranked.select(
        "request_id", "result_limit", "id", *extra_columns, "text_rank"
    )
    return batch.best(scored, "text_rank", tie_break)


def with_terms(requests: SizedFrame, *columns: str) -> SizedFrame:
    """Return ``request_id``, ``columns`` and the ``terms`` extracted from ``search_text``."""
    selected = requests.select("request_id", "search_text", *columns)
    analysed = selected.frame.withColumn(
        "terms", extract_query_terms("search_text")
    ).drop("search_text")
    # Worst case: every second byte starts a term, and each array element adds 16 bytes of overhead.
    return selected.derive(analysed, terms=10 * selected.column_bytes["search_text"])


def find_text_matches(
    chunks: DataFrame, searches: SizedFrame, *columns: str
) -> DataFrame:
    """Join each search to the chunks containing all its ``terms``, within any ``filter_category``.

    A single term is used as the join key, and the rest are checked against the chunk's analysed
    text. The key is the search's ``anchor`` if provided, otherwise its longest term for small
    batches or its rarest term for large ones. Chunks are not shuffled if the searches can be
    broadcast. The output has the search columns plus the chunk's ``id``, ``content_tsv`` and
    ``columns``.
    """
    has_filter = "filter_category" in searches.frame.columns
    projection = dict.fromkeys(
        ["id", "content_tsv", *columns, *(["category"] if has_filter else [])]
    )
    texts = select_analysed_chunks(
        chunks, *projection, reused=needs_term_counts(searches)
    )
    if "anchor" in searches.frame.columns:
        anchored = searches.frame
    elif needs_term_counts(searches):
        anchored = _with_rarest_anchor(searches, texts)
    else:
        longest_sql = "array_max(transform(terms, term -> struct(length(term), term AS term))).term"
        anchored = searches.frame.withColumn(
            "anchor", optimization_barrier(F.expr(longest_sql))
        )

    exploded_lexemes = F.explode(F.map_keys("content_tsv")).alias("anchor")
    if searches.fits_broadcast:
        broadcast_searches = searches.derive(anchored).for_join()
        candidates = texts.select("*", exploded_lexemes).join(
            broadcast_searches, "anchor"
        )
    else:
        pairs = lookup_join(
            texts.select("id", exploded_lexemes), anchored, "anchor", salt_by="id"
        )
        candidates = pairs.join(texts, "id")
    if has_filter:
        candidates = candidates.filter(
            "filter_category IS NULL OR filter_category = category"
        )
    return candidates.filter(contains_all_terms_sql("content_tsv", "terms")).drop(
        "anchor"
    )


def needs_term_counts(searches: SizedFrame) -> bool:
    """Return whether ``find_text_matches`` needs a second chunk scan to find the rarest terms."""
    return searches.rows > _SMALL_SEARCH_BATCH_SIZE or not searches.fits_broadcast


def select_analysed_chunks(chunks: DataFrame, *columns: str, reused: bool) -> DataFrame:
    """Select ``columns``, computing ``content_tsv`` if missing (only once, even if ``reused``)."""
    if "content_tsv" in chunks.columns:
        return chunks.select(*columns)
    texts = with_analysed_text(spread(chunks)).select(*columns)
    return materialize(texts) if reused else texts


def with_text_rank(matches: DataFrame) -> DataFrame:
    """Add ``text_rank`` to the output of ``find_text_matches``."""
    return matches.withColumn(
        "text_rank", F.expr(text_rank_sql("content_tsv", "terms"))
    )


def with_term_counts(searches: SizedFrame, texts: DataFrame) -> DataFrame:
    """Explode each search into one row per ``lexeme`` and add that lexeme's ``chunk_count``."""
    terms = searches.frame.withColumn("lexeme", F.explode_outer("terms")).dropna(
        subset="lexeme"
    )
    chunk_lexemes = texts.selectExpr("id", "explode(map_keys(content_tsv)) AS lexeme")
    query_lexemes = terms.select("lexeme").distinct()
    counts = (
        lookup_join(chunk_lexemes, query_lexemes, "lexeme", "semi", salt_by="id")
        .groupBy("lexeme")
        .agg(F.count("*").alias("chunk_count"))
    )
    terms_with_counts = lookup_join(
        terms, counts, "lexeme", "left", salt_by="request_id"
    )
    return terms_with_counts.fillna(0, "chunk_count")


def _with_rarest_anchor(searches: SizedFrame, texts: DataFrame) -> DataFrame:
    rarest = first_per_group(
        with_term_counts(searches, texts), ["request_id"], ["chunk_count", "lexeme"]
    )
    return (
        rarest.filter("chunk_count > 0")
        .drop("chunk_count")
        .withColumnRenamed("lexeme", "anchor")
    )
