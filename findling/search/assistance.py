"""Facets, spelling suggestions and zero-result query analysis for full-text search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.functions.analysis import extract_query_terms
from findling.operators.analysis import partial_word_counts
from findling.operators.joins import lookup_join, filter_new_rows
from findling.operators.shaping import optimization_barrier, top_n_per_group
from findling.operators.sizing import (
    SizedFrame,
    materialize,
    materialize_as_table,
    measure,
)
from findling.search.fulltext import (
    select_analysed_chunks,
    find_text_matches,
    with_term_counts,
    with_terms,
)

# Searches are first checked for a match against a sample of about this many chunks. Each later
# round multiplies the total coverage by the growth factor.
_INITIAL_SAMPLE_CHUNKS = 1024
_SAMPLE_GROWTH_FACTOR = 64


def search_facets(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each request's matching chunks and files by category, file type and tag."""
    searches = with_terms(measure(requests.select("request_id", "search_text")))
    facets_sql = """inline(concat(
        array(named_struct('facet', 'category', 'facet_value', category),
              named_struct('facet', 'source_type', 'facet_value', source_type)),
        transform(coalesce(array_distinct(tags), array()),
                  tag -> named_struct('facet', 'tag', 'facet_value', tag))))"""
    return (
        find_text_matches(
            chunks, searches, "category", "source_type", "tags", "file_hash"
        )
        .selectExpr("request_id", "file_hash", facets_sql)
        .filter("facet_value IS NOT NULL")
        .groupBy("request_id", "facet", "facet_value")
        .agg(
            F.count("*").alias("chunk_count"),
            F.count_distinct("file_hash").alias("file_count"),
        )
    )


def word_suggestions(
    chunks: DataFrame, requests: DataFrame, min_similarity: float = 0.3, count: int = 3
) -> DataFrame:
    """Suggest the most similar stored words for each out-of-vocabulary query word.

    Similarity is the Jaccard index of the words' trigrams. A word that meets the threshold must
    share one of the query word's rarest trigrams (prefix filtering, Chaudhuri et al., 2006), so the
    most frequent trigrams can be excluded from the join without losing any suggestions.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    vocabulary = materialize(
        partial_word_counts(chunks)
        .groupBy("word")
        .agg(F.sum("chunk_count").alias("chunk_count"))
        .withColumn("trigrams", _padded_trigrams("word"))
    )
    vocab_trigrams = vocabulary.withColumn("trigram", F.explode("trigrams"))

    query_words = partial_word_counts(
        requests.selectExpr("search_text AS content")
    ).select("word")
    query_trigrams = filter_new_rows(query_words.distinct(), vocabulary, "word").select(
        F.col("word").alias("query_word"),
        F.explode(_padded_trigrams("word")).alias("trigram"),
    )
    frequencies = vocab_trigrams.groupBy("trigram").agg(F.count("*").alias("frequency"))
    suffix_len = f"ceil({min_similarity}BD * size(rarest_first)) - 1"
    prefix_trigrams = (
        lookup_join(
            query_trigrams, frequencies, "trigram", "left", salt_by="query_word"
        )
        .groupBy("query_word")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(frequency, trigram))).trigram AS rarest_first"
            )
        )
        .selectExpr(
            "*",
            f"explode(slice(rarest_first, 1, size(rarest_first) - int({suffix_len}))) AS trigram",
        )
    )
    candidates = (
        lookup_join(vocab_trigrams, prefix_trigrams, "trigram", salt_by="word")
        .withColumn(
            "shared",
            optimization_barrier(F.array_intersect("rarest_first", "trigrams")),
        )
        .filter("trigram = get(shared, 0)")
        .selectExpr(
            "query_word",
            "word AS suggestion",
            "size(shared) / (size(rarest_first) + size(trigrams) - size(shared)) AS similarity",
            "chunk_count",
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    order = [F.desc("similarity"), F.desc("chunk_count"), "suggestion"]
    return top_n_per_group(
        candidates, "query_word", order, count, rank="suggestion_rank"
    ).select("query_word", "suggestion_rank", "suggestion", "similarity", "chunk_count")


def find_unanswered_searches(chunks: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the distinct sets of query lexemes that match no chunk.

    ``unknown_terms`` distinguishes out-of-vocabulary terms from terms that never co-occur.
    """
    searches = measure(
        calls.select(
            "search_id", "called_at", extract_query_terms("search_text").alias("terms")
        )
        .groupBy("terms")
        .agg(
            F.min("search_id").alias("request_id"),
            F.count_distinct("search_id").alias("call_count"),
            F.min("called_at").alias("first_called_at"),
            F.max("called_at").alias("last_called_at"),
        )
    )
    texts = select_analysed_chunks(chunks, "id", "content_tsv", reused=True)
    term_stats = measure(
        with_term_counts(searches.select("request_id", "terms"), texts)
        .groupBy("request_id", "terms")
        .agg(
            F.expr("int(count_if(chunk_count = 0)) AS unknown_terms"),
            F.expr("min(struct(chunk_count, lexeme)).lexeme AS anchor"),
        )
    )
    # Term counts resolve all searches except multi-term ones with no unknown terms.
    unresolved = term_stats.derive(
        term_stats.frame.filter("unknown_terms = 0 AND size(terms) > 1")
    )
    return (
        term_stats.frame.filter("unknown_terms > 0")
        .unionByName(
            find_unmatched_searches(
                unresolved, texts, _INITIAL_SAMPLE_CHUNKS / (chunks.count() + 1)
            )
        )
        .join(searches.frame.drop("terms"), "request_id")
        .select(
            F.array_join("terms", " ").alias("terms"),
            "call_count",
            "unknown_terms",
            "first_called_at",
            "last_called_at",
        )
    )


def find_unmatched_searches(
    searches: SizedFrame, texts: DataFrame, initial_fraction: float
) -> DataFrame:
    """Return the searches for which no chunk contains all ``terms``.

    Chunks are scanned in disjoint random samples of increasing size, and a search is dropped as
    soon as a sample matches it. A search with a billion matches therefore costs about as much as
    one with a few dozen, and only searches that stay unmatched are checked against every chunk.
    """
    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**52)) / 2**52
    low, high = 0.0, initial_fraction
    while low < 1 and searches.rows:
        sample = texts.filter((sample_key >= low) & (sample_key < high))
        matched = find_text_matches(sample, searches).select("request_id").distinct()
        unmatched = searches.frame.join(matched, "request_id", "anti")
        searches = measure(unmatched, materialize_as_table)
        low, high = high, high * _SAMPLE_GROWTH_FACTOR
    return searches.frame


def _padded_trigrams(column: str) -> Column:
    padded = f"concat('  ', {column}, ' ')"
    return F.expr(f"array_distinct(regexp_extract_all({padded}, '(?=(...)).', 1))")
