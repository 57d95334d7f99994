"""DuckDB SQL equivalents of ``search``. They compare all pairs, so use them on small data only."""

from findling.queries.preparation_sql import (
    CHUNK_TEXTS,
    EMBED_CHUNKS,
    QUERY_TERMS,
    hashed_vectors_sql,
    lexemes,
    tokens,
    is_usable_vector_sql,
)
from findling.queries.upkeep_sql import after_deletes_sql

_HIT_COLUMNS = (
    "request_id, hit_rank, id, content, source_file, source_type, category, tags"
)
_SCORE_COLUMNS = "vector_similarity, text_rank, combined_score"
_CATEGORY_FILTER = "(filter_category IS NULL OR filter_category = category)"


def best(
    table: str, score_column: str, limit: str = "k", per: str = "request_id"
) -> str:
    return f"""(
        SELECT *,
               (row_number() OVER (PARTITION BY {per} ORDER BY {score_column} DESC, id))::INT AS hit_rank
        FROM {table} QUALIFY hit_rank <= {limit})"""


def _similarities_sql(
    requests: str = "search_requests", chunks: str = "document_chunks"
) -> str:
    def vectors_sql(table: str, column: str) -> str:
        return f"(SELECT *, if({is_usable_vector_sql(column)}, {column}::DOUBLE[], NULL) AS vector FROM {table})"

    return f"""(
        SELECT request_id, id, coalesce(result_limit, 5)::BIGINT AS k,
               round(list_cosine_similarity(r.vector, c.vector), 9) AS similarity,
               similarity >= coalesce(min_similarity, 0.3)
                   AND (filter_source_type IS NULL OR filter_source_type = source_type) AS qualifies
        FROM {vectors_sql(requests, "query_embedding")} r
        JOIN {vectors_sql(chunks, "embedding")} c ON {_CATEGORY_FILTER}
        WHERE r.vector IS NOT NULL AND c.vector IS NOT NULL)"""


def text_matches_sql(
    requests: str = "search_requests", chunks: str = "document_chunks"
) -> str:
    """Build SQL for each request's category-filtered matches, with occurrences and text rank."""
    return f"""(
        WITH terms AS MATERIALIZED (
            SELECT key AS request_id, lexeme, count(*) OVER (PARTITION BY key) AS term_count
            FROM {lexemes(f"SELECT request_id, search_text FROM {requests}")} GROUP BY key, lexeme),
        spots AS MATERIALIZED (
            SELECT request_id, key AS id, lexeme, spot, term_count,
                   row_number() OVER (PARTITION BY request_id, key) AS j
            FROM {lexemes(f"SELECT id, content FROM {chunks}")} JOIN terms USING (lexeme)),
        matched AS (
            SELECT request_id, id, term_count, count(*)::INT AS occurrences,
                   sum(0.1::DOUBLE / j / j) / 1.64493406685 AS repetition
            FROM spots GROUP BY request_id, id, term_count
            HAVING count(DISTINCT lexeme) = term_count),
        pairs AS (
            SELECT request_id, id, 1 - product(
                       1 - 0.1 * sqrt(1 / (1.005 + 0.05 * exp((b.spot - a.spot) / 1.5 - 2)))
                   ) AS nearness
            FROM spots a JOIN spots b USING (request_id, id)
            WHERE a.lexeme != b.lexeme AND b.spot - a.spot BETWEEN 1 AND 100
            GROUP BY request_id, id)
        SELECT request_id, id, occurrences, coalesce(result_limit, 5)::BIGINT AS k,
               round(if(term_count = 1, repetition, coalesce(nearness, 0)), 9) AS text_rank
        FROM matched LEFT JOIN pairs USING (request_id, id)
        JOIN {requests} USING (request_id) JOIN {chunks} USING (id)
        WHERE {_CATEGORY_FILTER})"""


def _hybrid_ranking_sql(
    requests: str = "search_requests", chunks: str = "document_chunks"
) -> str:
    candidates_sql = f"""(
        WITH v AS {best(_similarities_sql(requests, chunks), "similarity", "3 * k")},
        t AS {best(text_matches_sql(requests, chunks), "text_rank", "3 * k")}
        SELECT request_id, id, coalesce(v.k, t.k) AS k, coalesce(vector_weight, 0.7) AS w,
               v.hit_rank AS vector_place, t.hit_rank AS text_place,
               coalesce(similarity, 0) AS vector_similarity, coalesce(t.text_rank, 0) AS text_rank,
               round(w / (60 + coalesce(vector_place, 1000))
                     + (1 - w) / (60 + coalesce(text_place, 1000)), 9) AS combined_score
        FROM v FULL JOIN t USING (request_id, id) JOIN {requests} USING (request_id)
        WHERE {is_usable_vector_sql("query_embedding")})"""
    return best(candidates_sql, "combined_score", "6 * k")


UNFILTERED_REQUESTS = (
    "(SELECT * REPLACE (NULL::VARCHAR AS filter_category) FROM search_requests)"
)
_QUALIFYING_MATCHES = f"(FROM {_similarities_sql()} WHERE qualifies)"

SEMANTIC_SEARCH = f"""
    SELECT {_HIT_COLUMNS}, chunk_index, similarity
    FROM {best(_QUALIFYING_MATCHES, "similarity")} JOIN document_chunks USING (id)"""

FULLTEXT_SEARCH = f"""
    SELECT {_HIT_COLUMNS}, text_rank
    FROM {best(text_matches_sql(), "text_rank")} JOIN document_chunks USING (id)"""

HYBRID_SEARCH = f"""
    SELECT {_HIT_COLUMNS}, {_SCORE_COLUMNS} FROM {_hybrid_ranking_sql()} JOIN document_chunks USING (id) WHERE hit_rank <= k"""

HYBRID_CANDIDATES = f"""
    SELECT request_id, id, vector_place, text_place, {_SCORE_COLUMNS}, hit_rank <= k AS is_returned
    FROM {_hybrid_ranking_sql()}"""

REJECTED_SEARCH_REQUESTS = f"""
    SELECT DISTINCT search_id, if(result_limit < 0, 'negative limit', 'unusable vector') AS problem
    FROM search_log
    WHERE search_kind IN ('semantic', 'hybrid')
      AND (result_limit < 0 OR NOT {is_usable_vector_sql("query_embedding")})"""

_QUERY_TEXTS = "SELECT request_id, 'search_query: ' || search_text FROM search_requests"

PLAIN_TEXT_SEARCH = f"""
    WITH embedded AS MATERIALIZED (
        SELECT id, content, source_file, source_type, category, fresh.embedding
        FROM document_chunks JOIN ({EMBED_CHUNKS}) fresh USING (id)),
    questions AS MATERIALIZED (
        SELECT r.* REPLACE (vector AS query_embedding)
        FROM search_requests r JOIN {hashed_vectors_sql(_QUERY_TEXTS)} ON key = request_id)
    SELECT request_id, hit_rank, id, source_file, {_SCORE_COLUMNS}
    FROM {_hybrid_ranking_sql("questions", "embedded")} JOIN embedded USING (id) WHERE hit_rank <= k"""

SQL_SEARCH_FUNCTIONS = f"""
    SELECT request_id, 'semantic' AS search_kind, hit_rank, id, similarity AS score
    FROM ({SEMANTIC_SEARCH})
    UNION ALL SELECT request_id, 'fulltext', hit_rank, id, text_rank FROM ({FULLTEXT_SEARCH})
    UNION ALL SELECT request_id, 'hybrid', hit_rank, id, combined_score FROM ({HYBRID_SEARCH})"""

SEARCH_AFTER_DELETE = f"""
    WITH remaining AS MATERIALIZED {after_deletes_sql("document_chunks")}
    SELECT request_id, hit_rank, id, file_hash, {_SCORE_COLUMNS}
    FROM {_hybrid_ranking_sql(chunks="remaining")} JOIN remaining USING (id) WHERE hit_rank <= k"""

SEARCH_WITH_CONTEXT = f"""
    WITH places AS (SELECT DISTINCT ON (file_hash, chunk_index) id, file_hash, chunk_index, content
                    FROM document_chunks ORDER BY id)
    SELECT request_id, hit_rank, hit.id, similarity, before.id AS previous_id, after.id AS next_id,
           concat(before.content, if(before.id IS NULL, hit.content, substring(hit.content, 321)),
                  substring(after.content, 321)) AS passage
    FROM {best(_QUALIFYING_MATCHES, "similarity")} JOIN document_chunks hit USING (id)
    LEFT JOIN places before ON before.file_hash = hit.file_hash
                           AND before.chunk_index = hit.chunk_index - 1
    LEFT JOIN places after ON after.file_hash = hit.file_hash
                          AND after.chunk_index = hit.chunk_index + 1"""

_TOP_HIT_PER_FILE = f"""(
    SELECT DISTINCT ON (request_id, file_hash)
           request_id, k, file_hash, source_file, id, similarity,
           count(*) OVER (PARTITION BY request_id, file_hash) AS matching_chunks
    FROM {_QUALIFYING_MATCHES} JOIN document_chunks USING (id)
    WHERE file_hash IS NOT NULL ORDER BY similarity DESC, id)"""

FILE_LEVEL_SEARCH = f"""
    SELECT request_id, hit_rank, file_hash, source_file, id AS best_id, similarity, matching_chunks
    FROM {best(_TOP_HIT_PER_FILE, "similarity")}"""

TAG_FILTER = """
    SELECT tag_request_id, id, source_file, c.tags
    FROM tag_requests r JOIN document_chunks c
      ON list_has_any(c.tags, r.tags) AND (match_all IS NOT TRUE OR list_has_all(c.tags, r.tags))"""

_TAG_FILTERED_MATCHES = f"""(
    FROM ({TAG_FILTER})
    JOIN (SELECT tag_request_id, request_id FROM tag_requests) USING (tag_request_id)
    JOIN {_QUALIFYING_MATCHES} USING (request_id, id))"""

TAGGED_SEMANTIC_SEARCH = f"""
    SELECT tag_request_id, hit_rank, request_id, id, tags, similarity
    FROM {best(_TAG_FILTERED_MATCHES, "similarity", per="tag_request_id")}"""

FILE_LOOKUP = """
    SELECT call_id, id, c.file_hash, c.source_file, chunk_index, content
    FROM (SELECT min(call_id) AS call_id, file_hash, source_file FROM file_calls
          WHERE call_kind = 'lookup' AND coalesce(file_hash, source_file) IS NOT NULL
          GROUP BY file_hash, source_file) asked
    JOIN document_chunks c ON (asked.file_hash IS NULL OR asked.file_hash = c.file_hash)
                          AND (asked.source_file IS NULL OR asked.source_file = c.source_file)"""

PATTERN_SEARCH = r"""
    SELECT pattern_id, id, source_file, chunk_index
    FROM pattern_requests JOIN document_chunks ON CASE
        WHEN NOT regexp_full_match(like_pattern, '(?s)([^\\]|\\.)*') THEN false
        WHEN ignore_case THEN lower(content) LIKE lower(like_pattern) ESCAPE '\'
        ELSE content LIKE like_pattern ESCAPE '\' END"""

SEARCH_FACETS = f"""
    SELECT request_id, facet, facet_value, count(*) AS chunk_count,
           count(DISTINCT file_hash) AS file_count
    FROM {text_matches_sql(UNFILTERED_REQUESTS)}
    JOIN (SELECT id, file_hash, 'category' AS facet, category AS facet_value FROM document_chunks
          UNION SELECT id, file_hash, 'source_type', source_type FROM document_chunks
          UNION SELECT id, file_hash, 'tag', unnest(tags) FROM document_chunks) USING (id)
    WHERE facet_value IS NOT NULL GROUP BY ALL"""

FUZZY_WORD_SUGGESTIONS = f"""
    WITH stored AS (
        SELECT word, count(DISTINCT key) AS chunk_count FROM {tokens(CHUNK_TEXTS)} GROUP BY word),
    unknown AS (SELECT word FROM {tokens("SELECT request_id, search_text FROM search_requests")}
                EXCEPT SELECT word FROM stored),
    grams AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS size
        FROM (SELECT DISTINCT word,
                     substring('  ' || word || ' ', unnest(range(1, length(word) + 2)), 3) AS gram
              FROM (SELECT word FROM stored UNION ALL FROM unknown))),
    alike AS (
        SELECT q.word AS query_word, s.word AS suggestion, chunk_count,
               count(*) / (q.size + s.size - count(*)) AS similarity
        FROM (FROM grams JOIN unknown USING (word)) q
        JOIN (FROM grams JOIN stored USING (word)) s USING (gram)
        GROUP BY q.word, s.word, chunk_count, q.size, s.size)
    SELECT query_word,
           (row_number() OVER (PARTITION BY query_word
                               ORDER BY similarity DESC, chunk_count DESC, suggestion)
           )::INT AS suggestion_rank,
           suggestion, similarity, chunk_count
    FROM alike WHERE similarity >= 0.3 QUALIFY suggestion_rank <= 3"""

UNANSWERED_SEARCHES = f"""
    WITH held AS MATERIALIZED (SELECT DISTINCT key, lexeme FROM {lexemes(CHUNK_TEXTS)}),
    searches AS (
        SELECT terms AS wanted, count(DISTINCT search_id) AS call_count,
               min(called_at) AS first_called_at, max(called_at) AS last_called_at
        FROM ({QUERY_TERMS}) JOIN search_log USING (search_id) GROUP BY terms),
    coverage AS (
        SELECT wanted, key, count(*) AS found
        FROM (SELECT wanted, unnest(wanted) AS lexeme FROM searches) LEFT JOIN held USING (lexeme)
        GROUP BY wanted, key)
    SELECT array_to_string(wanted, ' ') AS terms, call_count,
           coalesce(max(found) FILTER (key IS NULL), 0)::INT AS unknown_terms,
           first_called_at, last_called_at
    FROM searches JOIN coverage USING (wanted)
    GROUP BY wanted, call_count, first_called_at, last_called_at
    HAVING NOT bool_or(key IS NOT NULL AND found = len(wanted))"""
