"""DuckDB reference SQL for the ``preparation`` queries, plus SQL builders used by other modules."""

from pathlib import Path
from zipfile import ZipFile

from pyspark.find_spark_home import _find_spark_home


def _load_stop_words() -> list[str]:
    """Load Spark's German stop words from the MLlib jar, so no SparkSession is needed."""
    [jar] = Path(_find_spark_home(), "jars").glob("spark-mllib_*.jar")
    with ZipFile(jar) as archive:
        return (
            archive.read("org/apache/spark/ml/feature/stopwords/german.txt")
            .decode()
            .split()
        )


_STOP_WORDS = ", ".join(f"'{word}'" for word in _load_stop_words())
_SYLLABLE_PATTERN = "[^aeiouyäöü]*[aeiouyäöü]*.?"


def tokens(texts_sql: str) -> str:
    """Build SQL that tokenises a (key, text) query into ``key``, ``word``, ``spot`` (position)."""
    return rf"""(
        SELECT key, lower(unnest(found)) AS word, generate_subscripts(found, 1)::INT AS spot
        FROM (SELECT key, regexp_extract_all(body, '[\pL\pN]+') AS found
              FROM ({texts_sql}) AS texts(key, body)))"""


def _match_suffix_sql(pattern: str, region: str) -> str:
    """Build SQL for the suffix of ``w`` captured by group 1, or '' if it is outside ``region``."""
    suffix = f"regexp_extract(w, '{pattern}$', 1)"
    return f"if(length(w) - length({suffix}) >= {region}, {suffix}, '')"


def _strip_suffix_sql(words_sql: str, suffix: str) -> str:
    return f"""(
        SELECT word, r1, r2, left(w, length(w) - length(found)) AS w, found AS dropped
        FROM (SELECT word, r1, r2, w, {suffix} AS found FROM {words_sql}))"""


def stem_tokens_sql(tokens_sql: str) -> str:
    """Build SQL that stems each distinct ``word`` to its ``lexeme``, excluding stop words."""
    words_sql = rf"""(
        SELECT word, w, greatest(length(regexp_extract(w, '^{_SYLLABLE_PATTERN}')), 3) AS r1,
               length(regexp_extract(w, '^{_SYLLABLE_PATTERN}{_SYLLABLE_PATTERN}')) AS r2
        FROM (SELECT word, list_reduce(string_split(replace(word, 'ß', 'ss'), ''), lambda done, c:
                  if(regexp_matches(done || c, '[aeiouyäöü][uy][aeiouyäöü]$'),
                     left(done, -1) || upper(right(done, 1)), done) || c) AS w
              FROM (SELECT DISTINCT word FROM {tokens_sql} WHERE word NOT IN ({_STOP_WORDS}))))"""
    suffix_rules = [
        f"{_match_suffix_sql('(em|ern|er|e|en|es)', 'r1')} || {_match_suffix_sql('[bdfghklmnrt](s)', 'r1')}",
        "if(dropped IN ('e', 'en', 'es') AND w LIKE '%niss', 's', '')",
        f"{_match_suffix_sql('(en|er|est)', 'r1')} || {_match_suffix_sql('...[bdfghklmnt](st)', 'r1')}",
        f"{_match_suffix_sql('(end|ung|lich|heit|keit)', 'r2')} || {_match_suffix_sql('[^e](ig|ik|isch)', 'r2')}",
        f"""CASE WHEN dropped IN ('end', 'ung') THEN {_match_suffix_sql("[^e](ig)", "r2")}
                 WHEN dropped IN ('lich', 'heit') THEN {_match_suffix_sql("(er|en)", "r1")}
                 WHEN dropped = 'keit' THEN {_match_suffix_sql("(lich|ig)", "r2")}
                 ELSE '' END""",
    ]
    for suffix in suffix_rules:
        words_sql = _strip_suffix_sql(words_sql, suffix)
    return f"(SELECT word, translate(w, 'UYäöü', 'uyaou') AS lexeme FROM {words_sql})"


def lexemes(texts_sql: str) -> str:
    """Build SQL that returns ``key``, ``lexeme`` and ``spot`` per token, excluding stop words."""
    return f"""(
        WITH split AS MATERIALIZED {tokens(texts_sql)}
        SELECT key, lexeme, spot FROM split JOIN {stem_tokens_sql("split")} USING (word))"""


def hashed_vectors_sql(texts_sql: str) -> str:
    """Build SQL that returns ``key`` and the hashing model's ``vector`` for a (key, text) query."""
    return f"""(
        SELECT key,
               list_transform(range(1024), lambda slot: coalesce(counts[slot], 0)::FLOAT) AS vector
        FROM (SELECT key, histogram(('0x' || left(sha256(word), 8))::BIGINT % 1024) AS counts
              FROM {tokens(texts_sql)} GROUP BY key))"""


def cut(texts_sql: str, size: int = 800, overlap: int = 320) -> str:
    """Build SQL that splits each text of a (key, text) query into overlapping chunks."""
    min_length = (size + overlap + 1) // 2

    def build_chunk_sql(start: str) -> str:
        window = f"substring(body, {start} + 1, {size})"
        sentences = rf"regexp_extract({window}, '(?s)^(.*[.!?])[ \t\r\n]', 1)"
        should_trim = (
            f"length(body) - ({start}) > {size} AND length({sentences}) >= {min_length}"
        )
        return f"if({should_trim}, {sentences}, {window})"

    next_offset = f"start_offset + length(content) - {overlap}"
    return rf"""(
        WITH RECURSIVE pieces AS (
            SELECT key, body, 0::BIGINT AS start_offset, {build_chunk_sql("0")} AS content
            FROM ({texts_sql}) AS texts(key, body) WHERE regexp_matches(body, '[^ \t\r\n]')
            UNION ALL
            SELECT key, body, {next_offset}, {build_chunk_sql(next_offset)}
            FROM pieces WHERE length(body) - start_offset > {size})
        SELECT key,
               (row_number() OVER (PARTITION BY key ORDER BY start_offset) - 1)::INT AS chunk_index,
               (count(*) OVER (PARTITION BY key))::INT AS total_chunks,
               start_offset::INT AS start_offset, content, sha256(content) AS content_hash
        FROM pieces)"""


def well_formed(vector: str) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = 1024 AND {finite_count} = 1024, false)"


def is_usable_vector_sql(vector: str) -> str:
    return (
        f"({well_formed(vector)} AND len(list_filter({vector}, lambda x: x != 0)) > 0)"
    )


CHUNK_TEXTS = "SELECT id, content FROM document_chunks"

INBOX_SCAN = r"""
    SELECT *,
           EXISTS (FROM document_chunks c WHERE c.file_hash = files.file_hash) AS is_ingested,
           count(*) OVER (PARTITION BY file_hash) AS copies
    FROM (SELECT file_path, regexp_extract(file_path, '[^/]*$') AS source_file,
                 lower(regexp_extract(file_path, '\.([^./]*)$', 1)) AS source_type,
                 sha256(content) AS file_hash, octet_length(content) AS size_bytes
          FROM inbox_files WHERE starts_with(file_path, 'pending/')) AS files
    WHERE source_type IN ('pdf', 'txt', 'docx', 'md')"""

CHUNK_DOCUMENTS = f"""
    SELECT * RENAME (key AS doc_id) FROM {cut("SELECT doc_id, text FROM documents")}"""

VALIDATED_INSERTS = f"""(
    SELECT * REPLACE (coalesce(source_type, 'unknown') AS source_type,
                      coalesce(chunk_index, 0) AS chunk_index),
           len(faults) = 0 AS is_valid, sent_at AS ingested_at, sha256(content) AS content_hash
    FROM (SELECT DISTINCT ON (insert_id) *, list_filter([
              if(content IS NULL, 'content', NULL),
              if(embedding IS NOT NULL AND NOT {well_formed("embedding")}, 'embedding', NULL),
              if(source_file IS NULL OR length(source_file) > 500, 'source_file', NULL),
              if(length(source_path) > 1000, 'source_path', NULL),
              if(length(source_type) > 20, 'source_type', NULL),
              if(length(file_hash) > 64, 'file_hash', NULL),
              if(length(category) > 100, 'category', NULL)
          ], lambda name: name IS NOT NULL) AS faults
          FROM chunk_inserts))"""

NEW_INSERTS = f"""(
    SELECT DISTINCT ON (content_hash) * FROM {VALIDATED_INSERTS}
    WHERE is_valid AND content_hash NOT IN (SELECT content_hash FROM document_chunks)
    ORDER BY sent_at, insert_id)"""

CHUNK_VALIDATE = f"""
    SELECT insert_id, is_valid, faults, source_type, chunk_index, ingested_at, content_hash
    FROM {VALIDATED_INSERTS}"""

EMBED_CHUNKS = f"""
    SELECT key AS id, vector AS embedding
    FROM {hashed_vectors_sql("SELECT id, 'search_document: ' || content FROM document_chunks")}"""

_QUERY_TEXTS = (
    "SELECT DISTINCT search_id, 'search_query: ' || search_text FROM search_log"
)

EMBED_QUERIES = f"""
    SELECT key AS search_id, vector AS query_embedding FROM {hashed_vectors_sql(_QUERY_TEXTS)}"""

TEXT_ANALYZE = f"""
    SELECT key AS id, lexeme, list(spot ORDER BY spot) AS positions
    FROM {lexemes(CHUNK_TEXTS)} GROUP BY ALL"""

STEM_DICTIONARY = f"""
    WITH split AS MATERIALIZED {tokens(CHUNK_TEXTS)}
    SELECT word, lexeme, count(*) AS occurrences
    FROM split JOIN {stem_tokens_sql("split")} USING (word) GROUP BY ALL"""

QUERY_TERMS = f"""
    WITH calls AS (SELECT DISTINCT search_id, search_text FROM search_log
                   WHERE search_kind IN ('fulltext', 'hybrid'))
    SELECT search_id, list_sort(list_distinct(list(lexeme))) AS terms,
           count(lexeme) > 0 AS is_searchable
    FROM calls LEFT JOIN {lexemes("FROM calls")} ON key = search_id GROUP BY search_id"""
