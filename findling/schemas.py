"""Explicit schemas for everything the library reads, to avoid schema inference."""

_CHUNK_METADATA = (
    "source_file string, source_path string, source_type string, file_hash string, "
    "chunk_index int, total_chunks int, category string, tags array<string>"
)

DOCUMENT_CHUNKS = (
    f"id bigint, content string, content_hash string, embedding array<float>, {_CHUNK_METADATA}, "
    "ingested_at timestamp_ntz, source_modified_at timestamp_ntz"
)

# Maps each lexeme to its token positions, in ascending order.
ANALYSED_TEXT = "map<string, array<int>>"

# The store generates content_tsv and has_embedding. For chunks sent by another writer, insert_id
# identifies the originating insert.
STORED_CHUNKS = f"{DOCUMENT_CHUNKS}, content_tsv {ANALYSED_TEXT}, has_embedding boolean, insert_id bigint"

# A chunk's validity interval, from insertion to deletion. Null means that end is unbounded.
VALIDITY_COLUMNS = "stored_at timestamp_ntz, gone_at timestamp_ntz"

CHUNK_INSERTS = (
    "insert_id bigint, sent_at timestamp_ntz, content string, embedding array<float>, "
    f"{_CHUNK_METADATA}, source_modified_at timestamp_ntz"
)

INBOX_FILES = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, content binary"
)

WEBHOOK_PAYLOADS = "payload_id bigint, received_at timestamp_ntz, body string"

PAYLOAD_BODY = (
    "content string, metadata struct<"
    "source_file: string, source_type: string, category: string, tags: array<string>>"
)

DOCUMENTS = "doc_id bigint, text string"

FILE_CALLS = (
    "call_id bigint, called_at timestamp_ntz, call_kind string, "
    "file_hash string, source_file string"
)

SEARCH_REQUESTS = (
    "request_id bigint, search_text string, query_embedding array<float>, result_limit int, "
    "min_similarity double, vector_weight double, filter_category string, filter_source_type string"
)

SEARCH_LOG = (
    "search_id bigint, called_at timestamp_ntz, search_kind string, search_text string, "
    "query_embedding array<float>, result_limit int, filter_category string"
)

PATTERN_REQUESTS = "pattern_id bigint, like_pattern string, ignore_case boolean"

TAG_REQUESTS = (
    "tag_request_id bigint, tags array<string>, match_all boolean, request_id bigint"
)

RELEVANCE_LABELS = "label_id bigint, request_id bigint, chunk_id bigint, grade int, judged_at timestamp_ntz"
