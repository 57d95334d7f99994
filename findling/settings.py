"""Application constants and configuration options read from the Spark session."""

from pyspark.sql import SparkSession

# Chunk length and overlap, in code points.
CHUNK_SIZE = 800
CHUNK_OVERLAP = 320

# Prefixes that the embedding model expects on documents and queries.
DOCUMENT_PREFIX = "search_document: "
QUERY_PREFIX = "search_query: "

# Defaults for options omitted from a search request.
DEFAULT_RESULT_LIMIT = 5
DEFAULT_MIN_SIMILARITY = 0.3
DEFAULT_VECTOR_WEIGHT = 0.7

# Reciprocal rank fusion: candidates per requested hit from each retriever, the damping constant,
# and the rank assigned to a chunk that one retriever did not return.
CANDIDATES_PER_HIT = 3
RRF_RANK_CONSTANT = 60
MISSING_RANK = 1000

# Scores are rounded before comparison so that floating-point noise does not affect ranking.
SCORE_DECIMALS = 9

# File types included in the inbox scan, and the default for documents without a source type.
INBOX_TYPES = ("pdf", "txt", "docx", "md")
UNKNOWN_TYPE = "unknown"

# Maximum lengths of the chunk table's string columns, in code points.
MAX_LENGTHS = {
    "source_file": 500,
    "source_path": 1000,
    "source_type": 20,
    "file_hash": 64,
    "category": 100,
}

# Per-file limits for PDF text extraction.
PDF_TIMEOUT_SECONDS = 30
PDF_MAX_TEXT_BYTES = 10 * 1024 * 1024


def dimension(spark: SparkSession) -> int:
    """Return the embedding dimension."""
    return int(spark.conf.get("spark.findling.dimension", "1024"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold, in measured uncompressed bytes."""
    return int(spark.conf.get("spark.findling.broadcastBytes", str(64 * 1024 * 1024)))


def max_centroid_bytes(spark: SparkSession) -> int:
    """Return the per-task memory limit for a vector index's centroids."""
    return int(spark.conf.get("spark.findling.centreBytes", str(1024 * 1024 * 1024)))


def small_table_bytes(spark: SparkSession) -> int:
    """Return the on-disk size up to which shuffling a table's keys is cheaper than an extra pass."""
    return int(
        spark.conf.get("spark.findling.smallTableBytes", str(1024 * 1024 * 1024))
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get("spark.findling.hotKeyRows", "100000"))


def tile_rows(spark: SparkSession) -> int:
    """Return the number of requests per tile when neither side can be broadcast.

    Each tile scores its requests against twice that many rows.
    """
    return int(spark.conf.get("spark.findling.tileRows", "8192"))


def model_url(spark: SparkSession) -> str | None:
    """Return the embedding model's serving endpoint, or None if it is not configured."""
    return spark.conf.get("spark.findling.modelUrl", None)
