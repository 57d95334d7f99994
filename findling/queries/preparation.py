"""Individual preprocessing steps, from raw input to embedded, analysed chunks."""

from pyspark.sql import Column, DataFrame, SparkSession

from findling import schemas
from findling.functions import analysis
from findling.operators import chunking
from findling.operators.analysis import postings
from findling.operators.embedding import Embedder
from findling.operators.sizing import spread
from findling.plans.inserts import stage_chunks
from findling.plans.payloads import receive_payloads
from findling.queries.workspace import create_warehouse, search_calls
from findling.reports import files, vocabulary
from findling.sources.extraction import extract_pdfs, extract_text
from findling.sources.inbox import ANY_FOLDER, scan_inbox
from findling.sources.tables import read_table
from findling.storage.warehouse import Table

_EMBEDDED_CHUNKS = Table("embedded_chunks", schemas.DOCUMENT_CHUNKS)
_ANALYSED_CHUNKS = Table(
    "analysed_chunks", f"id bigint, content string, content_tsv {schemas.ANALYSED_TEXT}"
)


def inbox_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending files with their hashes, ingestion status and duplicate counts."""
    chunks = read_table(spark, data_dir, "document_chunks")
    return files.inbox_overview(chunks, read_table(spark, data_dir, "inbox_files"))


def text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted text or the extraction error for each pending file."""
    pending = scan_inbox(read_table(spark, data_dir, "inbox_files"))
    return extract_text(pending.select("file_path", "source_type", "content"))


def pdf_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text and page counts from PDFs in all folders. Invalid files produce error rows."""
    return extract_pdfs(_read_pdfs(spark, data_dir))


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON payloads into documents and quarantine invalid payloads with a reason."""
    payloads = read_table(spark, data_dir, "webhook_payloads")
    parsed = receive_payloads(create_warehouse(spark), payloads)
    return parsed.drop("received_at", "body").dropDuplicates(["payload_id"])


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into overlapping chunks, each with an index and a content hash."""
    return chunking.chunk_documents(read_table(spark, data_dir, "documents"))


def chunk_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform incoming chunks to the store's schema and report all constraint violations."""
    validated = stage_chunks(
        create_warehouse(spark), read_table(spark, data_dir, "chunk_inserts")
    )
    populated_columns = ("source_type", "chunk_index", "ingested_at", "content_hash")
    return validated.select("insert_id", "is_valid", "faults", *populated_columns)


def embed_chunks(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Write all chunks with new embeddings, e.g. after a model change."""
    embedded = embedder.embed_chunks(
        spread(read_table(spark, data_dir, "document_chunks"))
    )
    return (
        create_warehouse(spark)
        .append(_EMBEDDED_CHUNKS, embedded)
        .frame.select("id", "embedding")
    )


def embed_queries(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Embed the text of every query in the search log."""
    texts = (
        read_table(spark, data_dir, "search_log")
        .select("search_id", "search_text")
        .dropna()
    )
    return embedder.embed_queries(texts.distinct()).drop("search_text")


def text_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each chunk's raw and analysed text, and return its lexemes with their positions."""
    return _store_and_read_postings(spark, data_dir, analysis.analyse_text("content"))


def text_analyze_compound_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``text_analyze``, but keep addresses, paths, versions and hyphenated words intact."""
    return _store_and_read_postings(
        spark, data_dir, analysis.analyse_compound_text("content")
    )


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored word to its stem, showing which words search treats as equivalent."""
    return vocabulary.stem_dictionary(read_table(spark, data_dir, "document_chunks"))


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lexemes a match must contain from each logged full-text or hybrid query."""
    return (
        search_calls(spark, data_dir, "fulltext", "hybrid")
        .select("search_id", "search_text")
        .distinct()
        .select("search_id", analysis.extract_query_terms("search_text").alias("terms"))
        .selectExpr("*", "size(terms) > 0 AS is_searchable")
    )


def _read_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    all_files = scan_inbox(read_table(spark, data_dir, "inbox_files"), ANY_FOLDER)
    return all_files.filter("source_type = 'pdf'").select("file_path", "content")


def _store_and_read_postings(
    spark: SparkSession, data_dir: str, analysed: Column
) -> DataFrame:
    chunks = spread(read_table(spark, data_dir, "document_chunks"))
    analysed_chunks = chunks.withColumn("content_tsv", analysed)
    return postings(
        create_warehouse(spark).append(_ANALYSED_CHUNKS, analysed_chunks).frame
    )
