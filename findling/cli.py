"""The command line, for manual runs and for schedulers."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import schemas, settings
from findling.functions.times import timestamp_literal, utc_now
from findling.indexes.base import IndexNotBuiltError
from findling.indexes.metadata import FIELDS
from findling.models.served import ServedModel
from findling.operators.chunking import Chunking
from findling.operators.embedding import Embedder
from findling.plans import files, upkeep
from findling.plans.documents import IngestOptions, IngestResult, ingest_documents
from findling.plans.inserts import REJECTED_CHUNKS, append_chunks, receive_load_files
from findling.plans.payloads import (
    PAYLOAD_RESPONSES,
    REJECTED_PAYLOADS,
    ingest_payloads,
)
from findling.queries.catalog import RUNS
from findling.reports.files import check_files
from findling.reports.store import ingest_summary
from findling.search.approximate import approximate_hits, approximate_hybrid_hits
from findling.search.fulltext import fulltext_search
from findling.search.hybrid import SCORE_COLUMNS, hybrid_search
from findling.search.requests import (
    HIT_COLUMNS,
    create_single_request,
    prepare_requests,
    with_chunk_columns,
)
from findling.search.semantic import semantic_search
from findling.search.sql_functions import register_store
from findling.session import build_session
from findling.sources.extraction import PdfExtractor
from findling.sources.inbox import FAILED, PENDING, read_inbox_folder
from findling.sources.load_files import export_chunks
from findling.sources.payloads import read_payload_folder
from findling.sources.pdf_readers import read_any_pdf, read_simple_pdf
from findling.storage.store import ChunkStore
from findling.streaming import ingestion as streams
from findling.streaming.polling import start_polling, poll_inbox, poll_payloads
from findling.streaming.sources import watch_table

_SEARCH_FUNCTIONS = {
    "hybrid": hybrid_search,
    "semantic": semantic_search,
    "fulltext": fulltext_search,
}
_AUDIT_TABLES = (
    files.FILE_OUTCOMES,
    upkeep.FILE_DELETIONS,
    PAYLOAD_RESPONSES,
    REJECTED_PAYLOADS,
    REJECTED_CHUNKS,
)
_POLL_FUNCTIONS = {"inbox": poll_inbox, "payloads": poll_payloads}
_PDF_READERS = {"simple": read_simple_pdf, "pypdf": read_any_pdf}
_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except IndexNotBuiltError as missing:
        raise SystemExit(f"{missing}. Build it with 'findling index'.") from missing
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=64)


def create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a store unless it exists, and optionally load a chunk table into it."""
    store = ChunkStore(spark, args.store).create()
    if args.load:
        store.load(spark.read.schema(schemas.DOCUMENT_CHUNKS).parquet(args.load))
    if args.load_files:
        store.load(receive_load_files(store.warehouse, args.load_files))
    return ingest_summary(store.chunks())


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the store as the serving database's bulk-load files, and print their folder."""
    print(export_chunks(_open_store(spark, args).chunks(), args.folder))


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest inbox files, payloads, documents and ready-made chunks, in this order."""
    store = _open_store(spark, args)
    options = _build_ingest_options(spark, args)
    if args.inbox or args.listing:
        _print_ingest_summary("files", _ingest_inbox(store, args, options))
    if args.payloads:
        payloads = read_payload_folder(spark, args.payloads)
        _print_ingest_summary("payloads", ingest_payloads(store, payloads, options))
    if args.payload_table:
        payloads = spark.read.schema(schemas.WEBHOOK_PAYLOADS).parquet(
            args.payload_table
        )
        _print_ingest_summary("payloads", ingest_payloads(store, payloads, options))
    if args.documents:
        documents = spark.read.schema(schemas.DOCUMENTS).parquet(args.documents)
        _print_ingest_summary("documents", ingest_documents(store, documents, options))
    if args.chunks:
        inserts = spark.read.schema(schemas.CHUNK_INSERTS).parquet(args.chunks)
        print(f"chunks: {append_chunks(store, inserts).rows} inserted")
    return ingest_summary(store.chunks())


def watch(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Process what arrives in a folder, resuming where the last run stopped."""
    store = _open_store(spark, args)
    match args.kind:
        case "chunks":
            arriving = watch_table(spark, args.folder, schemas.CHUNK_INSERTS)
            query = streams.append_chunk_stream(store, arriving, args.every)
        case "deletes":
            arriving = watch_table(spark, args.folder, schemas.FILE_CALLS)
            deletes = arriving.filter("call_kind = 'delete'")
            query = streams.delete_file_stream(store, deletes, args.every)
        case _:
            poll = partial(
                _POLL_FUNCTIONS[args.kind],
                store,
                args.folder,
                _build_ingest_options(spark, args),
            )
            if not args.every:
                return poll()
            query = start_polling(spark, poll, args.every)
    query.awaitTermination()


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one question, or a Parquet table of requests."""
    if args.requests:
        requests = spark.read.schema(schemas.SEARCH_REQUESTS).parquet(args.requests)
    else:
        options = (
            args.limit,
            args.min_similarity,
            args.vector_weight,
            args.category,
            args.type,
        )
        requests = create_single_request(spark, args.text, None, *options)
        if args.kind != "fulltext":
            requests = _build_embedder(spark, args).embed_queries(requests)
    store = _open_store(spark, args)
    if args.indexed:
        ranked = _search_with_indexes(store, requests, args)
        leading = ["request_id", "hit_rank", "id", *HIT_COLUMNS]
        scores = [name for name in ranked.columns if name not in leading]
        hits = with_chunk_columns(ranked, store.chunks(), *HIT_COLUMNS).select(
            *leading, *scores
        )
    else:
        hits = _SEARCH_FUNCTIONS[args.kind](store.chunks(), requests)
    return hits if args.output else hits.orderBy("request_id", "hit_rank")


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL with the view document_chunks and the search functions."""
    store = _open_store(spark, args)
    store.chunks().createOrReplaceTempView("document_chunks")
    register_store(store)
    return spark.sql(args.statement)


def summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the numbers of chunks and files, the file types and the latest ingest time."""
    return ingest_summary(_open_store(spark, args).chunks())


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Say whether files are stored, by their SHA-256."""
    return check_files(
        _open_store(spark, args).chunks(), _build_call_records(spark, args.hashes)
    )


def delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete all chunks of some files, by their SHA-256."""
    return upkeep.delete_files(
        _open_store(spark, args), _build_call_records(spark, args.hashes)
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Build indexes, which the store keeps in step from then on."""
    store = _open_store(spark, args)
    for name in args.names:
        getattr(store, name).build(store.chunks())


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the chunks with a file name, hash, category, type or tag, by the metadata index."""
    store = _open_store(spark, args)
    chunks = store.chunks().drop("embedding", "content_tsv")
    return store.metadata.fetch(chunks, args.field, args.value)


def maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the store, purge superseded versions, or embed missing or all chunks."""
    store = _open_store(spark, args)
    match args.task:
        case "purge":
            return upkeep.purge_superseded_versions(store)
        case "backfill":
            upkeep.backfill_embeddings(store, _build_embedder(spark, args))
        case "reembed":
            upkeep.reembed(store, _build_embedder(spark, args))
        case _:
            store.compact()
            for table in _AUDIT_TABLES:
                store.warehouse.compact(table)
    return ingest_summary(store.chunks())


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders of the store that can be deleted while no job is running."""
    for batch in _open_store(spark, args).warehouse.obsolete_batches():
        print(batch)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job over a data folder."""
    return RUNS[args.name](spark, args.data_dir)


def _ingest_inbox(
    store: ChunkStore, args: Namespace, options: IngestOptions
) -> IngestResult:
    folder = FAILED if args.files == "failed" else PENDING
    if args.listing:
        inbox = store.spark.read.schema(schemas.INBOX_FILES).parquet(args.listing)
    else:
        inbox = read_inbox_folder(store.spark, args.inbox, folder)
    match args.files:
        case "interrupted":
            return files.resume_interrupted_files(store, inbox, options)
        case "edited":
            return files.replace_edited_files(store, inbox, options)
    return files.ingest_files(store, inbox, options, folder)


def _search_with_indexes(
    store: ChunkStore, requests: DataFrame, args: Namespace
) -> DataFrame:
    match args.kind:
        case "semantic":
            return approximate_hits(store.vectors, requests, args.probes)
        case "fulltext":
            return store.postings.hits(prepare_requests(requests, needs_vector=False))
    hits = approximate_hybrid_hits(store.vectors, store.postings, requests, args.probes)
    return hits.select("request_id", "hit_rank", "id", *SCORE_COLUMNS)


def _print_ingest_summary(kind: str, result: IngestResult) -> None:
    statuses = result.outcomes.groupBy("status").count().orderBy("status").collect()
    counts = "".join(f"{count} {status}, " for status, count in statuses)
    print(f"{kind}: {counts}{result.inserted.rows} chunks inserted")


def _open_store(spark: SparkSession, args: Namespace) -> ChunkStore:
    store = ChunkStore(spark, args.store)
    if not store.exists():
        raise SystemExit(
            f"There is no store at {args.store}. Make one with 'findling create'."
        )
    return store


def _build_embedder(spark: SparkSession, args: Namespace) -> Embedder:
    url = args.model_url or settings.model_url(spark)
    model = ServedModel(url, args.model_name) if url else None
    return Embedder(model, args.batch_size, args.concurrency)


def _build_ingest_options(spark: SparkSession, args: Namespace) -> IngestOptions:
    return IngestOptions(
        chunking=Chunking(args.chunk_size, args.overlap),
        embedder=_build_embedder(spark, args),
        pdf=PdfExtractor(_PDF_READERS[args.pdf_reader]),
        category=args.category,
        tags=args.tags and tuple(args.tags),
    )


def _build_call_records(spark: SparkSession, hashes: list[str]) -> DataFrame:
    numbered = spark.range(1).select(
        F.posexplode(F.lit(hashes)).alias("call_id", "file_hash")
    )
    return numbered.withColumn("called_at", timestamp_literal(utc_now()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="findling", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *shared: Callable) -> argparse.ArgumentParser:
        about = command.__doc__
        own = commands.add_parser(command.__name__, help=about, description=about)
        own.set_defaults(command=command)
        own.add_argument("--output", help="write the result to this new Parquet folder")
        if command is not run:
            own.add_argument("store", help="folder or URI of the store")
        for add_arguments in shared:
            add_arguments(own)
        return own

    new_store = add(create)
    new_store.add_argument(
        "--load", metavar="TABLE", help="Parquet chunk table to load"
    )
    new_store.add_argument(
        "--load-files", metavar="FOLDER", help="bulk-load files to load"
    )
    add(export).add_argument("folder")
    add(ingest, _input_arguments, _ingest_arguments, _model_arguments)
    add(watch, _watch_arguments, _ingest_arguments, _model_arguments)
    add(search, _search_arguments, _model_arguments)
    add(sql).add_argument("statement")
    add(summary)
    add(obsolete)
    add(check).add_argument("hashes", nargs="+", metavar="HASH")
    add(delete).add_argument("hashes", nargs="+", metavar="HASH")
    indexes = ["metadata", "postings", "trigrams", "vectors"]
    add(index).add_argument("names", nargs="+", choices=indexes)
    by_value = add(lookup)
    by_value.add_argument("field", choices=FIELDS)
    by_value.add_argument("value")
    tasks = ["compact", "purge", "backfill", "reembed"]
    add(maintain, _model_arguments).add_argument("task", choices=tasks)
    ready_made = add(run)
    names = sorted(RUNS)
    ready_made.add_argument(
        "name", choices=names, metavar="NAME", help=", ".join(names)
    )
    ready_made.add_argument("data_dir")
    return parser


def _input_arguments(parser: argparse.ArgumentParser) -> None:
    inbox = parser.add_mutually_exclusive_group()
    inbox.add_argument(
        "--inbox", metavar="FOLDER", help="folder that holds pending/ and failed/"
    )
    inbox.add_argument(
        "--listing", metavar="TABLE", help="Parquet listing of such a folder"
    )
    parser.add_argument(
        "--files",
        choices=["new", "failed", "interrupted", "edited"],
        default="new",
        help="which files of the inbox to take (default: new)",
    )
    parser.add_argument(
        "--payloads", metavar="FOLDER", help="folder with one JSON body per file"
    )
    parser.add_argument(
        "--payload-table", metavar="TABLE", help="Parquet log of posted bodies"
    )
    parser.add_argument(
        "--documents", metavar="TABLE", help="Parquet table of doc_id and text"
    )
    parser.add_argument(
        "--chunks", metavar="TABLE", help="Parquet table of ready-made chunks"
    )


def _watch_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=["inbox", "payloads", "chunks", "deletes"])
    parser.add_argument("folder")
    parser.add_argument(
        "--every", help="poll this often, as in '5 minutes'; else drain and end"
    )


def _ingest_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--chunk-size", type=int, default=settings.CHUNK_SIZE)
    parser.add_argument("--overlap", type=int, default=settings.CHUNK_OVERLAP)
    parser.add_argument("--pdf-reader", choices=_PDF_READERS, default="simple")
    parser.add_argument("--category", help="category for the chunks of inbox files")
    parser.add_argument("--tags", nargs="+", help="tags for the chunks of inbox files")


def _model_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model-url", help="embedding endpoint; without one, words are hashed"
    )
    parser.add_argument("--model-name", default=ServedModel.name)
    parser.add_argument(
        "--batch-size", type=int, default=64, help="texts per model call"
    )
    parser.add_argument(
        "--concurrency", type=int, help="model calls at the same time, at most"
    )


def _search_arguments(parser: argparse.ArgumentParser) -> None:
    asked = parser.add_mutually_exclusive_group(required=True)
    asked.add_argument("text", nargs="?")
    asked.add_argument("--requests", metavar="TABLE")
    parser.add_argument("--kind", choices=_SEARCH_FUNCTIONS, default="hybrid")
    parser.add_argument(
        "--indexed", action="store_true", help="use the indexes, not a scan"
    )
    parser.add_argument(
        "--probes", type=int, help="vector lists to look into, if indexed"
    )
    parser.add_argument("--limit", type=int)
    parser.add_argument("--min-similarity", type=float)
    parser.add_argument("--vector-weight", type=float)
    parser.add_argument("--category")
    parser.add_argument("--type")
