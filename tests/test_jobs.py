"""Tests for the store's state after successful, repeated and failed batch job runs."""

import json
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from findling import schemas
from findling.models.hashing import HashingModel
from findling.operators.chunking import Chunking
from findling.operators.embedding import Embedder
from findling.operators.reassembly import reassemble
from findling.plans import upkeep
from findling.plans.documents import IngestOptions, ingest_documents
from findling.plans.files import FILE_OUTCOMES, ingest_files, replace_edited_files
from findling.plans.payloads import (
    PAYLOAD_RESPONSES,
    REJECTED_PAYLOADS,
    ingest_payloads,
)
from findling.sources.extraction import PdfExtractor
from findling.sources.tables import table_path
from tests.brute_force import rules
from tests.helpers import LARGE_DATA_CONFIG, at, collect_column, frame, settings_of
from tests.odd_tables import generate_text


def outage(texts):
    raise ConnectionError("the model is down")


OUTAGE_OPTIONS = IngestOptions(embedder=Embedder(outage))


def inbox(spark, **texts):
    files = [
        {
            "file_path": f"pending/{name}.txt",
            "modified_at": at(0),
            "content": text.encode(),
        }
        for name, text in texts.items()
    ]
    return frame(spark, schemas.INBOX_FILES, files)


def outcomes(store):
    return sorted(
        store.warehouse.read(FILE_OUTCOMES).select("file_path", "status").collect()
    )


def test_file_ingestion_is_idempotent_after_failure(spark, store):
    files = inbox(spark, a="Die Geräte laufen.", b=" ")
    with pytest.raises(Exception, match="the model is down"):
        ingest_files(store, files, OUTAGE_OPTIONS)
    assert (store.chunks().count(), outcomes(store)) == (0, [])

    ingest_files(store, files, IngestOptions(category="netz", tags=("neu",), now=at(5)))
    [chunk] = store.chunks().collect()
    assert chunk.embedding == rules.embed("search_document: Die Geräte laufen.")
    assert chunk.content_tsv == {"gerat": [2], "lauf": [3]}
    assert (chunk.category, chunk.tags, chunk.ingested_at) == ("netz", ["neu"], at(5))
    assert outcomes(store) == [
        ("pending/a.txt", "processed"),
        ("pending/b.txt", "failed"),
    ]

    retry_result = ingest_files(
        store, inbox(spark, a="Die Geräte laufen.", b="Jetzt mit Text.")
    )
    assert collect_column(retry_result.inserted.frame, "content") == ["Jetzt mit Text."]
    assert outcomes(store) == [
        ("pending/a.txt", "processed"),
        ("pending/b.txt", "processed"),
    ]


def test_ingesting_empty_inbox_is_noop(spark, store, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    assert ingest_files(store, inbox(spark), OUTAGE_OPTIONS).outcomes.count() == 0
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_extraction_skips_already_ingested_and_duplicate_files(spark, store, tmp_path):
    log_path = tmp_path / "reads"

    def logging_reader(data):
        with log_path.open("ab") as log_file:
            log_file.write(data)
        return [data.decode()]

    ingest_files(store, inbox(spark, a="alt"))
    pdfs = inbox(spark, a="alt", b="neu", c="neu").withColumn(
        "file_path", F.regexp_replace("file_path", "txt$", "pdf")
    )
    ingest_files(store, pdfs, IngestOptions(pdf=PdfExtractor(logging_reader)))
    assert log_path.read_text() == "neu"


def test_task_retries_do_not_create_duplicates(spark, store):
    def flaky_model(texts):
        if TaskContext.get().attemptNumber() == 0 and len(texts) < 7:
            raise ConnectionError("lost after the task's first batches")
        return HashingModel()(texts)

    documents = spark.range(200).selectExpr(
        "id AS doc_id", "concat('Text ', id % 150) AS text"
    )
    with settings_of(spark, LARGE_DATA_CONFIG):
        result = ingest_documents(
            store, documents, IngestOptions(embedder=Embedder(flaky_model))
        )
    ids = collect_column(store.chunks(), "id")
    assert len(ids) == len(set(ids)) == result.inserted.rows == 150
    assert store.next_id() == max(ids) + 1


def test_failed_replacement_keeps_previous_version(spark, store):
    ingest_files(store, inbox(spark, a="alt"))
    with pytest.raises(Exception, match="the model is down"):
        replace_edited_files(store, inbox(spark, a="neu"), OUTAGE_OPTIONS)
    assert collect_column(store.chunks(), "content") == ["alt"]
    replace_edited_files(store, inbox(spark, a="neu"))
    assert collect_column(store.chunks(), "content") == ["neu"]


def picky(texts):
    if any("!" in text for text in texts):
        raise RuntimeError("one of these texts is unacceptable")
    return HashingModel()(texts)


PARTIAL_FAILURE_OPTIONS = IngestOptions(Chunking(4, 0), Embedder(picky, batch_size=3))


def test_rejected_file_stores_nothing_and_shared_chunks_go_to_next_file(spark, store):
    result = ingest_files(
        store,
        inbox(spark, a="einszwei!", b="einszwei!", c="zweidrei"),
        PARTIAL_FAILURE_OPTIONS,
    )
    outcome_rows = sorted(
        result.outcomes.select("file_path", "reason", "chunks_inserted").collect()
    )
    assert [row[1:] for row in outcome_rows] == [
        ("embedding", 0),
        ("embedding", 0),
        (None, 2),
    ]
    chunks = store.chunks().select("content", "source_file", "chunk_index", "embedding")
    assert sorted(chunks.collect()) == [
        (text, "c.txt", index, rules.embed(f"search_document: {text}"))
        for text, index in (("drei", 1), ("zwei", 0))
    ]


def test_job_fails_when_model_rejects_all_texts(spark, store):
    failing_options = IngestOptions(embedder=Embedder(lambda texts: {}["a bug"]))
    with pytest.raises(Exception, match="a bug"):
        ingest_files(store, inbox(spark, a="eins"), failing_options)
    assert outcomes(store) == []


def test_rejected_replacement_keeps_previous_version(spark, store):
    ingest_files(store, inbox(spark, a="eins", b="zwei"))
    replace_edited_files(
        store, inbox(spark, a="neu!", b="drei"), PARTIAL_FAILURE_OPTIONS
    )
    assert sorted(collect_column(store.chunks(), "content")) == ["drei", "eins"]
    assert outcomes(store) == [
        ("pending/a.txt", "failed"),
        ("pending/b.txt", "processed"),
    ]


def test_interrupted_backfill_keeps_committed_slices(spark, store):
    store.load(spark.range(6).selectExpr("id", "id AS content", "id AS content_hash"))

    def fail_on_last_chunk(texts):
        return outage(texts) if "search_document: 5" in texts else HashingModel()(texts)

    with pytest.raises(Exception, match="the model is down"):
        upkeep.backfill_embeddings(store, Embedder(fail_on_last_chunk), slice_rows=3)
    embedded_count = store.chunks().filter("has_embedding").count()
    assert (
        0 < embedded_count < 6
        and upkeep.backfill_embeddings(store).rows == 6 - embedded_count
    )


def test_payload_responses_and_quarantine_are_idempotent(spark, store):
    bodies = [
        json.dumps({"content": "Text", "metadata": {"source_file": "a"}}),
        "{kaputt",
    ]
    rows = [
        {"payload_id": n, "received_at": at(n), "body": body}
        for n, body in enumerate(bodies)
    ]
    payloads = frame(spark, schemas.WEBHOOK_PAYLOADS, rows)
    assert [ingest_payloads(store, payloads).inserted.rows for _ in range(2)] == [1, 0]
    responses = store.warehouse.read(PAYLOAD_RESPONSES).orderBy("payload_id")
    assert collect_column(responses, "chunks_inserted") == [1, 0]
    assert store.warehouse.read(REJECTED_PAYLOADS).collect() == [
        (1, at(1), "{kaputt", "malformed")
    ]


def test_backfill_updates_only_missing_embeddings_and_reembed_updates_all(spark, store):
    rows = [
        {"id": 1, "content": "eins", "content_hash": "1", "embedding": [0.0] * 1024},
        {
            "id": 2,
            "content": "zwei",
            "content_hash": "2",
            "tags": ["a"],
            "ingested_at": at(1),
        },
    ]
    before = store.load(frame(spark, schemas.DOCUMENT_CHUNKS, rows)).frame.orderBy("id")
    store.vectors.build(store.chunks())
    embedded_count = spark.sparkContext.accumulator(0)

    def counting_model(texts):
        embedded_count.add(len(texts))
        return HashingModel()(texts)

    assert (
        upkeep.backfill_embeddings(store, Embedder(counting_model)).rows
        == embedded_count.value
        == 1
    )
    assert upkeep.backfill_embeddings(store, Embedder(outage)).rows == 0

    after = store.chunks().orderBy("id")
    assert collect_column(after, "embedding") == [
        [0.0] * 1024,
        rules.embed("search_document: zwei"),
    ]
    assert collect_column(after, "has_embedding") == [True, True]
    updated_columns = ("embedding", "has_embedding")
    assert (
        after.drop(*updated_columns).collect()
        == before.drop(*updated_columns).collect()
    )
    assert collect_column(store.vectors.members(), "id") == [2]
    upkeep.reembed(store)
    assert sorted(collect_column(store.vectors.members(), "id")) == [1, 2]


def test_purge_deletes_exactly_the_reported_versions(spark, store, odd_dir):
    before = store.adopt(table_path(odd_dir, "document_chunks")).chunks()
    purged = upkeep.purge_superseded_versions(store).filter("is_deleted")
    expected = before.join(purged, ["source_path", "file_hash"], "anti")
    assert sorted(collect_column(store.chunks(), "id")) == sorted(
        collect_column(expected, "id")
    )
    assert expected.count() < before.count()


def test_rechunk_rebuilds_long_file_and_reports_incomplete_file(spark, store):
    text = generate_text(3, 12_000)
    rows = [
        chunk | {"file_hash": "whole"} for chunk in rules.cut(text, size=8, overlap=3)
    ]
    rows += [chunk | {"file_hash": "half"} for chunk in rules.cut(text)[1:]]
    chunks = frame(spark, schemas.DOCUMENT_CHUNKS, rows[::-1])
    inserted = upkeep.rechunk(
        chunks, store, IngestOptions(Chunking(20_000, 0)), old_overlap=3
    )
    assert collect_column(inserted.frame, "content") == [text]
    assert collect_column(reassemble(chunks, overlap=3), "text") == [text]
    assert collect_column(
        store.warehouse.read(upkeep.INCOMPLETE_FILES), "file_hash"
    ) == ["half"]
