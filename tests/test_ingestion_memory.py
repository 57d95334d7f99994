"""Test that no file ingestion path holds a full batch of chunk embeddings in worker memory."""

import tracemalloc

import numpy as np
import pytest

from findling import schemas
from findling.operators.chunking import Chunking
from findling.operators.embedding import Embedder
from findling.plans.documents import IngestOptions
from findling.plans.files import restore_processed_files
from findling.streaming.ingestion import ingest_file_stream
from findling.streaming.polling import poll_inbox
from findling.streaming.sources import watch_table
from tests.helpers import frame, settings_of

BATCH, DIMENSION = 10_000, 512
CONTENT = "".join(f"{i:08d}" for i in range(2 * BATCH)).encode()


@pytest.fixture
def options(spark):
    """Yield options with tiny chunks and a model that encodes worker memory use in its vectors."""
    batch_sizes = []

    def report_memory(texts):
        if not batch_sizes:
            tracemalloc.start()
        batch_sizes.append(len(texts))
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if sum(batch_sizes) == 2 * BATCH:
            tracemalloc.stop()
        return np.full((len(texts), DIMENSION), allocated_bytes, np.float32)

    config = {
        "spark.sql.shuffle.partitions": "1",
        "spark.findling.dimension": str(DIMENSION),
    }
    with settings_of(spark, config):
        yield IngestOptions(Chunking(size=8, overlap=0), Embedder(report_memory))


def make_inbox(spark, path):
    return frame(spark, schemas.INBOX_FILES, [{"file_path": path, "content": CONTENT}])


def assert_stored_in_batches(store):
    chunk_count, peak_bytes = (
        store.chunks().selectExpr("count(*)", "max(embedding[0])").first()
    )
    assert chunk_count == 2 * BATCH
    assert 0 < peak_bytes < 0.75 * BATCH * 4 * DIMENSION


def test_streamed_files_are_embedded_in_slices(spark, store, options, tmp_path):
    make_inbox(spark, "pending/numbers.txt").write.parquet(str(tmp_path / "inbox"))
    stream_df = watch_table(spark, str(tmp_path / "inbox"), schemas.INBOX_FILES)
    ingest_file_stream(store, stream_df, options).awaitTermination()
    assert_stored_in_batches(store)


def test_restored_files_are_embedded_in_slices(spark, store, options):
    restore_processed_files(store, make_inbox(spark, "processed/numbers.txt"), options)
    assert_stored_in_batches(store)


def test_polled_files_are_embedded_in_slices(store, options, tmp_path):
    (tmp_path / "pending").mkdir()
    (tmp_path / "pending" / "numbers.txt").write_bytes(CONTENT)
    poll_inbox(store, str(tmp_path), options)
    assert_stored_in_batches(store)
