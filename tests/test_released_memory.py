"""Tests that workers return freed memory to the OS, so peak usage does not carry across steps."""

import mmap
from pathlib import Path

import pyarrow as pa

from findling.operators.chunking import Chunking, chunk_texts

BUFFER_BYTES, BUFFERS = 64 * 1024, 1024


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_chunking_releases_freed_memory():
    texts = pa.array(["Ein Satz."])
    list(chunk_texts(texts, Chunking()))
    buffers = [bytes([i % 256]) * BUFFER_BYTES for i in range(BUFFERS)]
    rss_before = resident_bytes()
    # Retain a few buffers to fragment the heap so it cannot shrink automatically.
    buffers[:] = buffers[15::16]
    list(chunk_texts(texts, Chunking()))
    assert rss_before - resident_bytes() > BUFFER_BYTES * BUFFERS / 2
