"""Split documents into overlapping chunks that end at sentence boundaries."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.functions.portions import slice_by_bytes
from findling.functions.text import WHITE_SPACE, sha256
from findling.settings import CHUNK_OVERLAP, CHUNK_SIZE

_LAST_SENTENCE_END = re.compile(f".*[.!?](?=[{WHITE_SPACE}])", re.DOTALL)
_CHUNK_STRUCT = pa.struct(
    [
        ("total_chunks", pa.int32()),
        ("start_offset", pa.int32()),
        ("content", pa.string()),
    ]
)


@dataclass(frozen=True)
class Chunking:
    """Chunk size and overlap between adjacent chunks, in code points."""

    size: int = CHUNK_SIZE
    overlap: int = CHUNK_OVERLAP

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "The overlap must be at least 0 and less than the chunk size."
            )

    def end(self, text: str, start: int) -> int:
        """Return the end offset of the chunk that begins at ``start``.

        The chunk ends at its last sentence boundary, provided its length is still at least halfway
        between ``overlap`` and ``size``. Nothing is trimmed, so the original text can be
        reconstructed from the chunks.
        """
        if len(text) - start <= self.size:
            return len(text)
        min_length = (self.size + self.overlap + 1) // 2
        sentence_match = _LAST_SENTENCE_END.match(
            text, start + min_length - 1, start + self.size
        )
        return sentence_match.end() if sentence_match else start + self.size

    def every_span(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each chunk, even if the text is blank."""
        start = 0
        while (end := self.end(text, start)) < len(text):
            yield start, end
            start = end - self.overlap
        yield start, end

    def spans(self, text: str | None) -> list[tuple[int, int]]:
        """Return the start and end offsets of each chunk. Null or blank text has no chunks."""
        return list(self.every_span(text)) if text and text.strip(WHITE_SPACE) else []

    def count(self, column: Column | str) -> Column:
        """Return a column with the number of chunks in each text."""

        @F.arrow_udf("int")
        def count_chunks(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self.spans(text.as_py())) for text in texts], pa.int32()
            )

        return count_chunks(column)


def chunk_documents(documents: DataFrame, options: Chunking = Chunking()) -> DataFrame:
    """Explode ``text`` into one row per chunk, preserving the document's other columns.

    Adds ``chunk_index``, ``total_chunks``, ``start_offset``, ``content`` and ``content_hash``.
    Splitting runs in an Arrow UDF because Spark's ``substring`` scans from the start of the text
    on every call, which is quadratic for long documents.
    """

    @F.arrow_udf("array<struct<total_chunks: int, start_offset: int, content: string>>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from chunk_texts(texts, options)

    other_cols = [name for name in documents.columns if name != "text"]
    return (
        documents.select(
            *other_cols, F.posexplode(split_texts("text")).alias("chunk_index", "piece")
        )
        .select(*other_cols, "chunk_index", "piece.*")
        .withColumn("content_hash", sha256("content"))
    )


def chunk_texts(texts: pa.Array, options: Chunking) -> Iterator[pa.Array]:
    """Yield the chunks of each text, processing the batch in slices to bound memory use."""

    def build_chunks(text: str | None) -> list[tuple[int, int, str]]:
        spans = options.spans(text)
        return [(len(spans), start, text[start:end]) for start, end in spans]

    for batch_slice in slice_by_bytes(texts):
        yield pa.array(
            [build_chunks(text) for text in batch_slice.to_pylist()],
            pa.list_(_CHUNK_STRUCT),
        )
