"""Reassemble the text of a file from its overlapping chunks."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, measure
from findling.settings import CHUNK_OVERLAP

# Aggregate check that all chunks report the same total n and each index 0 to n-1 occurs once.
IS_COMPLETE_SQL = """coalesce(
    count(total_chunks) = count(*) AND min(total_chunks) = count(*) AND max(total_chunks) = count(*)
    AND count(DISTINCT chunk_index) = count(*)
    AND min(chunk_index) = 0 AND max(chunk_index) = count(*) - 1,
    false)"""

CHUNKS_PER_SECTION = 1024

_FILE_COLUMNS = (
    "source_file, source_path, source_type, category, tags, source_modified_at"
)


def file_completeness(chunks: DataFrame) -> DataFrame:
    """Return ``chunk_count`` and ``is_complete`` for each ``file_hash``."""
    return (
        chunks.filter("file_hash IS NOT NULL")
        .groupBy("file_hash")
        .agg(
            F.expr("count(*) AS chunk_count"),
            F.expr(f"{IS_COMPLETE_SQL} AS is_complete"),
        )
    )


def reassemble(chunks: DataFrame, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Return each complete file's ``text`` and ``chunk_count``, with its first chunk's metadata.

    Incomplete files are filtered out before any content is shuffled. Long files are concatenated
    in parallel by section, so the final task receives only the sections of its one output row.
    """
    complete_files = measure(file_completeness(chunks).filter("is_complete"))
    reassembled = _concat_pieces(
        build_sections(chunks, complete_files, overlap).groupBy("file_hash")
    )
    return reassembled.select("file_hash", "chunk_count", "text", "metadata.*")


def build_sections(chunks: DataFrame, files: SizedFrame, overlap: int) -> DataFrame:
    """Concatenate the chunks of complete ``files`` into consecutive sections of bounded size.

    Each section has its starting ``chunk_index``. The first also has the file's ``metadata``.
    """
    file_chunks = lookup_join(
        chunks, files.select("file_hash"), "file_hash", "semi", salt_by="id"
    )
    pieces = file_chunks.selectExpr(
        "file_hash",
        "chunk_index",
        f"chunk_index DIV {CHUNKS_PER_SECTION} AS section",
        "1L AS chunk_count",
        f"if(chunk_index = 0, content, substring(content, {overlap + 1})) AS text",
        f"if(chunk_index = 0, struct({_FILE_COLUMNS}), NULL) AS metadata",
    )
    return _concat_pieces(pieces.groupBy("file_hash", "section"))


def _concat_pieces(pieces: GroupedData) -> DataFrame:
    return pieces.agg(
        F.expr("min(chunk_index) AS chunk_index"),
        F.expr("sum(chunk_count) AS chunk_count"),
        F.expr(
            "array_join(sort_array(collect_list(struct(chunk_index, text))).text, '') AS text"
        ),
        F.expr("any_value(metadata, true) AS metadata"),
    )
