"""Chunk files too long for one task in parallel, with the same output as sequential chunking.

A chunk's start offset depends on all preceding chunks, but the first chunk in a block of text has
only a few hundred possible offsets. Each block therefore maps every possible entry offset to the
next block's. Chaining these small transition tables gives each block its actual entry offset.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findling.functions.text import is_blank, sha256
from findling.operators.chunking import Chunking
from findling.operators.sizing import broadcast_if_small, materialize

BLOCK_LENGTH = 500_000

_BLOCK_KEYS = ["file_hash", "block"]
_BLOCK_ENTRY_SCHEMA = (
    "file_hash string, block bigint, entry bigint, first_index bigint, chunks bigint"
)


def chunk_sections(
    sections: DataFrame, chunking: Chunking, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Chunk files from their ``sections``, returning the same rows as ``chunk_documents``."""
    block_length = max(block_length, chunking.size)
    blocks = materialize(
        _build_blocks(materialize(sections), block_length, chunking.size)
    )

    @F.arrow_udf("array<array<bigint>>")
    def compute_transitions(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_block_transitions(text, chunking, block_length)
                for text in texts.to_pylist()
            ]
        )

    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array, counts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), counts.to_pylist(), strict=True)
        chunks = [
            [text[start:end] for start, end in chunking.every_span(text)][:n]
            for text, n in pairs
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    entries = (
        blocks.select(*_BLOCK_KEYS, compute_transitions("text").alias("crossings"))
        .repartition("file_hash")
        .sortWithinPartitions(*_BLOCK_KEYS)
        .mapInArrow(_resolve_block_entries, _BLOCK_ENTRY_SCHEMA)
    )
    file_window = Window.partitionBy("file_hash")
    block_plans = (
        entries.join(
            blocks.select(*_BLOCK_KEYS, "metadata", is_blank("text").alias("blank")),
            _BLOCK_KEYS,
        )
        .withColumns(
            {
                "total_chunks": F.sum("chunks").over(file_window),
                "metadata": F.any_value("metadata", True).over(file_window),
                "blank": F.every("blank").over(file_window),
            }
        )
        .filter("NOT blank")
    )
    text_from_entry = F.expr("substring(text, int(entry) + 1)")
    return (
        blocks.drop("metadata")
        .join(broadcast_if_small(block_plans), _BLOCK_KEYS)
        .select(
            "*",
            F.posexplode(chunk_texts(text_from_entry, "chunks")).alias(
                "place", "content"
            ),
        )
        .withColumn("chunk_index", F.col("first_index") + F.col("place"))
        .select("file_hash", "metadata.*", "chunk_index", "total_chunks", "content")
        .withColumn("content_hash", sha256("content"))
    )


def _build_blocks(sections: DataFrame, block_length: int, lookahead: int) -> DataFrame:
    """Regroup text into fixed-length blocks, each extending into the next by ``lookahead``."""
    cumulative_window = Window.partitionBy("file_hash").orderBy("chunk_index")
    section_offsets = (
        sections.selectExpr("file_hash", "chunk_index", "length(text) AS length")
        .withColumn("stop", F.sum("length").over(cumulative_window))
        .selectExpr("*", "stop - length AS start")
    )
    block_ids = f"sequence(greatest(start - {lookahead}, 0) DIV {block_length}, stop DIV {block_length})"
    begin = f"greatest(block * {block_length}, start)"
    end = f"least((block + 1) * {block_length} + {lookahead}, stop)"
    return (
        sections.join(broadcast_if_small(section_offsets), ["file_hash", "chunk_index"])
        .selectExpr("*", f"explode({block_ids}) AS block")
        .selectExpr(
            "*",
            f"substring(text, int({begin} - start) + 1, int({end} - {begin})) AS part",
        )
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(start, part))).part, '') AS text"
            ),
            F.expr("any_value(metadata, true) AS metadata"),
        )
    )


def _compute_block_transitions(
    text: str, chunking: Chunking, block_length: int
) -> list[list[int | None]]:
    """Map each possible entry offset to the next block's entry and this block's chunk count."""
    transitions: dict[int | None, tuple[int | None, int]] = {None: (None, 0)}
    for entry in range(chunking.size - chunking.overlap):
        chunk_starts, start = [], entry
        while start not in transitions and start < block_length:
            chunk_starts.append(start)
            end = chunking.end(text, start)
            start = end - chunking.overlap if end < len(text) else None
        next_entry, chunk_count = transitions.get(start) or (start - block_length, 0)
        for steps, offset in enumerate(reversed(chunk_starts), 1):
            transitions[offset] = (next_entry, chunk_count + steps)
    return [
        list(transitions[entry]) for entry in range(chunking.size - chunking.overlap)
    ]


def _resolve_block_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entry = first_index = 0
    for batch in batches:
        rows = batch.select(_BLOCK_KEYS).to_pylist()
        for row, transitions in zip(rows, batch["crossings"], strict=True):
            if row["block"] == 0:
                entry = first_index = 0
            next_entry, chunk_count = (
                (None, 0) if entry is None else transitions[entry].as_py()
            )
            row.update(entry=entry or 0, first_index=first_index, chunks=chunk_count)
            entry = next_entry
            first_index = first_index + chunk_count
        yield pa.RecordBatch.from_pylist(rows)
