"""Pack documents into training sequences using shortest-pack-first (Krell et al., 2021)."""

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findling.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_text_batches,
)
from findling.llm.frames import sanitize_text
from findling.llm.scratch import stored
from findling.llm.tokenizing import Encoder

SEQUENCE_TOKENS = 1024

# Larger slices contain more repeated words, so fewer words need encoding overall.
_SLICE_BYTES = 6 * 1024 * 1024

# Same-length pieces are ranked in hash buckets: target total bucket count and minimum target size.
_GROUPS = 65536
_MIN_GROUP_SIZE = 64

# (piece lengths in a sequence, number of sequences with that layout)
PackingPattern = tuple[tuple[int, ...], int]


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split every ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token.
    Each row is treated as a document, even if its id is null or duplicated. Other columns are
    ignored. The vocabulary file is read once and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, lengths_to_offsets(counts)[1:], eos_id)
            doc_tokens = counts + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_idx = owners(piece_counts)
            starts = capacity * concat_ranges(0, piece_counts)
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a zero-based ``sequence_id`` and ``offset``.

    The packing plan is built from the length histogram, whose size depends only on ``capacity``.
    The plan has one slot per piece, and the n-th piece of a given length fills the n-th slot of
    that length. Pieces are ranked by value, so the result is independent of partitioning, and
    within evenly sized buckets, so a very common length does not cause skew.

    All columns are preserved, except that ``sequence_id`` and ``offset`` are overwritten. Duplicate
    pieces get separate slots. Empty input produces empty output.
    """
    columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    table = stored(pieces.select(*(F.col(f"`{name}`") for name in columns)))
    histogram = dict(table.groupBy("length").count().collect())
    slots = table.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )
    ranked = _rank_within_length(
        table.select("length", F.struct("*").alias("piece")), histogram
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + sequences"
    )
    return ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "piece.*", "first_sequence + rank - first_rank AS sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and ``pieces`` sorted by offset."""
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with enough remaining capacity.

    Identical packs are stored as one pattern with a count, and each length adds at most two
    patterns. If no pack has room, open only as many as the remaining pieces of that length need.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have between 1 and {capacity} tokens.")
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not packs or packs[0][0] + length > capacity:
                heapq.heappush(packs, (0, (), -(-remaining // (capacity // length))))
            used, lengths, count = heapq.heappop(packs)
            assigned = min(count, remaining)
            heapq.heappush(packs, (used + length, (*lengths, length), assigned))
            if count > assigned:
                heapq.heappush(packs, (used, lengths, count - assigned))
            remaining -= assigned
    return sorted(((lengths, count) for _, lengths, count in packs), reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table mapping each pattern slot to its ranges of ranks and sequence ids."""
    rows, next_rank, first_sequence = [], {}, 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, count, first_sequence, offset))
            next_rank[length] = rank + count
            offset += length
        first_sequence += count
    names = ["slot_length", "first_rank", "sequences", "first_sequence", "offset"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank same-length pieces from 0, as the bucket offset plus the position in the bucket."""
    bucket_size = max(_MIN_GROUP_SIZE, sum(histogram.values()) // _GROUPS)
    lengths = range(max(histogram, default=0) + 1)
    bucket_counts = [1 + histogram.get(length, 0) // bucket_size for length in lengths]
    num_buckets_sql = f"array({', '.join(map(str, bucket_counts))})[int(length)]"
    bucketed = pieces.withColumn(
        "part", F.expr(f"pmod(xxhash64(piece), {num_buckets_sql})")
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col(
        "count"
    )
    offsets = (
        bucketed.groupBy("length", "part")
        .count()
        .withColumn("earlier", offset)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("piece")
    )
    return (
        bucketed.withColumn("place", row_number)
        .join(F.broadcast(offsets), ["length", "part"])
        .selectExpr("length", "earlier + place - 1 AS rank", "piece")
    )
