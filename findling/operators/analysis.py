"""Text analysis, postings and word counts for chunks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.functions.analysis import analyse_text
from findling.functions.text import tokenize
from findling.operators.shaping import get_ddl_schema
from findling.operators.sizing import spread


def with_analysed_text(chunks: DataFrame) -> DataFrame:
    """Add ``content_tsv`` if it is missing. Chunks read from a store already have it."""
    if "content_tsv" in chunks.columns:
        return chunks
    return chunks.withColumn("content_tsv", analyse_text("content"))


def postings(chunks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per chunk and ``lexeme``, with ``positions``, ``id`` and ``columns``."""
    entries = F.inline(F.map_entries("content_tsv")).alias("lexeme", "positions")
    return with_analysed_text(chunks).select("id", *columns, entries)


def partial_word_counts(chunks: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-batch ``occurrences`` and ``chunk_count`` for each lowercased ``word``.

    The partial aggregates are meant to be summed or sketched downstream. There are far fewer of
    them than tokens.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokenize(batch["content"])
            occurrences = (
                pa.Table.from_batches([batch.select(group_cols)])
                .append_column("chunk", pa.array(range(len(batch))))
                .take(tokens.text)
                .append_column(
                    "word", pa.array(tokens.vocabulary, pa.string()).take(tokens.word)
                )
            )
            counts = occurrences.group_by(
                [*group_cols, "word"], use_threads=False
            ).aggregate([("chunk", "count"), ("chunk", "count_distinct")])
            renamed = counts.rename_columns(
                [*group_cols, "word", "occurrences", "chunk_count"]
            )
            yield from renamed.to_batches()

    count_fields = ["word string", "occurrences bigint", "chunk_count bigint"]
    schema = ", ".join(
        [*(get_ddl_schema(chunks, [name]) for name in group_cols), *count_fields]
    )
    return spread(chunks.select("content", *group_cols)).mapInArrow(count_words, schema)
