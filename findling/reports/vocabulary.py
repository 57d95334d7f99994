"""Word and lexeme statistics for the chunk store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.functions.analysis import to_lexeme
from findling.operators.analysis import partial_word_counts
from findling.operators.joins import lookup_join
from findling.operators.sizing import measure, task_count

# Bounds on the number of chunks per task when joining or aggregating postings.
_MIN_CHUNKS_PER_TASK = 1000
_MAX_CHUNKS_PER_TASK = 20_000


def stem_dictionary(chunks: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``lexeme`` and ``occurrences``, excluding stop words."""
    return (
        partial_word_counts(chunks)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .select("word", to_lexeme("word").alias("lexeme"), "occurrences")
        .filter("lexeme IS NOT NULL")
    )


def lexeme_counts(postings: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count the chunks, occurrences and files for each lexeme in the postings.

    The partition count scales with the number of chunks, which bounds the (lexeme, file) pairs
    per task. File hashes are replaced with numeric surrogate keys for the shuffle.
    """
    chunk_keys = chunks.select("id", "file_hash")
    hashes = chunk_keys.select("file_hash").dropna().distinct()
    file_numbers = hashes.withColumn("file_number", F.monotonically_increasing_id())
    joined = lookup_join(chunk_keys, file_numbers, "file_hash", "left", salt_by="id")
    chunk_to_file = measure(joined.select("id", "file_number"))
    num_partitions = task_count(
        chunks.sparkSession,
        chunk_to_file.rows,
        _MIN_CHUNKS_PER_TASK,
        _MAX_CHUNKS_PER_TASK,
    )
    term_frequencies = postings.selectExpr(
        "lexeme", "id", "size(positions) AS occurrences"
    )
    if not chunk_to_file.fits_broadcast:
        term_frequencies = term_frequencies.repartition(num_partitions, "id")
    return (
        term_frequencies.join(chunk_to_file.for_join(), "id")
        .repartition(num_partitions, "lexeme", "file_number")
        .groupBy("lexeme", "file_number")
        .agg(
            F.expr("count(*) AS chunk_count"), F.expr("sum(occurrences) AS occurrences")
        )
        .groupBy("lexeme")
        .agg(
            F.expr("sum(chunk_count) AS chunk_count"),
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(file_number) AS file_count"),
        )
    )


def lexeme_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the lexemes whose chunk count differs between two snapshots of the postings."""
    return (
        before.selectExpr("lexeme", "false AS is_after")
        .union(after.selectExpr("lexeme", "true"))
        .groupBy("lexeme")
        .agg(
            F.expr("count_if(NOT is_after) AS chunks_before"),
            F.expr("count_if(is_after) AS chunks_after"),
        )
        .filter("chunks_before != chunks_after")
    )
