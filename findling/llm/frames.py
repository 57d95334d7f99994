"""DataFrame and Column helpers shared by several operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.llm.arrays import to_binary_array, slice_by_text_size
from findling.llm.scratch import stored
from findling.operators.joins import lookup_join
from findling.operators.sizing import measure

# Appending to an accumulator array copies it, so scans build their output in chunks of this size.
_SCAN_CHUNK_SIZE = 128

# Values per shuffled stripe of a partial sum, and the minimum number of reducer tasks.
_STRIPE_SIZE = 8192
_NUM_REDUCERS = 64


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate ``(id, value)`` rows, keeping the maximum value for each id.

    All rows with a null id are kept. Only the ids are shuffled unless there are duplicates.
    """
    id_col, value_col = df.columns
    id_counts = df.filter(F.col(id_col).isNotNull()).groupBy(id_col).count()
    duplicate_ids = measure(id_counts.filter("count > 1").select(id_col), stored)
    if not duplicate_ids.rows:
        return df
    unique_df = lookup_join(df, duplicate_ids, id_col, "anti", salt_by=value_col)
    duplicates_df = lookup_join(df, duplicate_ids, id_col, "semi", salt_by=value_col)
    return unique_df.unionByName(
        duplicates_df.groupBy(id_col).agg(F.max(value_col).alias(value_col))
    )


def with_derived_columns(
    df: DataFrame, text_col: Column, derive: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Add a column for each field ``derive`` returns per text, replacing any of the same name."""

    def derive_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [derive(texts[chunk]) for chunk in slice_by_text_size(texts)]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    derive_udf = F.arrow_udf(derive_batches, schema).asNondeterministic()
    field_names = derive_udf.returnType.names
    derived_df = df.withColumn(field_names[0], derive_udf(text_col))
    return derived_df.withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def most_frequent_filter(counts: DataFrame, limit: int) -> Column:
    """Return a predicate on ``count`` that keeps at most ``limit`` of the most frequent rows."""
    histogram = counts.groupBy(F.expr("length(bin(count)) AS bits")).count().collect()
    cumulative_rows = 0
    for bit_length, num_rows in sorted(histogram, reverse=True):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return F.col("count") >= 2**bit_length
    return F.lit(True)


def sum_across_partitions(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Sum the per-partition arrays that ``accumulate(array, batches)`` updates in place.

    Partial sums are split into stripes and reduced in a shuffle, so the amount collected to the
    driver is about one array, regardless of the number of partitions.
    """
    size = int(np.prod(shape))
    num_stripes = max(1, -(-size // _STRIPE_SIZE))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_stripes, _STRIPE_SIZE))
        accumulate(sums.reshape(-1)[:size].reshape(shape), batches)
        for stripe in np.flatnonzero(sums.any(axis=1)):
            yield _build_stripe_row(stripe, sums[stripe])

    def reduce_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_STRIPE_SIZE)
        for batch in batches:
            for values in batch["sums"]:
                sums += np.frombuffer(values.as_buffer())
        yield _build_stripe_row(batch["stripe"][0].as_py(), sums)

    schema = "stripe long, sums binary"
    reducer_id = F.spark_partition_id() % max(1, _NUM_REDUCERS // num_stripes)
    partials_df = df.mapInArrow(compute_partial_sums, schema).withColumn(
        "adder", reducer_id
    )
    total = np.zeros((num_stripes, _STRIPE_SIZE))
    for stripe, sums in (
        partials_df.groupBy("stripe", "adder")
        .applyInArrow(reduce_stripe, schema)
        .collect()
    ):
        total[stripe] += np.frombuffer(sums)
    return total.reshape(-1)[:size].reshape(shape)


def _build_stripe_row(stripe: int, sums: np.ndarray) -> pa.RecordBatch:
    values = to_binary_array(sums, np.array([0, _STRIPE_SIZE]))
    return pa.record_batch({"stripe": pa.array([stripe], pa.int64()), "sums": values})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan_array(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan: ``initial``, then the result of ``step(state, value)`` per element."""

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), value)))

    def scan_in_chunks(items: Column) -> Column:
        def append_chunk(chunks: Column, start: Column) -> Column:
            last_state = F.array(F.element_at(F.element_at(chunks, -1), -1))
            states = F.aggregate(
                F.slice(items, start, _SCAN_CHUNK_SIZE), last_state, append_state
            )
            return F.concat(chunks, F.array(F.slice(states, 2, _SCAN_CHUNK_SIZE)))

        chunk_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_CHUNK_SIZE))
        return F.flatten(
            F.aggregate(chunk_starts, F.array(F.array(initial)), append_chunk)
        )

    return let(values, scan_in_chunks)
