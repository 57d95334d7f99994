"""Joins that avoid shuffling the large side where possible, and salt hot keys otherwise."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling import settings
from findling.operators.sizing import (
    SizedFrame,
    broadcast_if_small,
    measure,
    source_bytes,
)

# Above one key per this many table bytes, predicate pushdown would skip almost no pages.
_BYTES_PER_KEY = 8 * 1024

# Maximum number of keys pushed down as an IN list, for Parquet's Bloom filters and dictionaries.
_MAX_IN_FILTER_KEYS = 4096

# For IN lists longer than this setting, Parquet checks only the min and max against page stats,
# so the keys are also pushed down as ranges: at most _MAX_RANGES, and one per _BYTES_PER_RANGE.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_RANGES = 256
_BYTES_PER_RANGE = 128 * 1024

# Salting a key bucket replicates about one lookup row per this many salted rows.
_ROWS_PER_REPEAT = 10


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    in_buckets: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates any key skew in ``df``.

    The lookup is broadcast if its measured size allows. Otherwise the keys of ``df`` are counted,
    each hot key is salted by the ``salt_by`` column, and its lookup rows are replicated per salt.

    Counting high-cardinality keys shuffles almost as much as the join. With ``in_buckets``, keys
    are counted and salted by hash bucket instead, so each task sends one count per bucket.
    """
    on = [on] if isinstance(on, str) else list(on)
    sized_lookup = lookup if isinstance(lookup, SizedFrame) else measure(lookup)
    if sized_lookup.fits_broadcast:
        return df.join(sized_lookup.for_join(), on, how)

    rows_per_salt = settings.hot_key_rows(df.sparkSession)
    lookup, group_keys, temp_columns = sized_lookup.frame, on, ["salts"]
    if in_buckets:
        # Cast to the lookup's key types, since equal values of different types hash differently.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(lookup.schema[key].dataType) for key in on)
        )
        bucket = F.pmod(
            key_hash, F.lit(1 + sized_lookup.rows * _ROWS_PER_REPEAT // rows_per_salt)
        )
        df, lookup = df.withColumn("bucket", bucket), lookup.withColumn(
            "bucket", bucket
        )
        group_keys = ["bucket"]
        temp_columns = ["salts", "bucket"]
    salt_counts = df.groupBy(*group_keys).agg(
        F.expr(f"ceil(count(*) / {rows_per_salt}) AS salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("salts > 1"))
    salt_hash = f"xxhash64({salt_by})"
    # Rows with a null join key match nothing, so they can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salted = df.join(hot_keys, group_keys, "left").withColumn(
        "salt",
        F.expr(
            f"if({has_null_key}, {salt_hash}, pmod({salt_hash}, coalesce(salts, 1)))"
        ),
    )
    replicated = lookup.join(hot_keys, group_keys, "left").withColumn(
        "salt", F.expr("explode(sequence(0L, coalesce(salts, 1) - 1))")
    )
    joined = salted.drop(*temp_columns).join(
        replicated.drop(*temp_columns).hint("merge"), [*on, "salt"], how
    )
    return joined.drop("salt")


def prefilter_by_keys(table: DataFrame, lookup_keys: SizedFrame) -> DataFrame:
    """Filter a large table to the rows matching a small batch of keys, before any shuffle.

    If the keys are too large to broadcast, the table is returned unchanged, so no work is added.
    """
    if not lookup_keys.fits_broadcast:
        return table
    return push_down_key_filter(table, lookup_keys).join(
        lookup_keys.for_join(), lookup_keys.frame.columns, "semi"
    )


def push_down_key_filter(table: DataFrame, lookup_keys: SizedFrame) -> DataFrame:
    """Push a filter on the first column of ``lookup_keys`` down to Parquet for page skipping.

    Keys must be numbers or strings. Non-matching rows may remain, so a join must follow.
    """
    column = lookup_keys.frame.columns[0]
    sized_keys = lookup_keys.select(column)
    table_bytes = source_bytes(table)
    in_threshold = int(table.sparkSession.conf.get(_IN_FILTER_THRESHOLD_CONF))
    if not sized_keys.fits_broadcast or sized_keys.rows > max(
        in_threshold, table_bytes // _BYTES_PER_KEY
    ):
        return table
    keys = pc.unique(sized_keys.frame.toArrow()[column]).drop_null().sort().to_pylist()
    if len(keys) <= _MAX_IN_FILTER_KEYS:
        table = table.filter(
            f"{column} IN ({', '.join(map(_to_sql_literal, keys))})"
            if keys
            else "false"
        )
    if len(keys) > in_threshold:
        num_ranges = min(len(keys), _MAX_RANGES, 1 + table_bytes // _BYTES_PER_RANGE)
        predicates = [
            f"{column} >= {_to_sql_literal(low)} AND {column} <= {_to_sql_literal(high)}"
            for low, high in _build_key_ranges(keys, num_ranges)
        ]
        table = table.filter(" OR ".join(predicates))
    return table


def _build_key_ranges(keys: list, num_ranges: int) -> list[tuple]:
    """Split sorted keys into inclusive ranges: numbers at the widest gaps, strings evenly."""
    if isinstance(keys[0], str):
        split_points = [len(keys) * i // num_ranges for i in range(1, num_ranges)]
    else:
        split_points = sorted(
            np.argsort(-np.diff(np.array(keys, float)))[: num_ranges - 1] + 1
        )
    return [
        (keys[start], keys[end - 1])
        for start, end in pairwise([0, *split_points, len(keys)])
    ]


def _to_sql_literal(key: int | str) -> str:
    """Format a key as an SQL literal, hex-encoding strings to avoid escaping.

    Sending thousands of keys to the JVM is much faster as SQL text.
    """
    return f"string(X'{key.encode().hex()}')" if isinstance(key, str) else str(key)


def filter_existing_rows(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` exist in ``table``. ``df`` must have no hot keys."""
    return _join_stored_keys(df, table, list(keys), "semi")


def filter_new_rows(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` do not exist in ``table``. ``df`` must have no hot keys."""
    return _join_stored_keys(df, table, list(keys), "anti")


def filter_new_by_unique_key(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Like ``filter_new_rows``, for keys that are unique in ``table`` and need no deduplication."""
    if _is_small(table):
        return df.join(table.select(*keys), list(keys), "anti")
    return filter_new_rows(df, table, *keys)


def _is_small(table: DataFrame) -> bool:
    return source_bytes(table) <= settings.small_table_bytes(table.sparkSession)


def _join_stored_keys(
    df: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Semi or anti join ``df`` against the distinct keys of ``table``.

    A large table is prefiltered by broadcasting the keys of a small batch, so checking a few
    thousand keys never shuffles billions of rows.
    """
    table = table.select(*keys)
    if _is_small(table):
        return df.join(table.distinct(), keys, how)
    batch = measure(df)
    lookup_keys = batch.select(*keys)
    matched_keys = lookup_keys.derive(prefilter_by_keys(table, lookup_keys).distinct())
    return batch.frame.join(matched_keys.for_join(), keys, how)
