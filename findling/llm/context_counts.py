"""Next-symbol counts per corpus context. Frequent contexts are broadcast; the rest are joined."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm.context_mixing import (
    LINE_DTYPE,
    LINE_SLOTS,
    last_byte_nibbles,
    compute_line_keys,
)
from findling.llm.frames import most_frequent_filter
from findling.llm.scratch import stored
from findling.operators.sizing import measure

_WINDOWS_PER_SHARD = 200_000


@dataclass(frozen=True)
class ContextCounts:
    """An in-memory table of the most frequent count lines, and a DataFrame of the rest, if any."""

    common: np.ndarray
    rare: DataFrame | None

    def by_share(
        self,
        windows: DataFrame,
        num_windows: int,
        func: Callable[[np.ndarray, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shard distinct windows by ``key`` and apply ``func`` to each shard with its count lines."""
        common_broadcast = windows.sparkSession.sparkContext.broadcast(self.common)
        num_shards = 1 + num_windows // _WINDOWS_PER_SHARD
        sharded = windows.withColumn(
            "share", F.pmod(F.xxhash64("key"), F.lit(num_shards))
        )
        if self.rare is None:
            return sharded.groupBy("share").applyInArrow(
                lambda shard: func(common_broadcast.value, shard), schema
            )

        def find_missing_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = pd.Index(common_broadcast.value["line"].copy())
            for batch in batches:
                line_keys = compute_line_keys(batch["key"].to_numpy())
                missing = np.nonzero(
                    index.get_indexer(line_keys.ravel()).reshape(line_keys.shape) < 0
                )
                shard_ids = batch["share"].to_numpy()[missing[0]]
                yield pa.record_batch({"share": shard_ids, "line": line_keys[missing]})

        def process_shard(shard: pa.Table, rare_lines: pa.Table) -> pa.Table:
            return func(
                np.concatenate([common_broadcast.value, _table(rare_lines)]), shard
            )

        missing_keys = sharded.mapInArrow(
            find_missing_keys, "share long, line long"
        ).distinct()
        rare_by_shard = missing_keys.join(self.rare.hint("merge"), "line").groupBy(
            "share"
        )
        return (
            sharded.groupBy("share")
            .cogroup(rare_by_shard)
            .applyInArrow(process_shard, schema)
        )


def count_contexts(
    windows: DataFrame, num_windows: int, table_slots: int
) -> ContextCounts:
    """Aggregate distinct windows, given as ``(key, count)`` rows, into count lines."""

    def emit_slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            counts = batch["count"].to_numpy()
            slots = (
                LINE_SLOTS * compute_line_keys(keys)
                + last_byte_nibbles(keys)[..., None]
            )
            counts = np.broadcast_to(counts[:, None, None], slots.shape)
            yield pa.record_batch({"slot": slots.ravel(), "count": counts.ravel()})

    sum_exprs = (
        f"float(sum(if(slot % {LINE_SLOTS} = {nibble}, count, 0)))"
        for nibble in range(LINE_SLOTS)
    )
    lines = measure(
        windows.repartition(1 + num_windows // _WINDOWS_PER_SHARD)
        .mapInArrow(emit_slot_counts, "slot long, count long")
        .groupBy(F.expr(f"slot div {LINE_SLOTS} AS line"))
        .agg(
            F.expr(f"array({', '.join(sum_exprs)}) AS counts"),
            F.sum("count").alias("count"),
        ),
        stored,
    )
    is_common = most_frequent_filter(lines.frame, table_slots // LINE_SLOTS)
    common = _table(lines.frame.where(is_common).toArrow().sort_by("line"))
    rare = lines.frame.where(~is_common).drop("count")
    return ContextCounts(common, rare if len(common) < lines.rows else None)


def _table(lines: pa.Table) -> np.ndarray:
    table = np.empty(len(lines), LINE_DTYPE)
    if len(lines):
        table["line"] = lines["line"].to_numpy()
        counts = lines["counts"].combine_chunks().flatten()
        table["counts"] = counts.to_numpy().reshape(-1, LINE_SLOTS)
    return table
