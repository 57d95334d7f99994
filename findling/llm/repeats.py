"""Find duplicate fingerprints in large datasets."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    find_runs,
    stable_argsort,
    split_text_batches,
)

_ENTRIES_PER_SHARD = 1_000_000

# The lowest bit of a shuffled fingerprint flags it as a duplicate within its source batch.
_DUPLICATE_FLAG = np.uint64(1)


def find_duplicate_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: Sequence[str],
    estimated_entries: int,
) -> DataFrame:
    """Return all entries with a duplicated ``fingerprint``, along with their integer ``columns``.

    ``extract_entries`` maps a batch of texts to 64-bit fingerprints and one array per column;
    ``estimated_entries`` is the approximate total entry count. Most fingerprints are unique, so
    they are shuffled as packed arrays and only duplicates are expanded into rows. Each batch sends
    one entry per fingerprint to that fingerprint's shard and distributes the rest round-robin, so
    a hot fingerprint does not cause skew.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(4 * parallelism, -(-estimated_entries // _ENTRIES_PER_SHARD))
    names = ["fingerprint", *columns]

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            fingerprints, *values = extract_entries(batch)
            flagged, shard = _addressed(fingerprints & ~_DUPLICATE_FLAG, num_shards)
            order = stable_argsort(shard << 32)
            starts, _ = find_runs(shard[order])
            offsets = np.append(starts, len(order))
            packed = [
                to_binary_array(v[order].astype(np.int64), offsets)
                for v in (flagged, *values)
            ]
            yield pa.record_batch(
                [shard[order[starts]].view(np.int64), *packed], ["shard", *names]
            )

    def select_duplicates(shard: pa.Table) -> pa.Table:
        flagged = to_byte_buffer(shard["fingerprint"])[0].view(np.uint64)
        fingerprints = flagged & ~_DUPLICATE_FLAG
        order = stable_argsort(fingerprints)
        _, counts = find_runs(fingerprints[order])
        is_duplicate = flagged != fingerprints
        is_duplicate[order[np.repeat(counts > 1, counts)]] = True
        values = [
            to_byte_buffer(shard[name])[0].view(np.int64)[is_duplicate]
            for name in columns
        ]
        return pa.table([fingerprints[is_duplicate].view(np.int64), *values], names)

    return (
        texts.mapInArrow(
            partition_entries,
            ", ".join(["shard long", *(f"{name} binary" for name in names)]),
        )
        .groupBy("shard")
        .applyInArrow(select_duplicates, ", ".join(f"{name} long" for name in names))
    )


def _addressed(
    fingerprints: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints with duplicates flagged, and the shard assigned to each."""
    order = stable_argsort(fingerprints)
    starts, counts = find_runs(fingerprints[order])
    flagged = fingerprints.copy()
    flagged[order[np.repeat(counts > 1, counts)]] |= _DUPLICATE_FLAG
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(starts, counts)
    return flagged, ((fingerprints >> 1) + occurrence) % np.uint64(num_shards)
