"""Per-group vector centroids, for groups of any size and number."""

from collections.abc import Hashable, Iterable, Iterator
from itertools import groupby, islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.operators.shaping import get_ddl_schema

# Schema of the columns after ``group`` in the output of ``VectorSums``.
SUM_COLUMNS = "total binary, members bigint, marked bigint"

_MAX_GROUPS_IN_MEMORY = 8192


class VectorSums:
    """Task-local aggregates per ``group``: vector ``total``, ``members`` and ``marked`` counts."""

    def __init__(self):
        self._sums: dict[Hashable, list] = {}

    def add(
        self,
        groups: Iterable,
        vectors: Iterable[np.ndarray],
        flags: Iterable[bool] = (),
    ) -> Iterator[pa.RecordBatch]:
        """Add vectors to their groups, flushing the partial sums if too many groups are buffered."""
        for group, vector, is_marked in zip_longest(
            groups, vectors, flags, fillvalue=False
        ):
            acc = self._sums.setdefault(group, [0.0, 0, 0])
            acc[0] += vector
            acc[1] += 1
            acc[2] += int(is_marked)
        if len(self._sums) > _MAX_GROUPS_IN_MEMORY:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        rows = [
            {
                "group": group,
                "total": total.tobytes(),
                "members": num_members,
                "marked": num_marked,
            }
            for group, (total, num_members, num_marked) in self._sums.items()
        ]
        self._sums.clear()
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def compute_centroids(partial_sums: DataFrame) -> DataFrame:
    """Merge per-task ``VectorSums`` into one row per ``group``, with its packed ``centre``.

    Only the partial sums are shuffled. They are sorted by group and merged in a streaming pass.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        centroids = (
            _merge_partial_sums(group, partials)
            for group, partials in groupby(rows, lambda row: row["group"])
        )
        while output_rows := list(islice(centroids, _MAX_GROUPS_IN_MEMORY)):
            yield pa.RecordBatch.from_pylist(output_rows)

    schema = f"{get_ddl_schema(partial_sums, ['group'])}, centre binary, members bigint, marked bigint"
    return (
        partial_sums.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(merge_partition, schema)
    )


def _merge_partial_sums(group: Hashable, partials: Iterator[dict]) -> dict:
    total, num_members, num_marked = 0.0, 0, 0
    for partial in partials:
        total += np.frombuffer(partial["total"])
        num_members += partial["members"]
        num_marked += partial["marked"]
    centroid = (total / num_members).astype("<f4").tobytes()
    return {
        "group": group,
        "centre": centroid,
        "members": num_members,
        "marked": num_marked,
    }
