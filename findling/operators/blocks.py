"""Block nested-loop join of chunks and requests, as in distributed matrix multiplication.

Pairs are never materialized as rows. Within a task, a kernel evaluates a block of one side against
a block of the other and emits only the selected results.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import settings
from findling.operators.sizing import SizedFrame, measure, task_count

Kernel = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_TILE_KEYS = ["list_group", "row_part", "probe_part"]

# Stream several probe blocks through each tile to amortize the cost of shuffling its rows.
_PROBE_BLOCKS_PER_TILE = 8

# Bounds on the average number of rows and probes sorted per task.
_MIN_ROWS_PER_TASK = 512
_MAX_ROWS_PER_TASK = 16384


def score_blocks(
    rows: DataFrame, probes: SizedFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel(probes, row_batches)`` so that each probe-row pair is evaluated exactly once.

    Probes are broadcast when small enough, which avoids shuffling the rows. Otherwise both sides
    are partitioned into tiles of bounded size. The first column of each side must be its key.
    """
    if probes.fits_broadcast:
        return score_with_broadcast(rows, probes.frame.toArrow(), kernel, schema)
    single_group = {"list_group": F.lit(0)}
    return _score_tiles(
        rows.withColumns(single_group),
        probes.frame.withColumns(single_group),
        kernel,
        schema,
    )


def score_lists(
    read_lists: Callable[[list[int] | None], DataFrame],
    get_groups_sql: Callable[[], str],
    probes: SizedFrame,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like ``score_blocks``, but only score rows whose ``list_id`` is in the probe's ``lists``.

    ``read_lists`` returns the rows of the given lists, or all rows for ``None``. ``get_groups_sql``
    returns the ``groups_sql`` argument of ``score_lists_in_tiles``. The kernel is responsible for
    matching probes to rows by list.
    """
    if probes.fits_broadcast:
        probe_table = probes.frame.toArrow()
        list_ids = pc.unique(pc.list_flatten(probe_table["lists"])).to_pylist()
        return score_with_broadcast(read_lists(list_ids), probe_table, kernel, schema)
    return score_lists_in_tiles(
        read_lists(None), get_groups_sql(), probes.frame, kernel, schema
    )


def score_lists_in_tiles(
    rows: DataFrame, groups_sql: str, probes: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``score_lists``, for probe sets that are too large to broadcast or grow with the rows.

    ``groups_sql`` is a SQL array expression mapping each list to its group. A probe is shuffled
    once per group, regardless of how many of its lists are in that group. Both sides are read
    twice, the first time to count them.
    """
    return _score_tiles(
        rows.withColumn("list_group", F.expr(f"{groups_sql}[list_id]")),
        probes.withColumn(
            "list_group", F.explode(F.expr(probed_groups_sql(groups_sql, "lists")))
        ),
        kernel,
        schema,
        "row.list_id",
    )


def probed_groups_sql(groups_sql: str, lists_sql: str) -> str:
    """Return a SQL expression for the distinct groups of an array of list ids."""
    return f"array_distinct(transform({lists_sql}, probed -> {groups_sql}[probed]))"


def rows_per_tile(spark: SparkSession) -> int:
    """Return a tile's row capacity. Probes are streamed, so rows get both sides' memory budget."""
    return 2 * settings.tile_rows(spark)


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most ``max_rows`` rows to keep a kernel's working arrays small."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def score_with_broadcast(
    rows: DataFrame, probes: pa.Table, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast a probe table of bounded size and run the kernel on each partition of ``rows``."""
    if not probes.num_rows:
        rows = rows.limit(0)
    broadcast_probes = rows.sparkSession.sparkContext.broadcast(probes)
    return rows.mapInArrow(
        lambda batches: kernel(broadcast_probes.value, batches), schema
    )


def _score_tiles(
    rows: DataFrame, probes: DataFrame, kernel: Kernel, schema: str, *sort_cols: str
) -> DataFrame:
    """Score each ``list_group`` on a tile grid sized for that group, to handle skew."""
    spark = rows.sparkSession
    block_size = settings.tile_rows(spark)

    def count_partitions(df: DataFrame, side: str, size: int) -> DataFrame:
        return df.groupBy("list_group").agg(
            F.expr(f"count(*) AS {side}_count"),
            F.expr(f"ceil(count(*) / {size}) AS {side}_parts"),
        )

    grid = measure(
        count_partitions(rows, "row", rows_per_tile(spark)).join(
            count_partitions(probes, "probe", block_size * _PROBE_BLOCKS_PER_TILE),
            "list_group",
        ),
        copies="sum(row_count * probe_parts + probe_count * row_parts)",
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(grid.for_join(), "list_group").select(
            "list_group",
            F.struct(*df.drop("list_group").columns).alias(side),
            F.expr(f"pmod(xxhash64({df.columns[0]}), {side}_parts) AS {side}_part"),
            F.expr(
                f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part"
            ),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            _split_at_tile_boundaries(batches),
            lambda run: [run[key][0].as_py() for key in _TILE_KEYS],
        ):
            row_batches = []
            for run in slice_batches(runs, block_size):
                if run["is_probe"][0].as_py():
                    yield from kernel(
                        pa.Table.from_struct_array(run["probe"]), iter(row_batches)
                    )
                else:
                    row_batches.append(pa.RecordBatch.from_struct_array(run["row"]))

    num_partitions = task_count(
        spark, grid.metrics["copies"] or 0, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    return (
        assign_tiles(rows, "row", "probe")
        .unionByName(assign_tiles(probes, "probe", "row"), allowMissingColumns=True)
        .withColumn("is_probe", F.isnull("row"))
        .repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "is_probe", *sort_cols)
        .mapInArrow(score_partition, schema)
    )


def _split_at_tile_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever the tile key or ``is_probe`` changes."""
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[key]) for key in (*_TILE_KEYS, "is_probe")]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
