"""Materialize and measure intermediate results, so broadcasts rely on sizes, not estimates."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from findling import settings
from findling.session import ensure_checkpoint_folder, create_work_folder

# Per-row overhead in a broadcast hash table, in addition to the values.
_ROW_OVERHEAD_BYTES = 32

# Spark's minimum file split size, and the smallest partition worth a separate task.
_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARTITION_BYTES = 512 * 1024


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to re-read, with guaranteed upper bounds on its size."""

    frame: DataFrame
    rows: int
    column_bytes: dict[str, int]
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        total_bytes = self.rows * _ROW_OVERHEAD_BYTES + sum(self.column_bytes.values())
        return total_bytes <= settings.broadcast_bytes(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or a sort-merge hint otherwise."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def select(self, *columns: str) -> Self:
        """Select a subset of the measured columns and reduce the size bounds to match."""
        sizes = {name: self.column_bytes[name] for name in columns}
        return replace(self, frame=self.frame.select(*columns), column_bytes=sizes)

    def derive(self, frame: DataFrame, **added_bytes: int) -> Self:
        """Reuse the bounds for a DataFrame with no more rows, adding the sizes of new columns."""
        return replace(self, frame=frame, column_bytes=self.column_bytes | added_bytes)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    ensure_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for the state of an iterative algorithm.

    A checkpoint inherits its plan's size estimate, whose digit count multiplies with each round of
    joins until planning takes longer than execution. A written table reports its actual size.
    """
    path = f"{create_work_folder(frame.sparkSession)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def observe_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that are computed during the first action on the returned DataFrame."""
    observation = Observation()
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return frame.observe(observation, *columns), observation


def measure(
    frame: DataFrame,
    materializer: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: str,
) -> SizedFrame:
    """Materialize a DataFrame, computing its size and SQL aggregate ``metrics`` in one pass."""
    size_aggregates = {
        f"bytes_{field.name}": f"sum({_bytes_sql(f'`{field.name}`', field.dataType)})"
        for field in frame.schema
    }
    observed, observation = observe_metrics(
        frame, rows="count(*)", **size_aggregates, **metrics
    )
    materialized = materializer(observed)
    results = observation.get
    return SizedFrame(
        frame=materialized,
        rows=results["rows"],
        column_bytes={name: results[f"bytes_{name}"] or 0 for name in frame.columns},
        metrics={name: results[name] for name in metrics},
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Measure a join side and hint a broadcast if it is small enough, or a shuffle otherwise.

    Adaptive query execution would only decide this after shuffling the large side as well.
    """
    return measure(frame).for_join()


def total_bytes_sql(frame: DataFrame) -> str:
    """Build an SQL aggregate for a DataFrame's size, as ``SizedFrame.fits_broadcast`` counts it."""
    row_bytes_sql = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return f"sum({_ROW_OVERHEAD_BYTES} + {row_bytes_sql})"


def source_bytes(frame: DataFrame, files_only: bool = False) -> int:
    """Return Spark's input size estimate. Useful for tuning, but not a safe broadcast bound."""
    jvm_leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [jvm_leaves.apply(i) for i in range(jvm_leaves.size())]
    sources = [
        leaf
        for leaf in leaves
        if not files_only or leaf.nodeName() == "LogicalRelation"
    ]
    return sum(int(str(leaf.computeStats().sizeInBytes())) for leaf in sources)


def spread(frame: DataFrame) -> DataFrame:
    """Repartition small input across cores before expensive work. Larger input is already split."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    input_bytes = source_bytes(frame)
    num_partitions = min(cores, input_bytes // _MIN_PARTITION_BYTES)
    return (
        frame.repartition(num_partitions)
        if num_partitions >= 2 * (1 + input_bytes // _SPLIT_BYTES)
        else frame
    )


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count that uses every core, within ``min_rows`` to ``max_rows`` per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // min_rows)
    return max(1, parallelism, math.ceil(row_count / max_rows))


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for an upper bound on the in-memory size of one value, including null flags."""
    match data_type:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({expr}), 0)"
        case ArrayType(elementType=FloatType() | IntegerType()):
            return f"24L + 5L * coalesce(array_size({expr}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24L + 9L * coalesce(array_size({expr}), 0)"
        case ArrayType(elementType=element_type):
            merge_sql = f"(total, item) -> total + {_bytes_sql('item', element_type)}"
            return f"24L + coalesce(aggregate({expr}, 0L, {merge_sql}), 0)"
        case MapType(keyType=key_type, valueType=value_type):
            key_bytes_sql = _bytes_sql(f"map_keys({expr})", ArrayType(key_type))
            return f"{key_bytes_sql} + {_bytes_sql(f'map_values({expr})', ArrayType(value_type))}"
        case StructType():
            return " + ".join(
                _bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
            )
    return "8L"
