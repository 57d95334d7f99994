"""Materialize intermediate tables in shared storage so they survive executor loss."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from findling.operators.sizing import SizedFrame, measure
from findling.session import create_removable_work_folder, create_work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table that lasts until the application ends."""
    return _materialize(frame, create_work_folder(frame.sparkSession))


class ScratchTables:
    """Context manager that tracks a job's temporary tables and deletes them on exit."""

    def __init__(self):
        self._tables: list[tuple[DataFrame, Callable[[], object]]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*(table for table, _ in self._tables))

    def keep(self, frame: DataFrame) -> DataFrame:
        work_dir, cleanup = create_removable_work_folder(frame.sparkSession)
        table = _materialize(frame, work_dir)
        self._tables.append((table, cleanup))
        return table

    def measure(self, frame: DataFrame, **metrics: str) -> SizedFrame:
        return measure(frame, self.keep, **metrics)

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given temporary tables without waiting for the context to exit."""
        for table, cleanup in self._tables:
            if any(table is other for other in tables):
                cleanup()


def _materialize(frame: DataFrame, work_dir: str) -> DataFrame:
    """Write to Parquet and read back, deleting the obsolete shuffle files to free disk space."""
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(f"{work_dir}/rows", compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(f"{work_dir}/rows")
