"""Streaming sources with explicit schemas."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from findling.session import create_work_folder


def watch_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: StructType | str, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as roughly ``num_batches`` micro-batches, to backfill from a log.

    Micro-batches read whole files, so a table with too few is first repartitioned into a copy.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = f"{create_work_folder(spark)}/replay"
        num_files = num_batches * max(df.rdd.getNumPartitions(), 1)
        df.repartition(num_files).write.parquet(path)
    return watch_table(spark, path, schema, math.ceil(num_files / num_batches))
