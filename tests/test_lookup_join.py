"""Tests for joins on high-cardinality keys when the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from findling.operators.joins import lookup_join
from tests.helpers import LARGE_DATA_CONFIG, collect_column, settings_of, stages_of

NO_BROADCAST_CONFIG = LARGE_DATA_CONFIG | {"spark.findling.hotKeyRows": "1000"}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bucketed_join_handles_hot_null_duplicate_and_unmatched_keys(spark, how):
    keys = [7] * 20 + [None] * 8 + [1, 2, 2, 99]
    df = spark.createDataFrame([*enumerate(keys), (0, 7)], "row long, key int")
    lookup_rows = [(7, "a"), (7, "b"), (None, "c"), (2, None), (3, "d"), (2**40, "e")]
    lookup = spark.createDataFrame(lookup_rows, "key long, value string")
    with settings_of(spark, LARGE_DATA_CONFIG):
        actual = lookup_join(
            df, lookup, "key", how, salt_by="row", in_buckets=True
        ).collect()
    assert sorted(actual, key=repr) == sorted(
        df.join(lookup, "key", how).collect(), key=repr
    )


def test_hot_key_detection_does_not_shuffle_all_keys(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr("id AS row", "id AS key")
    with settings_of(spark, NO_BROADCAST_CONFIG), stages_of(spark) as stages:
        lookup_join(df, df.select("key"), "key", salt_by="row", in_buckets=True)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 1000


def test_bucketed_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(50_000).selectExpr("id AS row", "if(id % 2 = 0, 0, id) AS key")
    lookup = spark.range(50_000).toDF("key")
    with settings_of(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.shuffle.partitions": "16"}
    ):
        joined = lookup_join(df, lookup, "key", salt_by="row", in_buckets=True)
        partition_sizes = collect_column(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 10_000
