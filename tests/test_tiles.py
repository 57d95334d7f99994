"""Tests that search probes are shuffled once per group of nearby vector lists."""

import numpy as np
import pyarrow as pa

from findling.indexes.grouping import assign_list_groups
from findling.operators.blocks import score_lists_in_tiles
from tests.helpers import settings_of


def test_nearby_lists_are_grouped_within_capacity():
    rng = np.random.default_rng(0)
    cluster_ids = rng.permutation(np.repeat(np.arange(4), 10))
    centroids = np.eye(16)[cluster_ids] + rng.normal(0, 0.02, (40, 16))
    groups = assign_list_groups(centroids, np.full(40, 10), capacity=100)
    assert len(set(groups)) == len(set(zip(cluster_ids, groups, strict=True))) == 4
    assert (
        len(set(assign_list_groups(np.ones((5, 2)), np.full(5, 10), capacity=3))) == 5
    )


def test_probe_is_shuffled_once_per_list_group(spark):
    def count_rows(probes, batches):
        row_counts = [sum(map(len, batches))] * len(probes)
        yield from pa.table(
            {"request_id": probes["request_id"], "met": row_counts}
        ).to_batches()

    list_members = spark.range(12).selectExpr("id", "int(id % 4) AS list_id")
    probes = spark.range(50).selectExpr("id AS request_id", "array(0, 1, 2) AS lists")
    with settings_of(spark, {"spark.findling.tileRows": "5"}):
        schema = "request_id bigint, met bigint"
        result = score_lists_in_tiles(
            list_members, "array(0, 0, 0, 3)", probes, count_rows, schema
        )
    assert sorted(result.collect()) == [(request_id, 9) for request_id in range(50)]
