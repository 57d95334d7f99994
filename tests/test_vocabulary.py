"""Tests for the index's lexeme frequency report."""

import pytest

from findling.reports.vocabulary import lexeme_counts
from tests.helpers import LARGE_DATA_CONFIG, get_query_plan, settings_of


@pytest.mark.parametrize("profile", [{}, LARGE_DATA_CONFIG])
def test_lexeme_counts_scales_partitions_with_chunk_count(spark, profile):
    chunks = spark.range(220_000).selectExpr(
        "id", "string(nullif(id % 4, 0)) AS file_hash"
    )
    postings = chunks.filter("id < 100").selectExpr(
        "'a' AS lexeme", "id", "array(1, 2) positions"
    )
    with settings_of(spark, profile):
        counts = lexeme_counts(postings, chunks)
        assert ", 11), REPARTITION_BY_NUM" in get_query_plan(counts)
        assert counts.collect() == [("a", 100, 200, 3)]
