"""Test that index lookups match a full scan, including after the store is modified."""

import math

import numpy as np
import pytest

from findling import schemas
from findling.indexes.base import IndexNotBuiltError
from findling.indexes.clustering import ClusteringOptions, ConvergenceError
from findling.indexes.postings import PostingsIndex
from findling.operators.analysis import postings
from findling.plans.upkeep import delete_files
from findling.queries.workspace import create_warehouse
from findling.search.fulltext import fulltext_hits
from findling.search.patterns import pattern_search
from findling.search.requests import prepare_requests
from findling.search.semantic import semantic_hits
from findling.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    frame,
    collect_rows,
    settings_of,
)


@pytest.fixture(scope="module")
def requests(spark, odd_dir):
    return read_table(spark, odd_dir, "search_requests")


def assert_dataframes_equal(actual_df, expected_df):
    expected_rows = collect_rows(expected_df)
    assert expected_rows
    assert_same_rows(collect_rows(actual_df), expected_rows, expected_df.columns)


def test_clustering_converges_when_initialized_from_sample(spark, store):
    two_cluster_expr = "array(cos(id % 2 * 3 + id / 9e3), sin(id / 9e3)) AS embedding"
    chunks_df = spark.range(3000).selectExpr("id", two_cluster_expr)
    with settings_of(spark, {"spark.findling.dimension": "2"}):
        store.vectors.build(chunks_df, lists=2)
    grouped = (
        store.vectors.members()
        .selectExpr("id % 2 AS fan", "list_id")
        .groupBy("fan", "list_id")
    )
    assert collect_column(grouped.count(), "count") == [1500, 1500]
    assert store.vectors.members([0]).count() == 1500


def test_build_fails_on_memory_limit_or_non_convergence(spark, store):
    chunks_df = spark.range(100).selectExpr(
        "id", "array(cos(id), sin(id)) AS embedding"
    )
    with settings_of(
        spark, {"spark.findling.dimension": "2", "spark.findling.centreBytes": "79"}
    ):
        with pytest.raises(ValueError, match="10 lists"):
            store.vectors.build(chunks_df)
        with pytest.raises(ConvergenceError):
            store.vectors.build(
                chunks_df, lists=9, effort=ClusteringOptions(max_passes=1)
            )
    assert not store.vectors.exists()


def test_default_settings_maintain_recall_on_random_vectors(spark, store):
    vectors = np.random.default_rng(0).normal(size=(2550, 64)).tolist()
    rows = [
        {"id": i, "request_id": i, "embedding": vector, "query_embedding": vector}
        for i, vector in enumerate(vectors)
    ]
    chunks_df = frame(spark, schemas.DOCUMENT_CHUNKS, rows[50:])
    with settings_of(spark, {"spark.findling.dimension": "64"}):
        store.vectors.build(chunks_df)
        batch = prepare_requests(frame(spark, schemas.SEARCH_REQUESTS, rows[:50]))
        exact_df = semantic_hits(chunks_df, batch)
        approx_df = store.vectors.hits(batch)
    assert (
        approx_df.join(exact_df, ["request_id", "id"]).count()
        >= 0.9 * exact_df.count()
        > 0
    )


def test_rebuild_replaces_existing_index(spark):
    index = PostingsIndex(create_warehouse(spark))
    with pytest.raises(IndexNotBuiltError):
        index.postings()
    for content in ("Haus", "Tor"):
        index.build(
            spark.sql(f"SELECT 1L AS id, '{content}' AS content, 'bau' AS category")
        )
        assert collect_column(index.postings(), "lexeme") == [content.lower()]
        index.remove(spark.range(2))
