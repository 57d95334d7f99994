"""Tests for data skew, long graph chains and the query plan properties needed at scale."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from findling.operators.chunking import Chunking
from findling.operators.components import connected_components
from findling.operators.joins import lookup_join
from findling.operators.recutting import chunk_sections
from findling.operators.shaping import top_n_per_group
from findling.operators.sizing import measure
from findling.queries.workspace import read_chunks_and_requests
from findling.search.fulltext import fulltext_hits, fulltext_search
from findling.search.requests import create_single_request, prepare_requests
from findling.search.semantic import semantic_hits
from tests.brute_force import rules
from tests.brute_force.data import group_rows, values
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    frame,
    get_query_plan,
    collect_rows,
    settings_of,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    return spark.range(300).selectExpr("id", "array(0, NULL, id)[int(id % 3)] AS key")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(100).selectExpr("id DIV 2 AS key", "id AS value")
    with settings_of(spark, LARGE_DATA_CONFIG):
        salted = lookup_join(skewed, lookup, "key", how, salt_by="id")
        rows = collect_rows(salted.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        rows, collect_rows(skewed.join(lookup, "key", how)), salted.columns
    )
    hot_key_rows = max(group_rows(rows, "key").values(), key=len)
    assert len(values(hot_key_rows, "task")) == 4


def test_broadcast_decision_uses_uncompressed_size(spark):
    compressible = measure(
        spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS texts")
    )
    with settings_of(spark, {"spark.findling.broadcastBytes": "5000"}):
        assert not compressible.fits_broadcast
        assert compressible.select("id").fits_broadcast


def test_top_n_uses_two_stages_for_large_limits(spark, skewed):
    single_stage = top_n_per_group(skewed, "key", [F.desc("id")], 5)
    with settings_of(spark, LARGE_DATA_CONFIG):
        two_stage = top_n_per_group(skewed, "key", [F.desc("id")], 5)
        assert get_query_plan(two_stage).count("Exchange") == 2
        assert_same_rows(
            collect_rows(two_stage), collect_rows(single_stage), single_stage.columns
        )


@pytest.mark.parametrize(("size", "overlap", "block_length"), [(12, 5, 30), (7, 0, 7)])
def test_blockwise_chunking_matches_sequential_chunking(
    spark, size, overlap, block_length
):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("aab. !\n🔧", k=length)) for length in range(0, 400, 3)
    ]
    texts += ["x" * 300, " " * 100, " " * 100 + "x" + " " * 100]
    rows = []
    for file_id, text in enumerate(texts):
        bounds = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=file_id % 9)),
            len(text),
        ]
        rows += [
            {"file_hash": str(file_id), "chunk_index": index, "text": text[start:stop]}
            | ({} if index else {"metadata": {"source_file": f"{file_id}.md"}})
            for index, (start, stop) in enumerate(pairwise(bounds))
        ]
    schema = "file_hash string, chunk_index int, text string, metadata struct<source_file: string>"
    chunks = chunk_sections(
        frame(spark, schema, rows), Chunking(size, overlap), block_length
    )
    expected = [
        chunk | {"file_hash": str(file_id), "source_file": f"{file_id}.md"}
        for file_id, text in enumerate(texts)
        for chunk in rules.cut(text, size, overlap)
    ]
    assert_same_rows(collect_rows(chunks), expected, chunks.columns)


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    edge_pairs = [(f"chain {n:04}", f"chain {n + 1:04}") for n in range(300)]
    edge_pairs += [("star", f"star {n}") for n in range(150)] + [
        ("pair a", "pair b")
    ] * 2
    random.Random(0).shuffle(edge_pairs)
    edges = frame(
        spark, "a string, b string", [{"a": a, "b": b} for a, b in edge_pairs]
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = group_rows(
            collect_rows(connected_components(edges)), "component"
        ).values()
    actual = sorted(
        (len(nodes), {row["node"][:4] for row in nodes}) for nodes in components
    )
    assert actual == [(2, {"pair"}), (151, {"star"}), (301, {"chai"})]


@pytest.mark.parametrize(
    ("search", "unread"), [(semantic_hits, "content:"), (fulltext_hits, "embedding:")]
)
def test_search_shuffles_only_top_hits_per_partition(spark, odd_dir, search, unread):
    chunks, requests = read_chunks_and_requests(spark, odd_dir)
    plan = get_query_plan(
        search(chunks, prepare_requests(requests.filter("result_limit <= 50")))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Partial") > plan.index("Exchange hashpartitioning")
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert unread not in plan
    assert plan.count("analyse(content") <= 1


@pytest.mark.parametrize("search", [semantic_hits, fulltext_hits])
def test_filter_shared_by_all_requests_is_pushed_down(spark, odd_dir, search):
    chunks, _ = read_chunks_and_requests(spark, odd_dir)
    request = create_single_request(
        spark, "Kabel", [1.0] * 1024, filter_category="netz"
    )
    assert "EqualTo(category,netz)" in get_query_plan(
        search(chunks, prepare_requests(request))
    )


def test_single_search_fetches_hits_with_predicate_pushdown(spark, odd_dir):
    chunks, _ = read_chunks_and_requests(spark, odd_dir)
    assert "In(id, [" in get_query_plan(
        fulltext_search(chunks, create_single_request(spark, "Kabel"))
    )
