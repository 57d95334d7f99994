"""Tests that lookups read a small fraction of a multi-file store, according to scan metrics."""

import pytest
from pyspark.sql import functions as F

from findling.operators.sizing import measure
from findling.search.filters import lookup_file_chunks
from findling.search.patterns import normalize_patterns
from findling.search.requests import prepare_requests, with_chunk_columns
from findling.storage.store import ChunkStore
from tests.helpers import collect_column, get_query_plan

CHUNK_COUNT = 200_000
TARGET_IDS = range(7, CHUNK_COUNT, CHUNK_COUNT // 100)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a store where each chunk has a unique three-character word drawn from 60 ideographs."""
    store = ChunkStore(spark, str(tmp_path_factory.mktemp("large")))
    store.load(
        spark.range(CHUNK_COUNT, numPartitions=20).selectExpr(
            "id",
            f"concat({_word_sql('id')}, ' ', md5(string(id))) AS content",
            "string(id) AS content_hash",
            "sha2(string(id DIV 4), 256) AS file_hash",
            "concat(md5(string(id DIV 4)), '.md') AS source_file",
        )
    )
    store.compact()
    return store


def _word_sql(id_expr):
    alphabet = "".join(map(chr, range(0x4E00, 0x4E3C)))
    digits = (
        f"substr('{alphabet}', int({id_expr} DIV {60**power} % 60) + 1, 1)"
        for power in range(3)
    )
    return f"concat({', '.join(digits)})"


@pytest.fixture
def wanted(spark):
    ids = spark.range(TARGET_IDS.start, TARGET_IDS.stop, TARGET_IDS.step)
    return ids.withColumn("word", F.expr(_word_sql("id")))


def collect_ids_and_rows_scanned(df):
    def count_rows_scanned(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows_scanned(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows_scanned(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_rows_scanned(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sorted(collect_column(df, "id")), count_rows_scanned(
        df._jdf.queryExecution().executedPlan()
    )


def test_id_lookup_prunes_scan(large, wanted):
    ids, rows_scanned = collect_ids_and_rows_scanned(
        with_chunk_columns(wanted, large.chunks(), "content")
    )
    assert ids == list(TARGET_IDS) and 0 < rows_scanned < 0.15 * CHUNK_COUNT


@pytest.mark.parametrize("column", ["file_hash", "source_file"])
def test_file_lookup_prunes_scan(large, column):
    other_column = {"file_hash": "source_file", "source_file": "file_hash"}[column]
    chunk = large.chunks().filter("id = 8")
    request = chunk.selectExpr(
        "id AS call_id", column, f"string(NULL) AS {other_column}"
    )
    ids, rows_scanned = collect_ids_and_rows_scanned(
        lookup_file_chunks(large.chunks().drop("content_tsv"), request)
    )
    assert ids == [8, 9, 10, 11] and 0 < rows_scanned < 0.15 * CHUNK_COUNT


def test_rare_term_lookup_prunes_scan(large, wanted):
    large.postings.build(large.chunks())
    ids, rows_scanned = collect_ids_and_rows_scanned(
        large.postings.lookup(wanted.selectExpr("word AS lexeme"))
    )
    assert ids == list(TARGET_IDS) and 0 < rows_scanned < 0.15 * CHUNK_COUNT


def test_pattern_search_prunes_scan(large, wanted):
    large.trigrams.build(large.chunks())
    patterns = wanted.selectExpr(
        "id AS pattern_id", "word || '%' AS like_pattern", "false AS ignore_case"
    )
    ids, rows_scanned = collect_ids_and_rows_scanned(
        large.trigrams.search(large.chunks(), patterns)
    )
    assert ids == list(TARGET_IDS) and 0 < rows_scanned < 0.15 * CHUNK_COUNT
    trigrams = F.expr("array(left(like_pattern, 3))")
    measured_patterns = measure(
        normalize_patterns(patterns).withColumn("trigrams", trigrams)
    )
    ids, rows_scanned = collect_ids_and_rows_scanned(
        large.trigrams._candidates(measured_patterns)
    )
    assert ids == list(TARGET_IDS) and 0 < rows_scanned < 0.15 * CHUNK_COUNT


def test_metadata_lookup_prunes_scan(large):
    large.metadata.build(large.chunks())
    file_name = large.chunks().filter("id = 8").first().source_file
    ids, rows_scanned = collect_ids_and_rows_scanned(
        large.metadata.fetch(large.chunks(), "source_file", file_name)
    )
    assert ids == [8, 9, 10, 11] and 0 < rows_scanned < 0.01 * CHUNK_COUNT
    assert large.metadata.fetch(large.chunks(), "file_hash", file_name).count() == 0


def test_filters_are_pushed_down_when_all_requests_are_filtered(spark, large):
    requests = spark.range(2).selectExpr(
        "id AS request_id", "string(id) AS filter_category"
    )
    batch = prepare_requests(requests, needs_vector=False)
    assert "In(category, [0,1])" in get_query_plan(batch.within_reach(large.chunks()))
