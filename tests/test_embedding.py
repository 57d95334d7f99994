"""Tests for embedding prefixes, batching, concurrency, validation and the model server client."""

import io
import json
import urllib.request
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from findling.models.served import ServedModel
from findling.operators.embedding import Embedder
from tests.helpers import collect_column, frame, settings_of

# Dummy endpoint; the tests never connect to it.
URL = "http://models.invalid/api/embed"


@pytest.fixture
def three_dimensions(spark):
    with settings_of(spark, {"spark.findling.dimension": "3"}):
        yield


def test_batch_size_and_concurrency_are_bounded(spark, three_dimensions):
    def fake_model(texts):
        task_id = TaskContext.get().partitionId()
        return [
            [int(text.removeprefix("search_document: ")), len(texts), task_id]
            for text in texts
        ]

    chunks_df = spark.range(0, 100, numPartitions=8).selectExpr("string(id) AS content")
    rows = (
        Embedder(fake_model, batch_size=5, concurrency=2)
        .embed_chunks(chunks_df)
        .collect()
    )
    assert len(rows) == 100 and all(
        row.embedding[0] == int(row.content) for row in rows
    )
    assert max(row.embedding[1] for row in rows) == 5
    assert {row.embedding[2] for row in rows} == {0, 1}


def test_concurrency_limit_applies_only_to_inference_stage(spark, three_dimensions):
    chunks_df = spark.range(0, 100, numPartitions=8).selectExpr(
        "string(id) AS content", "spark_partition_id() AS before"
    )
    embedder = Embedder(
        lambda texts: [[TaskContext.get().partitionId()] * 3] * len(texts), 5, 1
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        embedded_df = embedder.embed_chunks(chunks_df)
        rows = embedded_df.selectExpr("*", "spark_partition_id() AS after").collect()
    stages = zip(
        *((row.before, row.embedding[0], row.after) for row in rows), strict=True
    )
    assert [len(set(partition_ids)) for partition_ids in stages] == [8, 1, 4]


def test_queries_use_search_query_prefix(spark, three_dimensions):
    embedder = Embedder(
        lambda texts: [[text == "search_query: ", len(text), 0] for text in texts]
    )
    queries_df = frame(spark, "search_text string", [{"search_text": ""}, {}])
    assert collect_column(embedder.embed_queries(queries_df), "query_embedding") == [
        [1, 14, 0],
        None,
    ]


@pytest.mark.parametrize(
    "answer", [[], [[1, 2]], [[1, 2, float("nan")]], [[1, 2, None]], [None]]
)
def test_invalid_vector_fails_job(spark, three_dimensions, answer):
    embedded_df = Embedder(lambda _: answer).embed_chunks(
        spark.sql("SELECT 'Text' AS content")
    )
    with pytest.raises(PythonException, match="3 finite numbers"):
        embedded_df.collect()


def test_served_model_posts_json(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_method()) == (URL, "POST")
        assert json.loads(request.data) == {"model": "klein", "input": ["a", "b"]}
        response = {
            "data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]
        }
        return io.StringIO(json.dumps(response))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert ServedModel(URL, "klein")(["a", "b"]) == [[1], [2]]


def make_flaky_model(*errors):
    pending_errors = list(errors)

    def transport(url, body, timeout):
        if pending_errors:
            raise pending_errors.pop(0)
        return {"embeddings": [[1.0]]}

    return ServedModel(URL, retries=2, first_backoff=0, transport=transport)


def status(code):
    return HTTPError(URL, code, "", {}, None)


def test_served_model_retries_transient_errors():
    assert make_flaky_model(status(503), URLError("refused"))(["a"]) == [[1.0]]


@pytest.mark.parametrize("codes", [[404], [503, 429, 503]])
def test_served_model_raises_on_permanent_error_or_exhausted_retries(codes):
    with pytest.raises(HTTPError):
        make_flaky_model(*map(status, codes))(["a"])


def test_served_model_distinguishes_rejected_input_from_server_failure():
    with pytest.raises(ValueError, match="refused"):
        make_flaky_model(status(413))(["a"])
    with pytest.raises(ConnectionError, match="without vectors"):
        ServedModel(URL, transport=lambda *_: {"error": "no such model"})(["a"])


def test_served_model_falls_back_to_single_text_requests():
    model = ServedModel(
        URL, transport=lambda url, body, _: {"embedding": [len(body["input"][0])]}
    )
    assert model(["a", "bb"]) == [[1], [2]]
