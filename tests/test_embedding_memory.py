"""Test that embedding a large batch keeps only one copy of its vectors in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from findling.operators.analysis import with_analysed_text
from findling.operators.embedding import Embedder, _call_with_bisection, _embed_column
from tests.helpers import get_query_plan


def test_vectors_of_distinct_texts_are_not_copied():
    texts = pa.array(map(str, range(2000)))
    baseline_bytes = pa.total_allocated_bytes()
    vectors = _embed_column(
        texts, "", lambda batch: np.array(batch, float)[:, None], 512, 1024
    )
    assert pa.total_allocated_bytes() - baseline_bytes < vectors.nbytes / 10
    assert [vector[0].as_py() for vector in vectors] == list(range(2000))


def test_analysis_and_embedding_share_python_worker(spark):
    content_expr = (
        "if(id % 1000 = 7, NULL, concat('Die Häuser ', id % 2500)) AS content"
    )
    chunks_df = spark.range(0, 3000, 1, 1).selectExpr("id", content_expr)
    fused_df = Embedder().embed_chunks(chunks_df, analyse=True)
    assert get_query_plan(fused_df).count("ArrowEvalPython") == 1
    assert (
        fused_df.collect()
        == Embedder().embed_chunks(with_analysed_text(chunks_df)).collect()
    )


def test_single_batch_response_is_zero_copy():
    response = np.arange(12, dtype=np.float32).reshape(3, 4)
    vectors = parse_vector_response(response)
    assert np.shares_memory(vectors.values.to_numpy(), response)
    assert vectors.to_pylist() == response.tolist()


def test_accepts_non_contiguous_response():
    response = np.arange(24, dtype=np.float32).reshape(8, 3)[::2].T
    assert parse_vector_response(response).to_pylist() == response.tolist()


def parse_vector_response(response):
    def embed_batch(texts):
        return _call_with_bisection(lambda _: response, texts, 4)

    return _embed_column(pa.array(["a", "b", "c"]), "", embed_batch, 512, 4)
