"""Tests for the probe rows that a vector search sends to the inverted lists."""

import numpy as np

from findling.indexes.vectors import VectorIndex
from findling.search.requests import create_single_request, prepare_requests
from findling.storage.warehouse import Warehouse
from tests.helpers import frame, settings_of


def test_probe_packs_query_embedding_as_float32_bytes(spark, tmp_path):
    chunks = frame(
        spark, "id bigint, embedding array<float>", [{"id": 1, "embedding": [1, 0]}]
    )
    with settings_of(spark, {"spark.findling.dimension": "2"}):
        index = VectorIndex(Warehouse(spark, str(tmp_path)))
        index.build(chunks)
        [row] = index.probe(
            prepare_requests(create_single_request(spark, None, [0.5, 2.0]))
        ).frame.collect()
    assert (row.query_embedding, row.lists) == (
        np.array([0.5, 2], "<f4").tobytes(),
        [0],
    )
