"""Select the inverted lists that a vector search probes, and calibrate the probe count."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findling.functions.vectors import (
    VECTORS_PER_BATCH,
    pack_vectors,
    normalize_rows,
    extract_usable_vectors,
)
from findling.indexes.clustering import quantise_unit_vectors
from findling.operators.blocks import score_with_broadcast
from findling.operators.shaping import top_n_per_group
from findling.search.semantic import hit_schema, make_top_k_kernel

# Number of indexed vectors used as calibration queries, and of exact neighbours found for each.
CALIBRATION_QUERIES = 128
_CALIBRATION_NEIGHBORS = 16
_TARGET_RECALL = 0.95


def build_nearest_lists_udf(
    spark: SparkSession, centroids: np.ndarray
) -> Callable[..., Column]:
    """Build a UDF that maps a vector and a probe count to that many list ids, nearest first."""
    broadcast = spark.sparkContext.broadcast(
        quantise_unit_vectors(normalize_rows(centroids))
    )

    @F.arrow_udf("array<int>")
    def lists_to_probe(embeddings: pa.Array, probe_counts: pa.Array) -> pa.Array:
        list_ids = [[]] * len(embeddings)
        targets = broadcast.value
        for start in range(0, len(embeddings), VECTORS_PER_BATCH):
            valid_indices, vectors = extract_usable_vectors(
                embeddings.slice(start, VECTORS_PER_BATCH), targets.shape[1]
            )
            distance_matrix = (
                -quantise_unit_vectors(normalize_rows(vectors)) @ targets.T
            )
            for row, distances in zip(
                start + valid_indices, distance_matrix, strict=True
            ):
                if num_probes := min(probe_counts[row].as_py(), len(distances)):
                    nearest = np.argpartition(distances, num_probes - 1)[:num_probes]
                    list_ids[row] = nearest[np.lexsort((nearest, distances[nearest]))]
        return pa.array(list_ids, pa.list_(pa.int32()))

    return lists_to_probe


def calibrate_probe_count(
    index_df: DataFrame, centroids: np.ndarray, queries: np.ndarray
) -> int:
    """Return the smallest probe count at which ``queries`` reach the target recall.

    The queries must be indexed vectors. Well-clustered data needs two or three probes, while data
    with no cluster structure needs most of the lists.
    """
    limit = _CALIBRATION_NEIGHBORS + 1
    requests = pa.table(
        {
            "request_id": range(len(queries)),
            "query_embedding": pack_vectors(queries),
            "result_limit": np.full(len(queries), limit, np.int32),
            "min_similarity": np.full(len(queries), -1.0),
        }
    )
    columns = ["id", "list_id"]
    hits_df = score_with_broadcast(
        index_df.select(*columns, "embedding"),
        requests,
        make_top_k_kernel(centroids.shape[1], columns),
        hit_schema(index_df, columns),
    )
    top_hits_df = top_n_per_group(
        hits_df, "request_id", [F.desc("similarity"), "id"], limit
    )
    neighbors = (
        top_hits_df.filter("hit_rank > 1").select("request_id", "list_id").collect()
    )
    scores = (
        quantise_unit_vectors(normalize_rows(queries))
        @ quantise_unit_vectors(normalize_rows(centroids)).T
    )
    required_probes = [
        (scores[request_id] >= scores[request_id, list_id]).sum()
        for request_id, list_id in neighbors
    ]
    return int(np.quantile(required_probes or [1], _TARGET_RECALL, method="higher"))
