"""Spherical k-means over packed vectors, used to split the vector index into inverted lists."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling import settings
from findling.functions.vectors import normalize_rows, unpack_vectors
from findling.indexes.outlines import CentroidLookup
from findling.operators.blocks import slice_batches
from findling.operators.centroids import SUM_COLUMNS, VectorSums, compute_centroids
from findling.operators.sizing import SizedFrame, materialize

# Unit vectors are scaled by this factor and rounded to integers. Their dot products stay below
# 2^24 and so are exact in float32, which makes cluster assignment deterministic across tasks.
_QUANTISATION_SCALE = 4000

# K-means has converged when this fraction of the vectors has no centroid that is closer than the
# assigned one by more than the tolerance.
_CONVERGENCE_FRACTION = 0.91
_CONVERGENCE_TOLERANCE = 0.0007

# Vectors assigned per batch. Large enough for several to share the same candidate centroids.
ASSIGNMENT_BATCH_SIZE = 1024


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class ClusteringOptions:
    """Options for k-means, which runs on ``sample_per_list`` vectors per list, then on all vectors.

    Sampling only reduces the number of full passes. The build fails if either stage exceeds
    ``max_passes``.
    """

    sample_per_list: int = 128
    max_passes: int = 200


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Vectors go to the nearest of ``pivots``; ``centres`` are cluster means."""

    pivots: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def around(cls, centroids: np.ndarray) -> Self:
        """Create an initial clustering from centroids, before any vectors are assigned."""
        return cls(centroids, centroids, np.ones(len(centroids)))


def quantise_unit_vectors(unit_vectors: np.ndarray) -> np.ndarray:
    """Scale and round unit vectors for exact comparison with centroids."""
    scaled = unit_vectors * _QUANTISATION_SCALE
    return np.rint(scaled, out=scaled).astype(np.float32)


def direction_hashes(vectors: np.ndarray) -> np.ndarray:
    """Return a hash of each vector that depends only on its direction."""
    weights = np.random.default_rng(0).integers(-(2**63), 2**63, vectors.shape[1])
    return quantise_unit_vectors(normalize_rows(vectors)).astype(np.int64) @ weights


def build_centroid_lookup(centroids: np.ndarray) -> CentroidLookup:
    """Build a nearest-centroid lookup for points produced by ``quantise_unit_vectors``."""
    return CentroidLookup(quantise_unit_vectors(normalize_rows(centroids)))


def sample_distinct_directions(vectors: SizedFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` vectors with distinct ``direction`` hashes.

    Requires the ``directions`` metric. Taking the lowest hashes makes the sample independent of the
    partitioning. All but a small multiple of ``sample_size`` are filtered out before the shuffle.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(vectors.metrics["directions"], 1))
    candidates_df = vectors.frame.filter(
        F.col("direction") <= int(fraction * 2**64) - 2**63 - 1
    )
    distinct_df = candidates_df.groupBy("direction").agg(
        F.min("embedding").alias("embedding")
    )
    sample = distinct_df.orderBy("direction").limit(sample_size).toArrow()
    return unpack_vectors(
        sample["embedding"], settings.dimension(vectors.frame.sparkSession)
    )


def fit_clusters(
    vectors: SizedFrame, seeds: np.ndarray, options: ClusteringOptions
) -> Clustering:
    """Run k-means from the seed centroids, warm-starting on a sample if the input is large."""
    fraction = options.sample_per_list * len(seeds) / vectors.rows
    if fraction < 1:
        sample_df = materialize(
            vectors.frame.select("embedding").sample(fraction=fraction, seed=0)
        )
        seeds = _run_kmeans(sample_df, seeds, options.max_passes).centres
    return _run_kmeans(vectors.frame, seeds, options.max_passes)


def _run_kmeans(
    vectors_df: DataFrame, seeds: np.ndarray, max_passes: int
) -> Clustering:
    """Update the centroids to their cluster means until the assignments converge.

    Each pass both checks the previous pass for convergence and computes the next means.
    """
    clustering = Clustering.around(seeds)
    for iteration in range(max_passes):
        stats = _assign_and_sum(vectors_df, clustering.pivots, clustering.centres)
        sizes = stats["members"].to_numpy()
        if (
            iteration
            and stats["marked"].to_numpy().sum() >= _CONVERGENCE_FRACTION * sizes.sum()
        ):
            return clustering
        means = unpack_vectors(stats["centre"], seeds.shape[1])
        clustering = Clustering(
            clustering.centres[stats["group"].to_numpy()], means, sizes
        )
    raise ConvergenceError(
        f"The vector lists have not settled after {max_passes} passes."
    )


def _assign_and_sum(
    vectors_df: DataFrame, pivots: np.ndarray, centroids: np.ndarray
) -> pa.Table:
    """Assign vectors to their nearest centroid and aggregate each non-empty cluster.

    Collects at most one row per centroid. The ``marked`` column counts the converged vectors.
    """
    centroid_lookup = build_centroid_lookup(centroids)
    pivot_lookup = (
        centroid_lookup if pivots is centroids else build_centroid_lookup(pivots)
    )
    broadcast = vectors_df.sparkSession.sparkContext.broadcast(
        (pivot_lookup, centroid_lookup)
    )
    tolerance = _CONVERGENCE_TOLERANCE * _QUANTISATION_SCALE**2

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old_lookup, new_lookup = broadcast.value
        sums = VectorSums()
        for batch in slice_batches(batches, ASSIGNMENT_BATCH_SIZE):
            unit_vectors = normalize_rows(
                unpack_vectors(batch["embedding"], new_lookup.centres.shape[1])
            )
            points = quantise_unit_vectors(unit_vectors)
            labels, best_scores = new_lookup.nearest(points)
            old_labels = (
                labels if old_lookup is new_lookup else old_lookup.nearest(points)[0]
            )
            reassigned = np.flatnonzero(old_labels != labels)
            converged = np.ones(len(points), bool)
            old_scores = np.einsum(
                "ij,ij->i",
                points[reassigned],
                new_lookup.centres[old_labels[reassigned]],
            )
            converged[reassigned] = best_scores[reassigned] - old_scores <= tolerance
            yield from sums.add(labels.tolist(), unit_vectors, converged)
        yield from sums.flush()

    schema = f"group bigint, {SUM_COLUMNS}"
    stats = compute_centroids(
        vectors_df.select("embedding").mapInArrow(assign_clusters, schema)
    ).toArrow()
    broadcast.unpersist()
    return stats.sort_by("group")
