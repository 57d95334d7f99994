"""Exact nearest-centroid search that avoids a full comparison with every centroid.

A dot product is at most the dot product of the projections onto the centroids' principal axes plus
the product of the residual norms. On clustered data, this cheap bound prunes nearly all centroids.
"""

import numpy as np

from findling.functions.vectors import iter_dot_products, squared_norms

# These constants affect only performance. Brute force is faster when there are few centroids per
# axis, or when a large fraction of them remains after pruning.
_DIMENSIONS_PER_AXIS = 8
_MIN_CENTROIDS_PER_AXIS = 4
_MAX_CANDIDATE_FRACTION = 1 / 8
_SUBSPACE_ITERATIONS = 3

# Conservative per-term bound on the relative error of a float32 dot product.
_ERROR_PER_TERM = 2.0**-19


class CentroidLookup:
    """Nearest-centroid lookup. Dot products of points and centroids must be exact in float32."""

    def __init__(self, centroids: np.ndarray):
        self.centres = centroids
        self._axes = None
        num_axes = centroids.shape[1] // _DIMENSIONS_PER_AXIS
        if 0 < num_axes * _MIN_CENTROIDS_PER_AXIS <= len(centroids):
            self._axes = _estimate_principal_axes(centroids, num_axes)
            self._along, self._rests = self._outlines(centroids)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and its dot product. Ties go to the lowest index."""
        if self._axes is None:
            return _find_max_dot_products(points, self.centres)
        labels = np.empty(len(points), np.int64)
        best_scores = np.empty(len(points), np.float32)
        projections, residual_norms = self._outlines(points)
        for rows, bounds in iter_dot_products(projections, self._along):
            approx_labels = bounds.argmax(axis=1)
            bounds += np.outer(residual_norms[rows], self._rests)
            lower_bounds = np.einsum(
                "ij,ij->i", points[rows], self.centres[approx_labels]
            )
            candidate_mask = bounds >= lower_bounds[:, None]
            labels[rows], best_scores[rows] = self._among(
                points[rows], approx_labels, candidate_mask
            )
        return labels, best_scores

    def _among(
        self, points: np.ndarray, approx_labels: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's nearest centroid among its candidates.

        Points with the same approximate label have similar candidates, so they are scored together.
        """
        labels = np.empty(len(points), np.int64)
        best_scores = np.empty(len(points), np.float32)
        needs_scan = candidate_mask.sum(axis=1) > _MAX_CANDIDATE_FRACTION * len(
            self.centres
        )
        labels[needs_scan], best_scores[needs_scan] = _find_max_dot_products(
            points[needs_scan], self.centres
        )
        for label in np.unique(approx_labels[~needs_scan]):
            rows = np.flatnonzero((approx_labels == label) & ~needs_scan)
            candidates = np.flatnonzero(candidate_mask[rows].any(axis=0))
            scores = points[rows] @ self.centres[candidates].T
            labels[rows], best_scores[rows] = candidates[
                scores.argmax(axis=1)
            ], scores.max(axis=1)
        return labels, best_scores

    def _outlines(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return projections onto the axes, and residual norms padded for rounding error."""
        projections = vectors @ self._axes
        padded_sq_norms = squared_norms(vectors) * (
            1 + _ERROR_PER_TERM * vectors.shape[1]
        )
        return projections, np.sqrt(padded_sq_norms - squared_norms(projections))


def _find_max_dot_products(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.empty(len(points), np.int64)
    best_scores = np.empty(len(points), np.float32)
    for rows, scores in iter_dot_products(points, targets):
        labels[rows], best_scores[rows] = scores.argmax(axis=1), scores.max(axis=1)
    return labels, best_scores


def _estimate_principal_axes(centroids: np.ndarray, num_axes: int) -> np.ndarray:
    """Estimate principal axes as orthonormal columns by subspace iteration (Halko et al., 2011)."""
    axes = np.random.default_rng(0).standard_normal(
        (centroids.shape[1], num_axes), np.float32
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        basis = centroids.T @ (centroids @ axes)
        axes = np.linalg.qr(basis.astype(np.float64)).Q.astype(np.float32)
    return axes
