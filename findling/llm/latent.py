"""Sparse matrix multiplication in NumPy, and a single-pass randomized SVD."""

import numpy as np

from findling.llm.arrays import lengths_to_offsets, owners, concat_ranges

# Terms per strip of a long sum, and sums per batch. Both are bounded for cache locality.
_STRIP_SIZE = 32
_SUMS_PER_BATCH = 512


def sparse_matmul(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Multiply a sparse count matrix, given as column indices and row lengths, by ``matrix``.

    Each output row is the sum of the ``matrix`` rows selected by one consecutive run of ``indices``.
    """
    if lengths.max(initial=0) > _STRIP_SIZE:
        strip_counts = -(-lengths // _STRIP_SIZE)
        strip_lengths = np.minimum(
            np.repeat(lengths, strip_counts)
            - _STRIP_SIZE * concat_ranges(0, strip_counts),
            _STRIP_SIZE,
        )
        return sparse_matmul(
            sparse_matmul(matrix, indices, strip_lengths),
            np.arange(len(strip_lengths)),
            strip_counts,
        )
    sums = np.empty((len(lengths), matrix.shape[1]), matrix.dtype)
    starts = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths.astype(np.int8), kind="stable")
    for batch_start in range(0, len(lengths), _SUMS_PER_BATCH):
        runs = longest_first[batch_start : batch_start + _SUMS_PER_BATCH]
        partial_sums = np.zeros((len(runs), matrix.shape[1]), matrix.dtype)
        offsets = starts[runs]
        active_counts = np.searchsorted(-lengths[runs], -np.arange(lengths[runs[0]]))
        for term, count in enumerate(active_counts):
            partial_sums[:count] += matrix.take(indices[offsets[:count] + term], axis=0)
        sums[runs] = partial_sums
    return sums


def sparse_transpose_matmul(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray, num_columns: int
):
    """Multiply the transpose of a sparse matrix, encoded as in ``sparse_matmul``, by ``matrix``."""
    packed = indices << 32 | owners(lengths)
    packed.sort()
    return sparse_matmul(
        matrix, packed & 0xFFFFFFFF, np.bincount(indices, minlength=num_columns)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    )


def right_singular_vectors(
    probes: np.ndarray, sketch: np.ndarray, rank: int
) -> np.ndarray:
    """Approximate the top right singular vectors of A from orthonormal probes P and sketch A^T A P.

    This is the single-pass Nystrom method of Halko, Martinsson and Tropp (2011).
    """
    core = probes.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-7 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
