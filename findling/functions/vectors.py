"""Embedding column validation and NumPy helpers for batched vector operations on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from findling.settings import SCORE_DECIMALS

# Limit the vectors and scores a task processes at once so that they fit in the CPU cache.
VECTORS_PER_BATCH = 256
_MAX_SCORES_PER_MATMUL = 4 * 1024 * 1024


def is_well_formed(column: str, dimension: int) -> Column:
    """Return true if a vector has exactly ``dimension`` finite, non-null elements. Never null."""
    return F.expr(_is_well_formed_sql(column, dimension))


def is_usable(column: str, dimension: int) -> Column:
    """Return true for a well-formed, nonzero vector. A zero vector has no direction."""
    return F.expr(is_usable_sql(column, dimension))


def is_usable_sql(column: str, dimension: int) -> str:
    """Return the ``is_usable`` predicate as a SQL string."""
    return f"{_is_well_formed_sql(column, dimension)} AND exists({column}, x -> x != 0)"


def build_cosine_udf(dimension: int) -> Callable[..., Column]:
    """Build a UDF that computes the rounded cosine similarity of two array or packed vectors.

    The UDF returns null if either vector is unusable.
    """

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = np.full(len(left), np.nan)
        for start in range(0, len(left), VECTORS_PER_BATCH):
            batch = slice(start, start + VECTORS_PER_BATCH)
            left_indices, left_matrix = extract_usable_vectors(left[batch], dimension)
            pair_indices, right_matrix = extract_usable_vectors(
                _take(right[batch], left_indices), dimension
            )
            left_matrix = left_matrix[pair_indices].astype(np.float64)
            right_matrix = right_matrix.astype(np.float64)
            norm_products = np.sqrt(
                squared_norms(left_matrix) * squared_norms(right_matrix)
            )
            scores[batch][left_indices[pair_indices]] = round_scores(
                np.einsum("ij,ij->i", left_matrix, right_matrix) / norm_products
            )
        return pa.array(scores, from_pandas=True)

    return cosine


def build_packing_udf(dimension: int) -> Callable[..., Column]:
    """Build a UDF that serializes vectors with ``pack_vectors``. Unusable vectors become null."""

    @F.arrow_udf("binary")
    def pack_batch(vectors: pa.Array) -> pa.Array:
        usable_indices, matrix = extract_usable_vectors(vectors, dimension)
        matrix_indices = pc.index_in(
            np.arange(len(vectors)), pa.array(usable_indices, pa.int64())
        )
        return pack_vectors(matrix).take(matrix_indices)

    return pack_batch


def extract_usable_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and matrix of the usable vectors (executor-side ``is_usable``).

    Accepts either numeric lists or the binary format produced by ``pack_vectors``.
    """
    vectors = _combine_chunks(vectors)
    if pa.types.is_nested(vectors.type):
        indices = pc.indices_nonzero(
            pc.equal(pc.list_value_length(vectors), dimension)
        ).to_numpy()
        values = _take(vectors, indices).flatten().to_numpy(zero_copy_only=False)
    else:
        indices = pc.indices_nonzero(
            pc.equal(pc.binary_length(vectors), 4 * dimension)
        ).to_numpy()
        values = unpack_vectors(_take(vectors, indices), dimension)
    matrix = values.reshape(-1, dimension)
    usable_mask = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return (
        (indices, matrix)
        if usable_mask.all()
        else (indices[usable_mask], matrix[usable_mask])
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes, which Spark transfers much faster than an array."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, "<f4"))
    rows = pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, buffer]
    )
    return rows.cast(pa.binary())


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Deserialize the output of ``pack_vectors`` into a matrix."""
    rows = _combine_chunks(packed).cast(pa.binary(4 * dimension))
    return np.frombuffer(rows.buffers()[1], "<f4", len(rows) * dimension).reshape(
        -1, dimension
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows are left unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.sqrt(squared_norms(matrix))
    matrix *= 1 / np.where(norms > 0, norms, 1)[:, None]
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def iter_dot_products(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each bounded batch of points as a row slice and its dot products with the targets."""
    batch_size = max(1, _MAX_SCORES_PER_MATMUL // max(len(targets), 1))
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, points[batch] @ targets.T


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all-pairs cosine similarity for rows of two float64 matrices, with SQL rounding."""
    scores = left @ right.T
    scores /= np.sqrt(np.outer(squared_norms(left), squared_norms(right)))
    return round_scores(scores)


def paired_cosines(
    left: np.ndarray, right: np.ndarray, squared_norm_products: np.ndarray
) -> np.ndarray:
    """Compute rounded row-wise cosine similarity, given each pair's ``squared_norms`` product."""
    return round_scores(
        np.einsum("ij,ij->i", left, right, dtype=np.float64)
        / np.sqrt(squared_norm_products)
    )


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores in place, with ties away from zero to match SQL ``round``."""
    scores *= 10.0**SCORE_DECIMALS
    scores += np.copysign(0.5, scores)
    np.trunc(scores, out=scores)
    scores /= 10.0**SCORE_DECIMALS
    # Adding zero normalizes -0.0 to 0.0.
    scores += 0.0
    return scores


def _is_well_formed_sql(column: str, dimension: int) -> str:
    all_finite = f"forall({column}, x -> abs(x) < float('inf'))"
    return f"coalesce(array_size({column}) = {dimension} AND {all_finite}, false)"


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def _take(values: pa.Array, indices: np.ndarray) -> pa.Array:
    return values if len(indices) == len(values) else values.take(indices)
