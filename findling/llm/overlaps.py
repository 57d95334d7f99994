"""Compute one tile of the product of a document-by-n-gram incidence matrix and its transpose."""

from dataclasses import dataclass

import numpy as np

from findling.llm.arrays import (
    lengths_to_offsets,
    owners,
    slice_by_weight,
    concat_ranges,
)

# Dense multiplication is cheaper for a column shared by at least this fraction of a tile's pairs.
_DENSITY_THRESHOLD = 1 / 256
_DENSE_COLUMNS = 2048
_PAIRS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class SparseBlock:
    """Sparse rows, stored as concatenated ``columns``, per-row entry counts and full set sizes."""

    columns: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


def find_similar_pairs(
    left: SparseBlock, right: SparseBlock, threshold_pct: int
) -> np.ndarray:
    """Return a mask of the row pairs with a Jaccard similarity of at least ``threshold_pct``.

    The sizes of two sets determine their minimum overlap. Rare columns are accumulated first. Pairs
    that cannot reach their minimum even with all remaining columns are then pruned, and the
    frequent columns are multiplied only for rows that still have a candidate pair.
    """
    min_overlap = -(
        -threshold_pct * np.add.outer(left.sizes, right.sizes) // (100 + threshold_pct)
    )
    unique_columns, column_ids = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left_index = _ColumnEntries(
        owners(left.lengths), column_ids[: len(left.columns)], len(unique_columns)
    )
    right_index = _ColumnEntries(
        owners(right.lengths), column_ids[len(left.columns) :], len(unique_columns)
    )
    pair_counts = left_index.counts * right_index.counts
    is_dense = pair_counts >= _DENSITY_THRESHOLD * min_overlap.size

    overlap = np.zeros_like(min_overlap)
    rare_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for batch in slice_by_weight(pair_counts[rare_columns], _PAIRS_PER_BATCH):
        left_rows, column_positions = left_index.of(rare_columns[batch])
        right_rows, left_positions = right_index.of(
            rare_columns[batch][column_positions]
        )
        pair_ids = left_rows[left_positions] * len(right.sizes) + right_rows
        overlap += np.bincount(pair_ids, minlength=overlap.size).reshape(overlap.shape)

    dense_columns = np.flatnonzero(is_dense)
    left_remaining = np.bincount(
        left_index.of(dense_columns)[0], minlength=len(left.sizes)
    )
    right_remaining = np.bincount(
        right_index.of(dense_columns)[0], minlength=len(right.sizes)
    )
    is_candidate = (
        overlap + np.minimum.outer(left_remaining, right_remaining) >= min_overlap
    )
    left_rows = is_candidate.any(axis=1)
    right_rows = is_candidate.any(axis=0)
    for start in range(0, len(dense_columns) if left_rows.any() else 0, _DENSE_COLUMNS):
        chunk = dense_columns[start : start + _DENSE_COLUMNS]
        product = (
            left_index.incidence(chunk, left_rows)
            @ right_index.incidence(chunk, right_rows).T
        )
        overlap[np.ix_(left_rows, right_rows)] += product.astype(np.int64)
    return overlap >= min_overlap


def find_min_reachable_ids(
    links: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
):
    """Return the minimum id reachable from each left and right row through the tile's links."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids, np.where(links, left_ids[:, None], sentinel).min(axis=0)
        )
        next_left_ids = np.minimum(
            left_ids, np.where(links, right_ids, sentinel).min(axis=1)
        )
        if (next_left_ids == left_ids).all():
            return left_ids, right_ids
        left_ids = next_left_ids


class _ColumnEntries:
    """An inverted index from each column of a block to the rows that contain it."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, num_columns: int):
        self.counts = np.bincount(columns, minlength=num_columns)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = rows[np.argsort(columns)]

    def of(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and the position in ``columns`` of every entry in the given columns."""
        counts = self.counts[columns]
        return self._rows[concat_ranges(self._starts[columns], counts)], owners(counts)

    def incidence(self, columns: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(row_mask), len(columns)), np.float32)
        matrix[self.of(columns)] = 1
        return matrix[row_mask]
