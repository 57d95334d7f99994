"""Two-stage suffix sorting (Itoh and Tanaka, 1999), limited to a given prefix depth."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from findling.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

_COMPARE_BATCH_SIZE = 16384


def sort_suffixes(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by ``mask``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (smaller than their successors) are sorted by comparison. L-type suffixes
    are induced: each is larger than its successor, so an ascending scan of the first-byte buckets
    reaches the successor first and can append the suffix to the L-type region of its own bucket.
    Each selected suffix must be at least ``depth`` bytes long.
    """
    is_s_type = _s_type_mask(data)
    required = _include_successors(mask, is_s_type)
    bucket_offsets = lengths_to_offsets(np.bincount(data[required], minlength=256))
    order = np.empty(bucket_offsets[-1], np.int64)

    s_suffixes = np.flatnonzero(required & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_prefix_windows(data, depth)[s_suffixes].view(f"S{depth}").ravel())
    ]
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    follows_l_type = np.append(False, required & ~is_s_type)
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        order[concat_ranges(bucket_heads, counts)] = predecessors
        bucket_heads[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            l_suffixes = order[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_from(l_suffixes)
        induce_from(order[cursor : bucket_offsets[byte + 1]])
    return order[mask[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one in ``order``, up to ``depth``."""
    prefixes = _prefix_windows(data, depth)
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARE_BATCH_SIZE):
        rows = prefixes[order[start - 1 : start + _COMPARE_BATCH_SIZE]]
        mismatches = np.ones((len(rows) - 1, depth + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :depth])
        lcp[start : start + len(mismatches)] = mismatches.argmax(axis=1)
    return lcp


def _prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes by the next differing byte. The last run has none and counts as S-type."""
    starts, lengths = find_runs(data)
    return np.repeat(np.append(data[starts[:-1]] < data[starts[1:]], True), lengths)


def _include_successors(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend ``mask`` with the successors needed for induction, through the next S-type suffix."""
    positions = np.arange(1, len(mask) + 1, dtype=np.int32)
    last_selected = np.maximum.accumulate(positions * mask)
    last_s_type = np.maximum.accumulate(positions * is_s_type)
    return last_selected > np.append(0, last_s_type[:-1])
