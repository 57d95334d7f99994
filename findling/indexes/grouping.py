"""Group nearby inverted lists so that a query is shuffled once per group, not once per list."""

import numpy as np

from findling.functions.vectors import normalize_rows

_SPLIT_PASSES = 8

# Minimum fraction of the lists on each side of a split, which limits the depth of the bisection.
_MIN_SPLIT_FRACTION = 1 / 8


def assign_list_groups(
    centroids: np.ndarray, sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the group id of each list, using bisecting k-means over the centroids.

    A group holds at most ``capacity`` vectors, unless it consists of a single list.
    """
    unit_vectors = normalize_rows(centroids)
    group_ids = np.zeros(len(centroids), np.int32)
    pending = [np.arange(len(centroids))] if len(centroids) else []
    while pending:
        list_ids = pending.pop()
        if len(list_ids) == 1 or sizes[list_ids].sum() <= capacity:
            group_ids[list_ids] = list_ids.min()
        else:
            pending += [
                list_ids[half] for half in _bisect_cluster(unit_vectors[list_ids])
            ]
    return group_ids


def _bisect_cluster(unit_vectors: np.ndarray) -> list[np.ndarray]:
    centred = unit_vectors - unit_vectors.mean(axis=0)
    axis = centred[0]
    min_size = max(1, int(len(unit_vectors) * _MIN_SPLIT_FRACTION))
    for _ in range(_SPLIT_PASSES):
        projections = centred @ axis
        split_index = np.clip(
            (projections < 0).sum(), min_size, len(unit_vectors) - min_size
        )
        halves = np.split(np.argsort(projections, kind="stable"), [split_index])
        axis = centred[halves[1]].mean(axis=0) - centred[halves[0]].mean(axis=0)
    return halves
