"""Task-local pivot selection, Voronoi zones and triangle-inequality windows for Jaccard distance.

Each set is assigned to its nearest pivot. The *core* lies within half the link radius of the pivot,
so all its sets match each other; the rest of the pivot's cell is its *shell*. Sets that are not near
any pivot form the *far* zone, numbered 0. Pivot ``p`` has core ``2p + 1`` and shell ``2p + 2``.
"""

from collections.abc import Sequence

import numpy as np

FAR_ZONE = 0
PIVOT_SAMPLE = 12

_CELL_RADIUS = 0.5
# Ensures that floating-point error can only widen a window or narrow a core.
_TOLERANCE = 1e-9
_MATRIX_CELLS = 1 << 22

Sets = Sequence[np.ndarray]


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets."""
    items = np.concatenate([*left, *right])
    rows = np.repeat(np.arange(len(left) + len(right)), set_sizes([*left, *right]))
    unique_items, item_indices = np.unique(items, return_inverse=True)
    on_side = np.zeros((2, len(unique_items)), bool)
    on_side[(rows >= len(left)).astype(int), item_indices] = True
    is_common = on_side.all(axis=0)
    common_mask = is_common[item_indices]
    rows = rows[common_mask]
    columns = (np.cumsum(is_common) - 1)[item_indices[common_mask]]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_common = int(is_common.sum())
    step = max(_MATRIX_CELLS // (len(left) + len(right)), 1)
    for start in range(0, n_common, step):
        incidence = np.zeros(
            (len(left) + len(right), min(step, n_common - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + step)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def set_sizes(sets: Sets) -> np.ndarray:
    """Return the number of items in each set."""
    return np.fromiter(map(len, sets), np.int64, len(sets))


def intersection_and_union_sizes(
    left: Sets, right: Sets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the left and right sets."""
    n_shared = intersection_sizes(left, right)
    return n_shared, set_sizes(left)[:, None] + set_sizes(right) - n_shared


def jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    """Return pairwise Jaccard distances between the left and right sets; all must be non-empty."""
    n_shared, n_union = intersection_and_union_sizes(left, right)
    return 1 - n_shared / n_union


def choose_pivots(sample: Sets, radius: float) -> list[np.ndarray]:
    """Cluster the sample and build one pivot per cluster from the shingles in most of its sets.

    This centroid is closer to a group of near duplicates than any member, so its core holds more sets.
    """
    is_near = jaccard_distances(sample, sample) <= radius
    uncovered = np.ones(len(sample), bool)
    pivots = []
    while uncovered.any():
        cluster = np.flatnonzero(is_near[uncovered.argmax()] & uncovered)
        items, counts = np.unique(
            np.concatenate([sample[i] for i in cluster]), return_counts=True
        )
        centroid = items[2 * counts > len(cluster)]
        pivots.append(centroid if len(centroid) else sample[cluster[0]])
        uncovered[cluster] = False
    return pivots


def assign_zones(
    sets: Sets, core_eligible: np.ndarray, pivots: Sets, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's zone and a window mask of the zones in which it may have a match.

    A match within ``radius`` can belong to another pivot only if that pivot is at most ``2 * radius``
    farther than the set's own, and to a zone only if the set is within ``radius`` of its boundary.
    """
    distances = jaccard_distances(sets, pivots)
    min_dist = distances.min(axis=1)
    in_core = core_eligible & (min_dist < radius / 2 - _TOLERANCE)
    zones = np.where(
        min_dist > _CELL_RADIUS, FAR_ZONE, 2 * distances.argmin(axis=1) + 2 - in_core
    )

    search_radius = radius + _TOLERANCE
    near_boundary = distances - min_dist[:, None] <= 2 * search_radius
    windows = np.empty((len(sets), 2 * len(pivots) + 1), bool)
    windows[:, FAR_ZONE] = min_dist + search_radius > _CELL_RADIUS
    windows[:, 1::2] = near_boundary & (distances <= radius / 2 + search_radius)
    windows[:, 2::2] = near_boundary & (distances <= _CELL_RADIUS + search_radius)
    return zones, windows


def is_core(zone: int) -> bool:
    """Return whether the zone is a core, in which all sets match each other."""
    return zone % 2 == 1
