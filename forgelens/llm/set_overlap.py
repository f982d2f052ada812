"""Exact pairwise comparison of a bounded number of sets within a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The membership matrix is built in slices of at most this many cells.
_SLICE_CELLS = 1 << 22


def jaccard_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarity of the sets indexed by `left` and `right`.

    Each set must be non-empty and free of duplicates. Intersection sizes come from multiplying a
    membership matrix that only has columns for elements shared by multiple sets, so entries that
    compare a set with itself are not meaningful.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], np.diff(elements[order]) == 0])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    width = max(1, _SLICE_CELLS // len(sets))
    for start in range(0, n_columns, width):
        entry_slice = slice(*np.searchsorted(columns, [start, start + width]))
        membership = np.zeros((len(sets), min(width, n_columns - start)), np.float32)
        membership[set_ids[entry_slice], columns[entry_slice] - start] = 1
        intersections += membership[left] @ membership[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. `adjacency` must be symmetric."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
