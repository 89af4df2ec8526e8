"""Bin packing for a bounded group of items: best-fit decreasing, then swap-based local search."""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin ID of each item. IDs are consecutive and start at 0."""
    bins = improve_by_swaps(lengths, best_fit(lengths, capacity), capacity)
    return np.unique(bins, return_inverse=True)[1]


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(index)
            if index < len(open_bins)
            else (capacity, len(open_bins))
        )
        bins[item] = bin_id
        insort(open_bins, (remaining - length, bin_id))
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins while the sum of squared bin loads increases.

    Squaring favors uneven loads, which concentrates free space in a few bins until they are empty.
    The search terminates because the objective is a bounded integer that increases with every
    swap. It also stops once the bin count reaches its lower bound.
    """
    bins = bins.copy()
    loads = np.bincount(bins, lengths).astype(np.int64)
    min_bins = -(-loads.sum() // capacity)
    improved = True
    while improved and np.count_nonzero(loads) > min_bins:
        improved = False
        movable_items = np.flatnonzero(loads[bins] < capacity)
        underfull_bins = np.unique(bins[movable_items])
        for current_bin in underfull_bins[
            np.argsort(-loads[underfull_bins], kind="stable")
        ]:
            while 0 < loads[current_bin] < capacity:
                swap = _find_best_swap(
                    current_bin, movable_items, lengths, bins, loads, capacity
                )
                if swap is None:
                    break
                outgoing, incoming = swap
                other_bin = bins[incoming]
                delta = lengths[incoming] - lengths[outgoing].sum()
                bins[outgoing], bins[incoming] = other_bin, current_bin
                loads[current_bin] += delta
                loads[other_bin] -= delta
                improved = True
    return bins


def _find_best_swap(
    current_bin: int,
    movable_items: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> tuple[list[int], int] | None:
    """Find the best improving swap, if any, of up to two of a bin's items for one from another."""
    item_bins = bins[movable_items]
    other_items = movable_items[
        (item_bins != current_bin) & (loads[item_bins] < capacity)
    ]
    if not len(other_items):
        return None
    candidates = _swap_candidates(movable_items[item_bins == current_bin], lengths)
    delta = lengths[other_items] - np.array(list(candidates))[:, None]
    other_loads = loads[bins[other_items]]
    fits = (delta <= capacity - loads[current_bin]) & (delta >= other_loads - capacity)
    gain = fits * delta * (delta + (loads[current_bin] - other_loads))
    candidate_idx, other_idx = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (list(candidates.values())[candidate_idx], other_items[other_idx])
        if gain[candidate_idx, other_idx] > 0
        else None
    )


def _swap_candidates(items: np.ndarray, lengths: np.ndarray) -> dict[int, list[int]]:
    """Map each total length achievable with up to two items to one such subset."""
    items_by_length: dict[int, list[int]] = {}
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        items_by_length.setdefault(length, []).append(item)
    candidates = [
        (length, item)
        for length, group in items_by_length.items()
        for item in group[:2]
    ]
    pairs = {
        a + b: [first, second]
        for (a, first), (b, second) in combinations(candidates, 2)
    }
    return pairs | {length: [item] for length, item in candidates} | {0: []}
