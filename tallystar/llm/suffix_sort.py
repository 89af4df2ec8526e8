"""Suffix sorting by merge sort, using prefix hashes for logarithmic-time comparisons.

Only the first `depth` bytes of each suffix are compared, which is enough to find duplicates of
that length. Every step is vectorized over arrays of suffix pairs.
"""

import numpy as np

from tallystar.llm.batches import parent_indices, concat_ranges, run_bounds
from tallystar.llm.hashing import PrefixHashes, odd_base

BASES = tuple(map(odd_base, range(8)))


class SuffixHashComparator:
    """Compares suffixes of at least `depth` bytes, identified by their start offsets."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self._data, self._depth = data, depth
        self._hashes = PrefixHashes(data, base)
        self._whole = self._hashes.windows(depth)

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._whole[left] == self._whole[right]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the longest common prefix (LCP) length of unequal suffixes by binary search."""
        prefixes = self._hashes.prefixes
        inverse_powers = self._hashes.inverse_powers
        left_prefix = prefixes[left]
        left_scale = inverse_powers[left]
        right_prefix = prefixes[right]
        right_scale = inverse_powers[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((self._depth - 1).bit_length())):
            probe_length = np.minimum(lcp + (1 << bit), self._depth - 1)
            left_hash = (prefixes[left + probe_length] - left_prefix) * left_scale
            right_hash = (prefixes[right + probe_length] - right_prefix) * right_scale
            np.maximum(lcp, probe_length * (left_hash == right_hash), out=lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether `left` sorts strictly before `right`, by their first differing byte."""
        is_less = np.zeros(len(left), bool)
        unequal = np.flatnonzero(~self.equal(left, right))
        left, right = left[unequal], right[unequal]
        lcp = self.common_extension(left, right)
        is_less[unequal] = self._data[left + lcp] < self._data[right + lcp]
        return is_less


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, bases: tuple[int, ...] = BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array for `starts` and the bounds of its runs of equal suffixes.

    The result is exact: adjacent suffixes are verified byte by byte, and the sort is retried with
    the next base if a hash collision caused an incorrect order or a false match.
    """
    padded = np.concatenate([data, np.zeros(max(depth, 8), np.uint8)])
    prefixes = _overlapping_view(padded, ">u8", len(data))[starts] >> np.uint64(
        8 * max(8 - depth, 0)
    )
    prefix_order = np.argsort(prefixes)
    buckets = parent_indices(run_bounds(prefixes[prefix_order]))
    for base in bases:
        comparator = SuffixHashComparator(padded, depth, base)
        order = _merge_sort(starts[prefix_order], buckets, comparator)
        is_tied = comparator.equal(order[:-1], order[1:])
        suffixes = _overlapping_view(padded, f"S{depth}", len(data))[order]
        if np.where(
            is_tied, suffixes[:-1] == suffixes[1:], suffixes[:-1] < suffixes[1:]
        ).all():
            return order, np.flatnonzero(np.r_[True, ~is_tied, True][: len(order) + 1])
    raise RuntimeError("the suffix hashes collide under every base")


def _overlapping_view(data: np.ndarray, dtype: str, count: int) -> np.ndarray:
    """Return a strided view with one `dtype` value starting at each of the first `count` bytes."""
    return np.ndarray((count,), dtype, data, strides=(1,))


def _merge_sort(
    order: np.ndarray, buckets: np.ndarray, comparator: SuffixHashComparator
) -> np.ndarray:
    """Sort each bucket by natural merge sort: find the ascending runs, then merge them pairwise."""
    is_boundary = np.ones(len(order) + 1, bool)
    interior = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    is_boundary[interior] = comparator.precedes(order[interior], order[interior - 1])
    runs = np.flatnonzero(is_boundary)
    starts, ends = runs[:-1], runs[1:]
    while len(starts):
        run_counts = np.diff(run_bounds(buckets[starts]))
        unmerged = np.repeat(run_counts > 1, run_counts)
        starts = starts[unmerged]
        ends = ends[unmerged]
        run_counts = run_counts[run_counts > 1]
        is_right = concat_ranges(np.zeros_like(run_counts), run_counts) % 2 == 1
        right = np.flatnonzero(is_right)
        _merge(order, starts[right - 1], starts[right], ends[right], comparator)
        ends[right - 1] = ends[right]
        starts, ends = starts[~is_right], ends[~is_right]
    return order


def _merge(
    order: np.ndarray,
    starts: np.ndarray,
    middles: np.ndarray,
    ends: np.ndarray,
    comparator: SuffixHashComparator,
) -> None:
    """Merge adjacent runs in place by binary-searching the left run for each right suffix."""
    right_lengths = ends - middles
    right_positions = concat_ranges(middles, right_lengths)
    left = order[concat_ranges(starts, middles - starts)]
    right = order[right_positions]
    low = np.repeat(starts, right_lengths)
    high = np.repeat(middles, right_lengths)
    rank_in_right = right_positions - high
    active = np.arange(len(right))
    while len(active):
        probe = (low[active] + high[active]) // 2
        is_less = comparator.precedes(right[active], order[probe])
        high[active[is_less]] = probe[is_less]
        low[active[~is_less]] = probe[~is_less] + 1
        active = active[low[active] < high[active]]
    # Ranks only decrease after a hash collision; the running maximum ensures no suffix is lost.
    new_positions = np.maximum.accumulate(low) + rank_in_right
    positions = concat_ranges(starts, ends - starts)
    order[positions] = -1
    order[new_positions] = right
    order[positions[order[positions] < 0]] = left
