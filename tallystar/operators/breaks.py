"""Near-optimal one-dimensional k-means with a proven bound on the cost.

Lloyd's algorithm can converge to a poor local optimum when there are extreme outliers. In one
dimension clusters are contiguous ranges, so the optimal split of a histogram's bins can be computed
exactly.

Let W be the within-bin sum of squares and M the cost of the optimal split of the bin means. That
split costs M + W on the raw values, and by the triangle inequality no split costs less than
(sqrt(M) - sqrt(W)) ** 2. Bins are refined until W <= M / 400, which puts the cost within 12% of
the optimum.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import fsum

import numpy as np

from tallystar.operators.histogram import Bin, SingleHistogram

_COST_TO_SCATTER_RATIO = 400
_BINS_REFINED_PER_PASS = 64


def find_optimal_splits(histogram: SingleHistogram, max_k: int) -> dict[int, list[Bin]]:
    """Map each k up to min(`max_k`, distinct value count) to k ascending clusters, as bins."""
    while bins := histogram.bins:
        splits = _split_bins(bins, min(max_k, len(bins)))
        scatter = fsum(bin_.scatter for bin_ in bins)
        cost = fsum(cluster.scatter for cluster in splits[max(splits)])
        refinable_bins = [bin_ for bin_ in bins if bin_.low < bin_.high]
        if not refinable_bins or (
            len(bins) > max_k and scatter * _COST_TO_SCATTER_RATIO <= cost - scatter
        ):
            return splits
        refinable_bins.sort(key=lambda bin_: bin_.scatter)
        histogram.sharpen(refinable_bins[-_BINS_REFINED_PER_PASS:])
    return {}


def bin_mean(bin_: Bin) -> float:
    """Return the mean of a bin, clamped to its edges to guard against rounding error."""
    return min(max(bin_.total / bin_.size, bin_.low), bin_.high)


def _split_bins(bins: Sequence[Bin], max_k: int) -> dict[int, list[Bin]]:
    """Find the optimal splits with Fisher's dynamic programming algorithm.

    `min_cost[k, end]` is the minimum cost of k clusters over `bins[:end]`.
    """
    sizes = np.array([bin_.size for bin_ in bins], dtype=float)
    means = np.array([bin_mean(bin_) for bin_ in bins])
    min_cost = np.full((max_k + 1, len(bins) + 1), np.inf)
    min_cost[0, 0] = 0.0
    backpointers = np.zeros(min_cost.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        # Measure distances from the cluster's last bin to avoid precision loss from outliers.
        distances = means[:end] - means[end - 1]
        counts, sums, sums_of_squares = (
            _suffix_sums(sizes[:end] * distances**power) for power in range(3)
        )
        candidate_costs = min_cost[:-1, :end] + (sums_of_squares - sums**2 / counts)
        min_cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    splits = {}
    for k in range(1, max_k + 1):
        edges = [len(bins)]
        for remaining_clusters in range(k, 0, -1):
            edges.insert(0, backpointers[remaining_clusters, edges[0]])
        splits[k] = [_merge(bins[start:end]) for start, end in pairwise(edges)]
    return splits


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _merge(bins: Sequence[Bin]) -> Bin:
    size = sum(bin_.size for bin_ in bins)
    total = fsum(bin_.total for bin_ in bins)
    merged = Bin(bins[0].low, bins[-1].high, size, total, 0.0)
    centroid = bin_mean(merged)
    scatter = fsum(
        bin_.scatter + bin_.size * (bin_mean(bin_) - centroid) ** 2 for bin_ in bins
    )
    return merged._replace(scatter=scatter)
