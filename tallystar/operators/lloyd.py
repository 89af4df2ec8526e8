"""Exact, deterministic one-dimensional k-means (Lloyd's algorithm) in a few passes over the data.

In one dimension an iteration needs only the count and sum of the values below each cluster
boundary. A histogram gives these exactly unless the boundary falls inside a bin. The iterations
therefore run on the histogram, bins split by a boundary are refined in one Spark pass, and the
process repeats until no bin is split. The final run is identical to the standard algorithm, but
the total cost is a few passes instead of one per iteration.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallystar.operators.histogram import (
    BINS_TYPE,
    Bin,
    SingleHistogram,
    build_histograms,
    sharpen,
)
from tallystar.session import add_package_to_worker_path
from tallystar.sources.scratch import materialize

MAX_ITERATIONS = 300


def nearest_centre(value_col: str) -> Column:
    """Return the index (0-2) of the nearest of the ascending `centres`, the lower one on a tie."""
    return expr(
        f"CASE WHEN {value_col} <= (centres[0] + centres[1]) / 2 THEN 0 "
        f"WHEN {value_col} <= (centres[1] + centres[2]) / 2 THEN 1 ELSE 2 END"
    )


def fit_three_means(df: DataFrame) -> DataFrame:
    """Fit three ascending `centres` to `value` for each `cohort` of a materialized DataFrame.

    Centres are initialized to the minimum, mean and maximum. An empty cluster keeps its centre.
    Each cohort is fitted on an executor, so this scales to any number of cohorts.
    """
    add_package_to_worker_path(df.sparkSession)
    cohort_type = df.schema["cohort"].dataType.simpleString()
    schema = f"cohort {cohort_type}, bins {BINS_TYPE}, chosen {BINS_TYPE}, centres array<double>"

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cohort_bins = (
                [Bin(**fields) for fields in bins.as_py()] for bins in batch["bins"]
            )
            centres, split_bins = zip(
                *(
                    _iterate_on_bins(bins, _initial_centres(bins))
                    for bins in cohort_bins
                )
            )
            result_batch = batch.append_column(
                "chosen", pa.array(map(sorted, split_bins), batch["bins"].type)
            )
            yield result_batch.append_column("centres", pa.array(centres))

    converged, histograms = [], build_histograms(df)
    while True:
        typed = histograms.withColumn("bins", col("bins").cast(BINS_TYPE))
        fitted = materialize(typed.mapInArrow(fit_batches, schema))
        converged.append(fitted.filter("size(chosen) = 0").select("cohort", "centres"))
        unconverged = fitted.filter("size(chosen) > 0")
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged)
        histograms = sharpen(df, unconverged)


def run_lloyd(histogram: SingleHistogram, start: Sequence[float]) -> list[float]:
    """Run Lloyd's algorithm from the initial centres in `start` and return the final centres."""
    while True:
        centres, split_bins = _iterate_on_bins(histogram.bins, start)
        if not split_bins:
            return centres
        histogram.sharpen(split_bins)


def _initial_centres(bins: Sequence[Bin]) -> list[float]:
    low, high = bins[0].low, bins[-1].high
    mean = sum(map(_exact_bin_sum, bins)) / sum(bin_.size for bin_ in bins)
    return [low, min(max(float(mean), low), high), high]


def _iterate_on_bins(
    bins: Sequence[Bin], start: Sequence[float]
) -> tuple[list[float], set[Bin]]:
    """Return the final centres and the bins split by a cluster boundary in any iteration.

    The centres are exact if no bin was split. Values in a split bin are assumed to be uniformly
    distributed, to predict which bins later iterations will split.
    """
    upper_bounds = [bin_.high for bin_ in bins]
    cumulative_counts = [0, *accumulate(bin_.size for bin_ in bins)]
    cumulative_sums = [Fraction(0), *accumulate(map(_exact_bin_sum, bins))]
    split_bins = set()

    def count_and_sum_up_to(boundary: float) -> tuple[int, Fraction]:
        bin_index = bisect_right(upper_bounds, boundary)
        if bin_index == len(bins) or boundary < bins[bin_index].low:
            return cumulative_counts[bin_index], cumulative_sums[bin_index]
        bin_ = bins[bin_index]
        split_bins.add(bin_)
        partial_count = 1 + round(
            (bin_.size - 2) * (boundary - bin_.low) / (bin_.high - bin_.low)
        )
        return cumulative_counts[bin_index] + partial_count, cumulative_sums[
            bin_index
        ] + partial_count * Fraction((bin_.low + boundary) / 2)

    centres, prev_stats = list(start), None
    for _ in range(MAX_ITERATIONS):
        boundary_stats = [
            count_and_sum_up_to((lower + upper) / 2)
            for lower, upper in pairwise(centres)
        ]
        if boundary_stats == prev_stats:
            break
        cluster_edges = pairwise(
            [
                (0, Fraction(0)),
                *boundary_stats,
                (cumulative_counts[-1], cumulative_sums[-1]),
            ]
        )
        for index, ((lower_count, lower_sum), (upper_count, upper_sum)) in enumerate(
            cluster_edges
        ):
            if upper_count > lower_count:
                centres[index] = float(
                    (upper_sum - lower_sum) / (upper_count - lower_count)
                )
        prev_stats = boundary_stats
    return centres, split_bins


def _exact_bin_sum(bin_: Bin) -> Fraction:
    """Return a bin's sum, ensuring that the mean of identical values has no rounding error."""
    return (
        Fraction(bin_.low) * bin_.size
        if bin_.low == bin_.high
        else Fraction(bin_.total)
    )
