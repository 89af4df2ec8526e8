"""Histograms with adaptive bin refinement.

The first pass groups values into logarithmic bins, so the bin count depends on the value range
rather than the row count. Each later pass subdivides only the selected bins. Counts, sums and edges
of every bin are exact. Each cohort's histogram is a single row with `bins` in ascending order, so
any number of cohorts is supported.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from tallystar.functions.money import stable_sum
from tallystar.operators.joins import join_dimension
from tallystar.operators.sizing import create_local_dataframe

BINS_TYPE = "array<struct<low: double, high: double, size: long, total: double, scatter: double>>"

_BINS_PER_LOG_UNIT = 64
_CUTS_PER_BIN = 64


class Bin(NamedTuple):
    """Statistics for values in [`low`, `high`]; `scatter` is their sum of squares about the mean."""

    low: float
    high: float
    size: int
    total: float
    scatter: float


def build_histograms(df: DataFrame) -> DataFrame:
    """Compute the histogram `bins` of the `value` column for each `cohort`."""
    return _gathered(_aggregate_bins(df, _log_bin("value")))


def sharpen(df: DataFrame, histograms: DataFrame) -> DataFrame:
    """Refine the histograms by splitting each `chosen` bin into at least two bins.

    Each chosen bin must contain at least two distinct values. `df` is scanned once per call, so it
    should be materialized.
    """
    selected_ranges = (
        histograms.select("cohort", inline("chosen"))
        .groupBy("cohort", _log_bin("low").alias("log_bin"))
        .agg(collect_list(struct("low", "high")).alias("ranges"))
    )
    candidates = join_dimension(
        df.withColumn("log_bin", _log_bin("value")),
        selected_ranges,
        ["cohort", "log_bin"],
    )
    values_in_range = candidates.selectExpr(
        "cohort",
        "value",
        "inline(filter(ranges, bin -> value BETWEEN bin.low AND bin.high))",
    )
    refined_bins = _aggregate_bins(
        values_in_range,
        "low",
        expr(f"floor((value - low) / (high - low) * {_CUTS_PER_BIN})"),
    )
    unchanged_bins = histograms.select(
        "cohort", explode(array_except("bins", "chosen"))
    )
    return _gathered(refined_bins.union(unchanged_bins))


class SingleHistogram:
    """Single-cohort histogram of a materialized table; `bins` stay on the driver between passes."""

    def __init__(self, df: DataFrame):
        self._values = df.withColumn("cohort", lit(0))
        self._fetch(build_histograms(self._values))

    def sharpen(self, selected_bins: Collection[Bin]) -> None:
        schema = f"cohort int, bins {BINS_TYPE}, chosen {BINS_TYPE}"
        histogram_df = create_local_dataframe(
            self._values.sparkSession, [(0, self.bins, list(selected_bins))], schema
        )
        self._fetch(sharpen(self._values, histogram_df))

    def _fetch(self, histograms: DataFrame) -> None:
        self.bins = [
            Bin(*fields) for row in histograms.collect() for fields in row.bins
        ]


def _aggregate_bins(df: DataFrame, *bin_key: Column | str) -> DataFrame:
    bin_stats = struct(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
        stable_sum("value").alias("total"),
        expr("var_pop(value) * count(*)").alias("scatter"),
    )
    return (
        df.groupBy("cohort", *bin_key)
        .agg(bin_stats.alias("bin"))
        .select("cohort", "bin")
    )


def _gathered(bins: DataFrame) -> DataFrame:
    return bins.groupBy("cohort").agg(sort_array(collect_list("bin")).alias("bins"))


def _log_bin(value_col: str) -> Column:
    return expr(
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BINS_PER_LOG_UNIT})"
    )
