"""Labelling monthly series and aligning them to a common time axis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from tallystar.functions.dates import format_period
from tallystar.operators.filters import filter_without_pushdown
from tallystar.operators.sizing import materialize_if_large


def label_months(monthly: DataFrame) -> DataFrame:
    """Replace `time_index` with its `period` label, dropping rows where it is null."""
    dated = filter_without_pushdown(monthly, "time_index IS NOT NULL")
    return dated.withColumn("time_index", format_period()).withColumnRenamed(
        "time_index", "period"
    )


def align_series(
    monthly: DataFrame, series_col: str, *, fill_gaps: bool = False
) -> DataFrame:
    """Return one row per series, with `points` of (time_index, period, sales) on a common axis.

    `monthly` has one row per series and time_index; undated rows are ignored. The axis covers the
    months present in any series or, with `fill_gaps`, every month from the first to the last.
    Missing sales are filled with 0. The number of months bounds the size of the axis and of each
    series, regardless of how many series there are.
    """
    entries = (
        "collect_list(struct(time_index, sales)) FILTER (WHERE time_index IS NOT NULL)"
    )
    sales_by_month = monthly.groupBy(series_col).agg(
        expr(f"map_from_entries({entries}) AS sales")
    )
    sales_by_month = materialize_if_large(sales_by_month).filter("size(sales) > 0")
    months = sales_by_month.selectExpr("explode(map_keys(sales)) AS time_index")
    if fill_gaps:
        month_range = sequence(F.min("time_index"), F.max("time_index"))
        months = months.select(explode(month_range).alias("time_index"))
    axis = months.agg(
        sort_array(collect_set(struct("time_index", format_period().alias("period"))))
    )
    return sales_by_month.withColumn("axis", axis.scalar()).selectExpr(
        series_col,
        """transform(axis, month -> struct(
               month.time_index AS time_index,
               month.period AS period,
               coalesce(try_element_at(sales, month.time_index), 0) AS sales)) AS points""",
    )


def fill_months(
    monthly: DataFrame, series_col: str, *, fill_gaps: bool = False
) -> DataFrame:
    """Return the result of `align_series` in long format: one row per series and month."""
    aligned = align_series(monthly, series_col, fill_gaps=fill_gaps)
    return aligned.selectExpr(series_col, "inline_outer(points)")
