"""Least squares linear regression on monthly sales, for any number of series at once.

Inputs have one `sales` row per series and `time_index`, so the number of months bounds the size of
a series. Months are weighted equally, and a series with a single month gets a slope of 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_SLOPE = "coalesce(regr_slope(double(sales), time_index), 0)"
_INTERCEPT = f"avg(double(sales)) - {_SLOPE} * avg(time_index)"


def fit_linear_trends(
    monthly: DataFrame, series_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each series' number of `months`, `slope`, `intercept` and any extra aggregates."""
    return monthly.groupBy(*series_cols).agg(
        expr("int(count(*)) AS months"),
        expr(f"{_SLOPE} AS slope"),
        expr(f"{_INTERCEPT} AS intercept"),
        *extra_aggs,
    )


def with_fitted_values(monthly: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Return each month's `sales` with the `fitted` value from its series' regression line."""
    fits = monthly.groupBy(*series_cols).agg(
        expr(f"{_SLOPE} AS slope"),
        expr("avg(time_index) AS mean_index"),
        expr("avg(double(sales)) AS mean_sales"),
        expr("collect_list(struct(time_index, sales)) AS months"),
    )
    return fits.selectExpr("*", "inline(months)").selectExpr(
        *series_cols,
        "time_index",
        "sales",
        "mean_sales + slope * (time_index - mean_index) AS fitted",
    )
