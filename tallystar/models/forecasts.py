"""Product line forecasts from warehouse facts. Months without sales are not zero-filled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    regr_intercept,
    regr_slope,
    try_divide,
    zeroifnull,
)

from tallystar.functions.dates import format_period
from tallystar.operators.regression import fit_linear_trends
from tallystar.plans.rollups import sum_monthly_sales_by_attribute
from tallystar.schemas import WH_PRODUCT, WH_SALES_FACT
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

TREND_MODELS = "trend_models"
TREND_FORECASTS = "trend_forecasts"
SEASONAL_MODELS = "seasonal_models"
SEASONAL_FORECASTS = "seasonal_forecasts"

_LAST_MONTH = "max(time_index) AS last_time_index"
_FORECAST = "intercept + slope * time_index AS forecast"


def forecast_product_lines(
    spark: SparkSession, source: str, target: str | None = None, months_ahead: int = 6
) -> DataFrame:
    """Fit and save a linear trend per product line, then forecast from the saved model.

    Horizons are relative to the latest month across all product lines. Publishes `trend_models`
    and `trend_forecasts`.
    """
    if months_ahead < 1:
        raise ValueError("months_ahead must be at least 1")
    store = open_target(spark, target, "forecasts")
    store.replace(
        TREND_MODELS,
        fit_linear_trends(
            _read_product_line_months(spark, source),
            ["product_line"],
            expr(_LAST_MONTH),
        ),
    )
    forecasts = (
        _with_forecast_origin(store.read(TREND_MODELS))
        .selectExpr("*", f"explode(sequence(1, {months_ahead:d})) AS horizon")
        .withColumn("time_index", expr("origin + horizon"))
        .select(
            "product_line", "horizon", format_period().alias("period"), expr(_FORECAST)
        )
    )
    return store.publish(TREND_FORECASTS, forecasts)


def seasonal_sales_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast 12 months per product line using one slope and an intercept per calendar month.

    Calendar months in which a product line has never had sales get no forecast. Publishes
    `seasonal_models` and `seasonal_forecasts`.
    """
    store = open_target(spark, target, "forecasts")
    store.replace(
        SEASONAL_MODELS, fit_seasonal(_read_product_line_months(spark, source))
    )
    forecasts = (
        _with_forecast_origin(store.read(SEASONAL_MODELS))
        .withColumn("time_index", expr("origin + 1 + pmod(month - origin - 1, 12)"))
        .select("product_line", format_period().alias("period"), expr(_FORECAST))
    )
    return store.publish(SEASONAL_FORECASTS, forecasts)


def fit_seasonal(monthly_sales: DataFrame) -> DataFrame:
    """For each product line, fit one `slope` and an `intercept` per calendar `month`.

    With an intercept per month, the least squares slope depends only on changes between years. It
    is the pooled within-month covariance divided by the pooled variance, so no matrix solve is
    needed.
    """
    month_of_year = expr("pmod(time_index - 1, 12) + 1 AS month")
    month_stats = monthly_sales.groupBy("product_line", month_of_year).agg(
        expr("avg(time_index) AS mean_index"),
        expr("avg(double(sales)) AS mean_sales"),
        expr("regr_sxy(double(sales), time_index) AS sxy"),
        expr("regr_sxx(double(sales), time_index) AS sxx"),
        expr(_LAST_MONTH),
    )
    line_window = Window.partitionBy("product_line")
    slope = zeroifnull(
        try_divide(F.sum("sxy").over(line_window), F.sum("sxx").over(line_window))
    )
    return month_stats.withColumn("slope", slope).selectExpr(
        "product_line",
        "month",
        "slope",
        "mean_sales - slope * mean_index AS intercept",
        "last_time_index",
    )


def trend_backtest(spark: SparkSession, source: str, min_history: int = 6) -> DataFrame:
    """Backtest each product line's trend forecast against a naive last-value baseline.

    Uses an expanding window: each month with at least `min_history` prior months is predicted
    from those months only.
    """
    if min_history < 2:
        raise ValueError("a trend needs a history of at least 2 months")
    line_window = Window.partitionBy("product_line").orderBy("time_index")
    history_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _read_product_line_months(spark, source)
        .withColumn("sales", expr("double(sales)"))
        .withColumns(
            {
                "history": count("*").over(history_window),
                "slope": regr_slope("sales", "time_index").over(history_window),
                "intercept": regr_intercept("sales", "time_index").over(history_window),
                "previous_sales": lag("sales").over(line_window),
            }
        )
        .filter(col("history") >= min_history)
        .withColumn("error", expr("intercept + slope * time_index - sales"))
        .groupBy("product_line")
        .agg(
            expr("int(count(*)) AS tested_months"),
            expr("avg(abs(error)) AS trend_mae"),
            expr("sqrt(avg(error * error)) AS trend_rmse"),
            expr("avg(abs(previous_sales - sales)) AS naive_mae"),
        )
    )


def _read_product_line_months(spark: SparkSession, source: str) -> DataFrame:
    tables = Source(spark, source)
    return sum_monthly_sales_by_attribute(
        tables.read(WH_SALES_FACT),
        tables.read(WH_PRODUCT),
        "product_code",
        "product_line",
    )


def _with_forecast_origin(models: DataFrame) -> DataFrame:
    """Add `origin`, the latest training month across all models."""
    return models.withColumn("origin", models.agg(F.max("last_time_index")).scalar())
