"""Reports by country. A customer's country comes from its location row, even if it later moves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from tallystar.operators.series import align_series, fill_months
from tallystar.plans.charts import country_grid, aggregate_country_sales
from tallystar.plans.rollups import sum_monthly_sales_by_attribute
from tallystar.plans.stars import read_location_star
from tallystar.schemas import WH_LOCATION, WH_SALES_BY_LOCATION
from tallystar.sources.tables import Source


def sales_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return total sales per country from the location star schema, including undated facts."""
    totals = _read_country_sales(spark, source, monthly=False)
    return totals.filter("sales IS NOT NULL").orderBy("country")


def sales_by_country_month(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales per country on a shared month axis, filling missing sales with 0."""
    return country_grid(_read_country_sales(spark, source, monthly=True)).orderBy(
        "country", "period"
    )


def country_month_series(spark: SparkSession, source: str) -> DataFrame:
    """Return one chart series per country: an array of monthly sales aligned with `periods`."""
    return align_series(
        _read_country_sales(spark, source, monthly=True), "country"
    ).selectExpr(
        "country AS label",
        "points.period AS periods",
        "cast(points.sales AS array<double>) AS data",
    )


def country_month_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly warehouse sales per country with prior-month, prior-year and YTD sales.

    Every calendar month from the first to the last is listed, with 0 where nothing was sold.
    """
    tables = Source(spark, source)
    monthly = sum_monthly_sales_by_attribute(
        tables.read(WH_SALES_BY_LOCATION),
        tables.read(WH_LOCATION),
        "customer_name",
        "country",
    )
    country_window = Window.partitionBy("country").orderBy("time_index")
    year = expr("(time_index - 1) div 12")
    ytd_window = Window.partitionBy("country", year).orderBy("time_index")
    return fill_months(monthly, "country", fill_gaps=True).select(
        "country",
        "period",
        "sales",
        lag("sales", 1).over(country_window).alias("previous_month_sales"),
        lag("sales", 12).over(country_window).alias("previous_year_sales"),
        F.sum("sales").over(ytd_window).alias("year_to_date_sales"),
    )


def _read_country_sales(
    spark: SparkSession, source: str, *, monthly: bool
) -> DataFrame:
    return aggregate_country_sales(
        *read_location_star(Source(spark, source)), monthly=monthly
    )
