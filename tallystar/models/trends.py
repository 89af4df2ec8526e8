"""Linear trends fitted to historical monthly sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.functions.dates import time_index
from tallystar.operators.regression import fit_linear_trends
from tallystar.operators.series import fill_months
from tallystar.plans.charts import aggregate_product_line_sales, trend
from tallystar.plans.rollups import (
    sum_monthly_sales_by_attribute,
    sum_monthly_sales_by_key,
)
from tallystar.plans.stars import FACT_SALES, read_product_star, read_star
from tallystar.reports.products import prepare_selected_line_monthly_sales
from tallystar.schemas import WH_LOCATION, WH_SALES_BY_LOCATION, WH_SALES_FACT
from tallystar.sources.tables import Source


def predict_sales_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the product star's monthly sales and least squares fit, for observed months only."""
    facts = read_star(Source(spark, source), FACT_SALES)
    return trend(facts.withColumn("time_index", time_index("orderdate"))).orderBy(
        "time_index"
    )


def predict_sales_by_product_line_month(
    spark: SparkSession,
    source: str,
    product_line: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return monthly sales and their least squares fit for one product line (the first by default).

    An unknown product line returns no rows. The available product lines are published as
    `product_line_options`.
    """
    monthly_sales = prepare_selected_line_monthly_sales(
        spark, source, product_line, target
    )
    return trend(monthly_sales, ["productline"]).orderBy("time_index")


def trend_all_product_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales and a separate least squares fit for each product line."""
    facts, products = read_product_star(Source(spark, source))
    return trend(
        aggregate_product_line_sales(facts, products, monthly=True), ["productline"]
    )


def trend_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Fit a slope and intercept to each product's monthly warehouse sales, skipping empty months."""
    facts = Source(spark, source).read(WH_SALES_FACT)
    return fit_linear_trends(
        sum_monthly_sales_by_key(facts, "product_code"), ["product_code"]
    )


def trend_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return the slope, intercept and r_squared of each country's monthly warehouse sales.

    Missing months are zero-filled. r_squared is null for a country with constant sales.
    """
    tables = Source(spark, source)
    monthly_sales = sum_monthly_sales_by_attribute(
        tables.read(WH_SALES_BY_LOCATION),
        tables.read(WH_LOCATION),
        "customer_name",
        "country",
    )
    r_squared = "if(min(sales) < max(sales), regr_r2(double(sales), time_index), NULL) AS r_squared"
    filled_sales = fill_months(monthly_sales, "country", fill_gaps=True)
    return fit_linear_trends(filled_sales, ["country"], expr(r_squared))
