"""Reports by product line from the product star schema. Products keep their first product line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallystar.functions.dates import time_index
from tallystar.operators.joins import join_dimension
from tallystar.operators.sizing import materialize_if_large
from tallystar.plans import charts
from tallystar.plans.stars import PRODUCT_LINES, read_product_star, read_star
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

PRODUCT_LINE_OPTIONS = "product_line_options"


def sales_by_product_line(spark: SparkSession, source: str) -> DataFrame:
    """Sum sales and units per product line, excluding facts without an amount from both totals."""
    facts, products = read_product_star(Source(spark, source))
    return (
        charts.aggregate_product_line_sales(facts, products, monthly=False)
        .dropna()
        .orderBy("productline")
    )


def product_line_options(spark: SparkSession, source: str) -> DataFrame:
    """Return the selectable product lines in sorted order; the first is the default."""
    return charts.get_product_line_options(
        read_star(Source(spark, source), PRODUCT_LINES)
    ).orderBy("option_no")


def sales_by_product_line_month(
    spark: SparkSession,
    source: str,
    product_line: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return monthly sales for one product line, defaulting to the first.

    An unknown product line returns no rows. Available lines are published as
    `product_line_options`.
    """
    monthly_sales = prepare_selected_line_monthly_sales(
        spark, source, product_line, target
    )
    return charts.get_product_line_period_sales(monthly_sales).orderBy("period")


def prepare_selected_line_monthly_sales(
    spark: SparkSession, source: str, product_line: str | None, target: str | None
) -> DataFrame:
    """Publish the selector options and aggregate monthly sales for the selected product line.

    Facts are first filtered to the line's products. If those are small enough to broadcast, Spark
    filters in the scan stage, so facts for other product lines are never shuffled.
    """
    facts, products = read_product_star(Source(spark, source))
    products = materialize_if_large(products)
    options = open_target(spark, target, "selector").publish(
        PRODUCT_LINE_OPTIONS,
        charts.get_product_line_options(products).orderBy("option_no"),
    )
    if product_line is None:
        product_line = charts.get_default_product_line(options)

    selected_products = products.filter(col("productline") == product_line).select(
        "productcode"
    )
    return (
        join_dimension(
            facts, selected_products, ["productcode"], "left_semi", null_safe=True
        )
        .groupBy(time_index("orderdate").alias("time_index"))
        .agg(
            expr(charts.SALES_OR_NULL),
            lit(product_line).cast("string").alias("productline"),
        )
    )
