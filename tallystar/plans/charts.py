"""Aggregations for the dashboard's charts, shared by individual reports and the full refresh.

Facts are pre-aggregated by dimension key before the join, so a skewed customer or product
contributes only a few rows to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallystar.functions.dates import format_period, time_index
from tallystar.functions.money import stable_sum
from tallystar.operators.joins import join_on
from tallystar.operators.ordering import with_row_number
from tallystar.operators.regression import with_fitted_values
from tallystar.operators.series import fill_months, label_months
from tallystar.schemas import require_columns

SALES_OR_NULL = "cast(sum(sales) AS decimal(38,2)) AS sales"


def aggregate_customer_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `total_sales` for each customer in `customers` that has orders, treating NaN as 0."""
    total = stable_sum("nanvl(sales, 0)").alias("total_sales")
    totals = orders.groupBy("customer_name").agg(total)
    return totals.join(customers.select("customer_name"), "customer_name")


def aggregate_country_sales(
    facts: DataFrame, locations: DataFrame, *, monthly: bool
) -> DataFrame:
    """Sum location facts by country, and also by `time_index` if `monthly`.

    `time_index` is null for undated facts, and `sales` is null where no fact has an amount.
    """
    require_columns(
        "the location facts", facts.columns, ["customername", "orderdate", "sales"]
    )
    require_columns("the locations", locations.columns, ["customername", "country"])
    month_cols = ["time_index"] if monthly else []
    customer_sales = (
        facts.withColumn("time_index", time_index("orderdate"))
        .groupBy("customername", *month_cols)
        .agg(expr(SALES_OR_NULL))
    )
    with_country = join_on(customer_sales, locations, ["customername"], null_safe=True)
    with_country = with_country.filter("country IS NOT NULL")
    return with_country.groupBy("country", *month_cols).agg(expr(SALES_OR_NULL))


def aggregate_product_line_sales(
    facts: DataFrame, products: DataFrame, *, monthly: bool
) -> DataFrame:
    """Sum sales facts by productline (including null), and also by `time_index` if `monthly`.

    `time_index` is null for undated facts, and `sales` is null where no fact has an amount.
    `quantity` only includes facts with non-null sales.
    """
    require_columns(
        "the sales facts", facts.columns, ["productcode", "orderdate", "sales"]
    )
    require_columns("the products", products.columns, ["productcode", "productline"])
    month_cols = ["time_index"] if monthly else []
    product_sales = (
        facts.withColumn("time_index", time_index("orderdate"))
        .groupBy("productcode", *month_cols)
        .agg(
            expr(SALES_OR_NULL),
            expr("sum(quantityordered) FILTER (WHERE sales IS NOT NULL) AS units"),
        )
    )
    return (
        join_on(product_sales, products, ["productcode"], "left", null_safe=True)
        .groupBy("productline", *month_cols)
        .agg(expr(SALES_OR_NULL), F.sum("units").alias("quantity"))
    )


def country_grid(monthly_country_sales: DataFrame) -> DataFrame:
    """Return sales for every combination of observed country and period, filling gaps with 0."""
    return fill_months(monthly_country_sales, "country").select(
        "country", "period", "sales"
    )


def get_product_line_options(rows: DataFrame) -> DataFrame:
    """Return the distinct product lines, numbered in sorted order; the first is the default."""
    product_lines = (
        rows.select("productline").filter("productline IS NOT NULL").distinct()
    )
    return with_row_number(product_lines, ["productline"], "position").selectExpr(
        "productline", "int(position) AS option_no", "position = 1 AS is_default"
    )


def get_default_product_line(rows: DataFrame) -> str | None:
    """Return the default product line for reports: the first in sorted order."""
    first_row = rows.select("productline").dropna().orderBy("productline").first()
    return first_row.productline if first_row else None


def get_product_line_period_sales(monthly_product_line_sales: DataFrame) -> DataFrame:
    """Return sales per product line and period, dropping undated rows and treating null as 0."""
    period_sales = label_months(monthly_product_line_sales)
    return period_sales.selectExpr(
        "productline", "period", "coalesce(sales, 0) AS sales"
    )


def trend(sales: DataFrame, series_cols: Sequence[str] = ()) -> DataFrame:
    """Return monthly `actual` sales with the value `predicted` by each series' regression line.

    The input needs `time_index` and `sales` columns; rows with a null are dropped. Missing months
    are neither filled nor fitted.
    """
    require_columns(
        "the trend's input", sales.columns, [*series_cols, "time_index", "sales"]
    )
    monthly = (
        sales.groupBy(*series_cols, "time_index").agg(expr(SALES_OR_NULL)).dropna()
    )
    return with_fitted_values(monthly, series_cols).select(
        *series_cols,
        format_period().alias("period"),
        "time_index",
        expr("sales AS actual"),
        expr("round(fitted, 2) AS predicted"),
    )
