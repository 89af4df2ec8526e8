"""Aggregations of warehouse tables shared by several reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import time_index
from tallystar.functions.money import exact_sum, finite_or_zero, stable_sum
from tallystar.operators.dedup import last_per_key
from tallystar.operators.joins import join_dimension


def aggregate_customer_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `total_sales` and any extra aggregates per customer; non-finite sales count as 0."""
    cleaned_orders = orders.withColumn("sales", finite_or_zero("sales"))
    return cleaned_orders.groupBy("customer_name").agg(
        stable_sum("sales").alias("total_sales"), *extra_aggs
    )


def get_latest_order_sales(order_facts: DataFrame) -> DataFrame:
    """Return the latest `sales` per customer and order, which is the value a load would keep."""
    return last_per_key(order_facts, ["customername", "ordernumber"], ["sales"])


def sum_monthly_sales_by_key(facts: DataFrame, key: str) -> DataFrame:
    """Return the exact sum of `sales` in a warehouse fact table per `key` and `time_index`."""
    month = time_index("order_date").alias("time_index")
    return facts.groupBy(key, month).agg(exact_sum("sales").alias("sales"))


def sum_monthly_sales_by_attribute(
    facts: DataFrame, dimension: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Return exact `sales` per dimension attribute and `time_index`, excluding unmatched facts."""
    matched = sum_monthly_sales_by_key(facts, key).join(
        dimension.select(key, attribute), key
    )
    return matched.groupBy(attribute, "time_index").agg(
        exact_sum("sales").alias("sales")
    )


def aggregate_by_order_and_product_line(
    facts: DataFrame, products: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Sum `sales` and `quantity` per order and product line; even large orders yield few rows."""
    product_lines = products.select("product_code", "product_line")
    return (
        join_dimension(facts, product_lines, ["product_code"])
        .groupBy("order_number", "product_line", *extra_keys)
        .agg(F.sum("sales").alias("sales"), F.sum("quantity_ordered").alias("quantity"))
    )
