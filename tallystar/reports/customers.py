"""Reports on customers and their orders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, expr, lag

from tallystar.functions.money import stable_sum
from tallystar.operators.ordering import top_n_per_group
from tallystar.plans.charts import aggregate_customer_sales
from tallystar.plans.rollups import aggregate_customer_totals
from tallystar.plans.stars import clean_lines
from tallystar.schemas import ORDER_LINES, WH_CUSTOMER, WH_CUSTOMER_ORDER
from tallystar.sources.tables import Source

_ORDERS_PER_BUCKET = 4096


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return total sales per customer from the warehouse orders, unrounded and sorted by name."""
    tables = Source(spark, source)
    orders = tables.read(WH_CUSTOMER_ORDER, "customer_name", "sales")
    customers = tables.read(WH_CUSTOMER, "customer_name")
    return aggregate_customer_sales(orders, customers).orderBy("customer_name")


def top_customers_per_country(
    spark: SparkSession, source: str, top: int = 10
) -> DataFrame:
    """Return each country's top customers by sales rounded to cents, breaking ties by name."""
    tables = Source(spark, source)
    orders = tables.read(WH_CUSTOMER_ORDER, "customer_name", "sales")
    totals = (
        aggregate_customer_totals(orders, count("*").alias("order_count"))
        .withColumn("total_sales", F.round("total_sales", 2))
        .join(tables.read(WH_CUSTOMER, "customer_name", "country"), "customer_name")
    )
    sort_order = [desc("total_sales"), "customer_name"]
    return top_n_per_group(totals, ["country"], sort_order, top, "sales_rank").select(
        "country", "sales_rank", "customer_name", "total_sales", "order_count"
    )


def sales_by_deal_size(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customers, orders, sales and mean days between orders by country and deal size.

    Customers without orders are included.
    """
    tables = Source(spark, source)
    per_customer = aggregate_customer_totals(
        tables.read(WH_CUSTOMER_ORDER),
        count("*").alias("order_count"),
        F.sum("days_since_last_order").alias("days"),
    )
    return (
        tables.read(WH_CUSTOMER, "customer_name", "country", "deal_size")
        .join(per_customer, "customer_name", "left")
        .groupBy("country", "deal_size")
        .agg(
            expr("count(*) AS customers"),
            expr("coalesce(sum(order_count), 0) AS order_count"),
            stable_sum("total_sales").alias("total_sales"),
            expr("sum(days) / sum(order_count) AS mean_days_since_last_order"),
        )
    )


def days_since_last_order(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with the customer's previous order and the days between their dates.

    An order's date is the earliest date of its lines. Same-day orders are sorted by order number.
    """
    export = Source(spark, source).read(
        ORDER_LINES, "customername", "ordernumber", "orderdate"
    )
    orders = clean_lines(export).groupBy("customername", "ordernumber")
    return with_previous_order(
        orders.agg(F.min("orderdate").alias("orderdate")).dropna()
    )


def with_previous_order(orders: DataFrame) -> DataFrame:
    """Add `previous_ordernumber` and `days_since_previous` to distinct, dated orders.

    A window partitioned only by customer would send all orders of a hot customer to one task. To
    avoid this skew, the lag is computed in stages: within each day's order number buckets, across
    that day's buckets, and finally across the customer's days. Each stage passes only the first
    and last order of each group to the next.
    """
    columns = ("customername", "ordernumber", "orderdate", "previous_ordernumber")
    order_ranges = orders.selectExpr(
        "*",
        f"ordernumber div {_ORDERS_PER_BUCKET} AS stretch",
        "ordernumber AS last_ordernumber",
    )
    stage_results = []
    for partition_keys in (
        ("customername", "orderdate", "stretch"),
        ("customername", "orderdate"),
    ):
        order_ranges = order_ranges.repartition(*partition_keys)
        order_window = Window.partitionBy(*partition_keys).orderBy("ordernumber")
        stage_results.append(
            order_ranges.withColumn(
                "previous_ordernumber", lag("last_ordernumber").over(order_window)
            )
            .filter("previous_ordernumber IS NOT NULL")
            .selectExpr(*columns, "0 AS days_since_previous")
        )
        order_ranges = order_ranges.groupBy(*partition_keys).agg(
            F.min("ordernumber").alias("ordernumber"),
            F.max("last_ordernumber").alias("last_ordernumber"),
        )
    date_window = Window.partitionBy("customername").orderBy("orderdate")
    stage_results.append(
        order_ranges.withColumn(
            "previous_ordernumber", lag("last_ordernumber").over(date_window)
        ).select(*columns, datediff("orderdate", lag("orderdate").over(date_window)))
    )
    return reduce(DataFrame.union, stage_results)
