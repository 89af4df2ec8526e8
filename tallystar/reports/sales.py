"""Reports on the warehouse sales facts. Totals use the stored amounts, including returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, year

from tallystar.functions.dates import format_period, time_index
from tallystar.functions.money import exact_sum, safe_divide
from tallystar.operators.joins import join_dimension
from tallystar.operators.ordering import top_n_per_group, with_row_number
from tallystar.plans.rollups import (
    sum_monthly_sales_by_key,
    aggregate_by_order_and_product_line,
)
from tallystar.schemas import (
    WH_CUSTOMER,
    WH_CUSTOMER_ORDER,
    WH_PRODUCT,
    WH_SALES_FACT,
    WH_TIME,
)
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

SALES_DETAIL = "sales_detail"


def total_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the grand total of the warehouse sales facts, or 0 if there are none."""
    facts = Source(spark, source).read(WH_SALES_FACT, "sales")
    return facts.agg(exact_sum("sales").alias("total_sales"))


def product_line_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank product lines by warehouse sales in descending order, breaking ties by name."""
    tables = Source(spark, source)
    products = tables.read(WH_PRODUCT, "product_code", "product_line")
    totals = _sum_sales_by_dimension(tables, products, "product_code")
    ranked = with_row_number(
        totals, [desc("total_sales"), "product_line"], "sales_rank"
    )
    return ranked.withColumn("sales_rank", expr("int(sales_rank)")).orderBy(
        "sales_rank"
    )


def monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return warehouse sales per year and month of the time dimension, in calendar order."""
    tables = Source(spark, source)
    time_dim = tables.read(WH_TIME, "order_date", "year", "month")
    return _sum_sales_by_dimension(tables, time_dim, "order_date").orderBy(
        "year", "month"
    )


def top_products_per_line_month(
    spark: SparkSession, source: str, top: int = 5
) -> DataFrame:
    """Return the best-selling products per product line and month, with their share of sales."""
    tables = Source(spark, source)
    group_keys = ["product_line", "time_index"]
    monthly = sum_monthly_sales_by_key(tables.read(WH_SALES_FACT), "product_code").join(
        tables.read(WH_PRODUCT, "product_code", "product_line"), "product_code"
    )
    line_totals = monthly.groupBy(*group_keys).agg(F.sum("sales").alias("line_sales"))
    top_products = top_n_per_group(
        monthly, group_keys, [desc("sales"), "product_code"], top, "sales_rank"
    )
    return top_products.join(line_totals, group_keys).select(
        "product_line",
        format_period().alias("period"),
        "sales_rank",
        "product_code",
        "sales",
        safe_divide("sales", "line_sales").alias("sales_share"),
    )


def price_against_msrp(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual sales with their value at list price, per product line and month."""
    tables = Source(spark, source)
    return (
        join_dimension(
            tables.read(WH_SALES_FACT), tables.read(WH_PRODUCT), ["product_code"]
        )
        .groupBy("product_line", time_index("order_date").alias("time_index"))
        .agg(
            exact_sum("sales").alias("sales"),
            exact_sum("quantity_ordered * msrp").alias("list_value"),
            expr("count(*) AS fact_count"),
            expr("count_if(price_each < msrp) AS below_list"),
        )
        .select(
            "product_line",
            format_period().alias("period"),
            "sales",
            "list_value",
            safe_divide("sales", "list_value").alias("price_ratio"),
            "fact_count",
            "below_list",
        )
    )


def sales_cube_country_line_year(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of sales, units and exact distinct orders by country, product line and year.

    A distinct count in a cube would shuffle every order eight times. Since each order has one
    country, it is enough to flag its first row overall, per line and per year, then sum the flags.
    """
    tables = Source(spark, source)
    order_countries = join_dimension(
        tables.read(WH_CUSTOMER_ORDER, "order_number", "customer_name"),
        tables.read(WH_CUSTOMER, "customer_name", "country"),
        ["customer_name"],
    )
    per_order = aggregate_by_order_and_product_line(
        tables.read(WH_SALES_FACT),
        tables.read(WH_PRODUCT),
        year("order_date").alias("year"),
    )
    line_window = Window.partitionBy("order_number").orderBy("product_line", "year")
    year_window = Window.partitionBy("order_number").orderBy("year", "product_line")
    base_aggregates = (
        per_order.join(order_countries, "order_number")
        .withColumn("line_before", lag("product_line").over(line_window))
        .withColumn("year_before", lag("year").over(year_window))
        .groupBy("country", "product_line", "year")
        .agg(
            expr("sum(sales) AS sales"),
            expr("sum(quantity) AS quantity"),
            expr("count(*) AS orders"),
            expr(
                "count_if(line_before IS DISTINCT FROM product_line) AS first_in_line"
            ),
            expr("count_if(year_before IS DISTINCT FROM year) AS first_in_year"),
            expr("count_if(line_before IS NULL) AS first_overall"),
        )
    )
    order_count = """CASE WHEN grouping(product_line) = 0 AND grouping(year) = 0 THEN sum(orders)
                          WHEN grouping(product_line) = 0 THEN sum(first_in_line)
                          WHEN grouping(year) = 0 THEN sum(first_in_year)
                          ELSE sum(first_overall) END"""
    return base_aggregates.cube("country", "product_line", "year").agg(
        exact_sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        expr(order_count).alias("order_count"),
    )


def warehouse_sales_detail(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish `sales_detail`: warehouse facts denormalized with customer, product, year and month.

    Facts without a matching order, customer, product or date are excluded.
    """
    tables = Source(spark, source)
    order_customers = join_dimension(
        tables.read(WH_CUSTOMER_ORDER, "order_number", "customer_name"),
        tables.read(WH_CUSTOMER, "customer_name", "city", "country", "deal_size"),
        ["customer_name"],
    )
    dimensions = {
        "order_number": order_customers,
        "product_code": tables.read(WH_PRODUCT),
        "order_date": tables.read(WH_TIME, "order_date", "year", "month"),
    }
    detail = facts = tables.read(WH_SALES_FACT)
    for join_key, dimension in dimensions.items():
        detail = join_dimension(detail, dimension, [join_key], keys_from=facts)
    return open_target(spark, target, SALES_DETAIL).publish(SALES_DETAIL, detail)


def _sum_sales_by_dimension(
    tables: Source, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Compute `total_sales` by the dimension's attributes, pre-aggregating on the join key."""
    return (
        tables.read(WH_SALES_FACT, join_key, "sales")
        .groupBy(join_key)
        .agg(F.sum("sales").alias("sales"))
        .join(dimension, join_key)
        .groupBy(*dimension.drop(join_key).columns)
        .agg(exact_sum("sales").alias("total_sales"))
    )
