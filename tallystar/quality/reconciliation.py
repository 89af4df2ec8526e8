"""Reconcile totals across reports by comparing the effect of each business rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, max_by

from tallystar.functions.dates import time_index
from tallystar.functions.money import exact_sum, is_finite, stable_sum
from tallystar.operators.series import label_months
from tallystar.plans.stars import (
    FACT_CUSTOMER_ORDER,
    FACT_SALES,
    clean_lines,
    get_complete_lines_by_order,
    read_complete_facts,
)
from tallystar.schemas import ORDER_LINES
from tallystar.sources.tables import Source

_AMOUNT = FACT_SALES.computed["sales"]
_AMOUNT_TOLERANCE = 0.005


def reconcile_fact_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly sales as delivered, after deduplication and after last-write-wins upserts.

    The location star drops more than the product star at both steps, because neither its facts
    nor its key distinguish between products within an order.
    """
    export_df = Source(spark, source).read(
        ORDER_LINES, "line_id", "customername", *FACT_SALES.key
    )
    unpivot_by_star = (
        "stack(2, true, productcode, false, customername) AS (by_product, subject)"
    )
    key_columns = ("by_product", "ordernumber", "subject", "orderdate")
    return (
        clean_lines(get_complete_lines_by_order(export_df))
        .selectExpr("*", unpivot_by_star)
        .groupBy(*key_columns, "quantityordered", "priceeach")
        .agg(expr("count(*) AS copies"), expr("min(line_id) AS first_line_id"))
        .withColumn("amount", expr(_AMOUNT))
        .groupBy(*key_columns)
        .agg(
            expr("sum(amount * copies) FILTER (WHERE by_product) AS delivered"),
            expr("sum(amount) AS facts"),
            expr("max_by(amount, first_line_id) AS loaded"),
        )
        .groupBy(time_index("orderdate").alias("time_index"))
        .agg(
            exact_sum("delivered").alias("delivered_sales"),
            exact_sum("if(by_product, facts, NULL)").alias("product_fact_sales"),
            exact_sum("if(by_product, loaded, NULL)").alias("product_loaded_sales"),
            exact_sum("if(by_product, NULL, facts)").alias("location_fact_sales"),
            exact_sum("if(by_product, NULL, loaded)").alias("location_loaded_sales"),
        )
        .transform(label_months)
    )


def order_value_last_vs_sum(spark: SparkSession, source: str) -> DataFrame:
    """Compare customer sales from all facts with sales from the last fact per order, as loaded."""
    return (
        read_complete_facts(Source(spark, source), FACT_CUSTOMER_ORDER)
        .groupBy("customername", "ordernumber")
        .agg(
            stable_sum("sales").alias("total"),
            max_by("sales", "first_line_id").alias("last"),
        )
        .groupBy("customername")
        .agg(
            count("*").alias("order_count"),
            stable_sum("total").alias("all_lines_sales"),
            stable_sum("last").alias("last_line_sales"),
        )
    )


def sales_definition_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare billed sales with quantity times price, by month and each row's own product line.

    Also counts lines billed more than half a cent above or below the computed amount.
    """
    export_df = Source(spark, source).read(
        ORDER_LINES, "orderdate", "productline", "quantityordered", "priceeach", "sales"
    )
    valid_df = export_df.dropna(subset=["quantityordered", "priceeach"]).filter(
        is_finite("sales")
    )
    return (
        clean_lines(valid_df)
        .withColumn("computed", expr(_AMOUNT))
        .withColumn("gap", expr("sales - double(computed)"))
        .groupBy(time_index("orderdate").alias("time_index"), "productline")
        .agg(
            count("*").alias("line_count"),
            stable_sum("sales").alias("billed_sales"),
            exact_sum("computed").alias("computed_sales"),
            expr(f"count_if(gap > {_AMOUNT_TOLERANCE}) AS billed_higher"),
            expr(f"count_if(gap < -{_AMOUNT_TOLERANCE}) AS billed_lower"),
        )
        .transform(label_months)
    )


def late_delivery_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Compare sales at month-end close with final sales, including late-arriving facts.

    A fact is late if it was first received after the first day of the next month; redelivery
    does not make it late.
    """
    export_df = Source(spark, source).read(ORDER_LINES, "received_at", *FACT_SALES.key)
    return (
        clean_lines(export_df.dropna(subset=["quantityordered", "priceeach"]))
        .groupBy(*FACT_SALES.key)
        .agg(expr("date(min(received_at)) > date_add(last_day(orderdate), 1) AS late"))
        .withColumn("sales", expr(_AMOUNT))
        .groupBy(time_index("orderdate").alias("time_index"))
        .agg(
            exact_sum("if(late, NULL, sales)").alias("sales_at_close"),
            exact_sum("sales").alias("final_sales"),
            count_if("late").alias("late_facts"),
        )
        .transform(label_months)
    )
