"""Data quality checks on the warehouse, before and after a load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallystar.functions.dates import format_period, time_index
from tallystar.functions.money import exact_sum
from tallystar.operators.dedup import last_per_key
from tallystar.plans.stars import FACT_SALES, read_complete_facts
from tallystar.schemas import (
    WH_CUSTOMER,
    WH_CUSTOMER_ORDER,
    WH_LOCATION,
    WH_PRODUCT,
    WH_SALES_BY_LOCATION,
    WH_SALES_FACT,
    WH_TIME,
    Table,
)
from tallystar.sources.tables import Source

# Check name -> (table to check, referenced table, join keys).
_REFERENTIAL_CHECKS = {
    "order_without_customer": (WH_CUSTOMER_ORDER, WH_CUSTOMER, ["customer_name"]),
    "order_without_facts": (WH_CUSTOMER_ORDER, WH_SALES_FACT, ["order_number"]),
    "fact_without_order": (WH_SALES_FACT, WH_CUSTOMER_ORDER, ["order_number"]),
    "fact_without_product": (WH_SALES_FACT, WH_PRODUCT, ["product_code"]),
    "fact_without_time": (WH_SALES_FACT, WH_TIME, ["order_date"]),
    "location_fact_without_location": (
        WH_SALES_BY_LOCATION,
        WH_LOCATION,
        ["customer_name"],
    ),
    "location_fact_without_order": (
        WH_SALES_BY_LOCATION,
        WH_CUSTOMER_ORDER,
        ["order_number", "customer_name"],
    ),
}


def load_change_preview(spark: SparkSession, source: str) -> DataFrame:
    """Preview the changes a load would make to the sales facts, per month, without writing.

    Each key is classified as new, changed, same or absent. Absent keys are stored but missing from
    the export, so a load leaves them unchanged. Order and product references are not validated.
    """
    tables = Source(spark, source)
    key_columns = list(WH_SALES_FACT.key)
    facts = read_complete_facts(tables, FACT_SALES)
    incoming = facts.toDF(
        *key_columns, "new_quantity", "new_price", "new_sales", "first_line_id"
    )
    status = """CASE WHEN sales IS NULL THEN 'new'
                     WHEN new_sales IS NULL THEN 'absent'
                     WHEN quantity_ordered = new_quantity AND price_each = new_price
                          AND sales = new_sales THEN 'same'
                     ELSE 'changed' END"""
    return (
        last_per_key(incoming, key_columns, ["new_quantity", "new_price"])
        .join(tables.read(WH_SALES_FACT), key_columns, "full")
        .withColumn("new_sales", expr("new_quantity * new_price"))
        .groupBy(
            time_index("order_date").alias("time_index"), expr(status).alias("status")
        )
        .agg(
            count("*").alias("key_count"),
            exact_sum("sales").alias("stored_sales"),
            exact_sum("new_sales").alias("incoming_sales"),
        )
        .select(
            format_period().alias("period"),
            "status",
            "key_count",
            "stored_sales",
            "incoming_sales",
        )
    )


def warehouse_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Run eight integrity checks and return the checked and failed row counts for each.

    Seven check referential integrity. The last counts locations whose country or address differs
    from the customer record.
    """
    tables = Source(spark, source)
    checks = [
        _summarize_check(name, _flag_unmatched_keys(tables, *spec))
        for name, spec in _REFERENTIAL_CHECKS.items()
    ]
    customers = tables.read(WH_CUSTOMER).selectExpr(
        "customer_name", "country AS customer_country", "address AS customer_address"
    )
    location_results = (
        tables.read(WH_LOCATION)
        .join(customers, "customer_name", "left")
        .selectExpr(
            "1 AS count",
            "country != customer_country OR address != customer_address AS failed",
        )
    )
    return reduce(
        DataFrame.union,
        [*checks, _summarize_check("location_differs_from_customer", location_results)],
    )


def _flag_unmatched_keys(
    tables: Source, table: Table, referenced: Table, join_keys: list[str]
) -> DataFrame:
    matches = _count_rows_by_key(tables, referenced, join_keys).withColumnRenamed(
        "count", "matches"
    )
    return (
        _count_rows_by_key(tables, table, join_keys)
        .join(matches, join_keys, "left")
        .selectExpr("count", "matches IS NULL AS failed")
    )


def _count_rows_by_key(tables: Source, table: Table, columns: list[str]) -> DataFrame:
    """Count rows per key. Pre-aggregating both sides of a join avoids skew from hot keys."""
    rows = tables.read(table, *columns)
    if set(table.key) <= set(columns):
        return rows.withColumn("count", lit(1))
    return rows.groupBy(*columns).count()


def _summarize_check(name: str, results: DataFrame) -> DataFrame:
    return results.selectExpr(
        f"'{name}' AS check_name",
        "coalesce(sum(count), 0) AS rows_checked",
        "coalesce(sum(count) FILTER (WHERE failed), 0) AS rows_failed",
    )
