"""Validation of star schema rows before they are loaded into the warehouse.

Each check adds a `reason` column: the first rule that the row violates, or null if the row is
valid. Lookup tables of known keys use the warehouse's column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tallystar.operators.dedup import first_per_key
from tallystar.operators.joins import join_dimension
from tallystar.operators.sizing import materialize_if_large


def check_complete(df: DataFrame) -> DataFrame:
    """Flag rows with a null in any column, which no warehouse table allows."""
    return df.withColumn("reason", _null_value_reason(df))


def check_amounts(facts: DataFrame) -> DataFrame:
    """Apply `check_complete`, treating sales that overflow the warehouse's decimal type as null."""
    return check_complete(
        facts.withColumn("sales", expr("try_cast(sales AS decimal(15,2))"))
    )


def get_complete_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose first row passes `check_complete`, without building the dimension."""
    flagged = df.withColumn("complete", _null_value_reason(df).isNull())
    first_rows = first_per_key(flagged, key, ["complete"], "first_line_id")
    return first_rows.filter("complete").select(*key)


def get_order_customer_pairs(facts: DataFrame) -> DataFrame:
    """Return each order-customer pair in the complete order facts, with its first line ID.

    An order has several facts, so the customer checks run on this much smaller set. Duplicate
    facts do not affect the result.
    """
    return (
        facts.filter(_null_value_reason(facts).isNull())
        .groupBy("ordernumber", "customername")
        .agg(F.min("first_line_id").alias("first_line_id"))
    )


def flag_known_customers(
    order_customer_pairs: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add a `known` column: true if the customer exists in `customers`, otherwise null."""
    known_customers = customers.selectExpr(
        "customer_name AS customername", "true AS known"
    )
    return join_dimension(
        order_customer_pairs, known_customers, ["customername"], "left"
    )


def validate_order_facts(
    facts: DataFrame,
    order_customer_pairs: DataFrame,
    customers: DataFrame,
    existing_orders: DataFrame,
    keys_from: DataFrame,
) -> DataFrame:
    """Check that order facts have no nulls and reference a known customer who owns the order.

    An existing order keeps its customer. A new order belongs to the first known customer on it.
    """
    existing_owners = existing_orders.selectExpr(
        "order_number AS ordernumber", "customer_name AS owner"
    )
    flagged_pairs = flag_known_customers(order_customer_pairs, customers)
    first_known_lines = flagged_pairs.groupBy("ordernumber").agg(
        expr("min(first_line_id) FILTER (WHERE known) AS first_claim")
    )
    owners = first_known_lines.join(existing_owners, "ordernumber", "left")
    checked_pairs = join_dimension(
        flagged_pairs, owners, ["ordernumber"], keys_from=order_customer_pairs
    ).selectExpr(
        "ordernumber",
        "customername",
        """CASE WHEN known IS NULL THEN 'missing_customer'
                WHEN coalesce(customername != owner, first_line_id != first_claim)
                THEN 'order_customer_conflict' END AS reason""",
    )
    rejected_pairs = materialize_if_large(
        checked_pairs.filter("reason IS NOT NULL"), derived_from=keys_from
    )
    checked = join_dimension(
        facts,
        rejected_pairs,
        ["ordernumber", "customername"],
        "left",
        keys_from=keys_from,
    )
    return checked.withColumn("reason", coalesce(_null_value_reason(facts), "reason"))


def validate_sales_facts(
    facts: DataFrame, orders: DataFrame, products: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Check that sales facts have no nulls and reference a known order and a known product.

    Dates need no referential check: the time dimension includes every date in the export.
    """
    known_orders = orders.selectExpr(
        "order_number AS ordernumber", "true AS order_known"
    )
    known_products = products.selectExpr(
        "product_code AS productcode", "true AS product_known"
    )
    checked = check_amounts(facts)
    checked = join_dimension(
        checked, known_orders, ["ordernumber"], "left", keys_from=keys_from
    )
    checked = join_dimension(
        checked, known_products, ["productcode"], "left", keys_from=keys_from
    )
    reason = """CASE WHEN reason IS NOT NULL THEN reason
                     WHEN order_known IS NULL THEN 'missing_order'
                     WHEN product_known IS NULL THEN 'missing_product' END"""
    return checked.withColumn("reason", expr(reason)).drop(
        "order_known", "product_known"
    )


def get_rejected_rows(checked: DataFrame) -> DataFrame:
    """Return rows with a `reason`. Each task has few, so they are rebalanced before writing."""
    return checked.filter("reason IS NOT NULL").hint("rebalance")


def _null_value_reason(df: DataFrame) -> Column:
    any_null = " OR ".join(f"{column} IS NULL" for column in df.columns)
    return expr(f"if({any_null}, 'null_value', NULL)")
