"""Reproducible customer value segments and the analyses built on them.

All models run Lloyd's k-means on customer totals with centroids initialised to the minimum, mean
and maximum, so they are deterministic. Non-finite order amounts are treated as 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, year

from tallystar.functions.money import exact_sum, is_finite, stable_sum
from tallystar.operators.lloyd import fit_three_means
from tallystar.plans.rollups import (
    aggregate_customer_totals,
    aggregate_by_order_and_product_line,
    get_latest_order_sales,
)
from tallystar.plans.segments import (
    SEGMENT_LABELS,
    assign_segments,
    count_customers_by_segment,
    segment_label,
    materialize_customer_totals,
    segment_customers_by_value,
    with_segments,
)
from tallystar.plans.stars import FACT_CUSTOMER_ORDER, read_complete_facts
from tallystar.schemas import WH_CUSTOMER, WH_CUSTOMER_ORDER, WH_PRODUCT, WH_SALES_FACT
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store, open_target
from tallystar.sources.tables import Source

ALL_SEGMENTS = "All"
NO_ORDERS = "No Orders"
SEGMENT_MODEL = "segment_model"


def customer_segments_reproducible(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's total sales, Low, Medium or High Value segment, and its centroid."""
    return segment_customers_by_value(Source(spark, source).read(WH_CUSTOMER_ORDER))


def customer_segment_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers in each value segment, sorted alphabetically by label."""
    return count_customers_by_segment(
        customer_segments_reproducible(spark, source)
    ).orderBy("segment_label")


def customer_segment_filter(
    spark: SparkSession, source: str, segment: str = "Medium Value"
) -> DataFrame:
    """Return the customers in one value segment, or every customer for 'All', sorted by name."""
    if segment not in (*SEGMENT_LABELS, ALL_SEGMENTS):
        raise ValueError(f"segment must be one of {(*SEGMENT_LABELS, ALL_SEGMENTS)}")
    customers = customer_segments_reproducible(spark, source)
    if segment != ALL_SEGMENTS:
        customers = customers.filter(col("segment_label") == segment)
    return customers.select("customer_name", "segment_label").orderBy("customer_name")


def segments_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Fit value segments per country, so small markets get their own segment boundaries.

    All countries are clustered in the same passes over the data.
    """
    tables = Source(spark, source)
    totals = materialize(
        aggregate_customer_totals(tables.read(WH_CUSTOMER_ORDER))
        .join(tables.read(WH_CUSTOMER, "customer_name", "country"), "customer_name")
        .selectExpr("customer_name", "country AS cohort", "total_sales AS value")
    )
    return (
        assign_segments(totals, fit_three_means(totals))
        .groupBy(expr("cohort AS country"), "segment_label")
        .agg(
            expr("count(*) AS customers"),
            expr("min(value) AS min_total"),
            expr("first(centre) AS centre"),
            expr("max(value) AS max_total"),
        )
    )


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Count customer transitions between value segments across consecutive years with sales.

    Each year is segmented independently. A customer with no sales in one of the two years is
    labelled 'No Orders' for that year.
    """
    tables = Source(spark, source)
    totals = materialize(
        tables.read(WH_SALES_FACT)
        .groupBy("order_number", year("order_date").alias("cohort"))
        .agg(F.sum("sales").alias("sales"))
        .join(
            tables.read(WH_CUSTOMER_ORDER, "order_number", "customer_name"),
            "order_number",
        )
        .groupBy("customer_name", "cohort")
        .agg(expr("double(sum(sales)) AS value"))
    )
    centroids = fit_three_means(totals)
    years = centroids.selectExpr("cohort AS from_year")
    from_years = years.intersect(years.selectExpr("from_year - 1"))
    stacked_labels = assign_segments(totals, centroids).selectExpr(
        "customer_name",
        "stack(2, cohort, segment_label, NULL, cohort - 1, NULL, segment_label) "
        "AS (from_year, from_label, to_label)",
    )
    transitions = (
        stacked_labels.groupBy("customer_name", "from_year")
        .agg(
            expr(f"coalesce(max(from_label), '{NO_ORDERS}') AS from_label"),
            expr(f"coalesce(max(to_label), '{NO_ORDERS}') AS to_label"),
        )
        .groupBy("from_year", "from_label", "to_label")
        .agg(count("*").alias("customers"))
    )
    return transitions.join(from_years, "from_year", "left_semi")


def segment_product_line_mix(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales, quantity and distinct customers by value segment and product line."""
    tables = Source(spark, source)
    orders = tables.read(WH_CUSTOMER_ORDER)
    return (
        aggregate_by_order_and_product_line(
            tables.read(WH_SALES_FACT), tables.read(WH_PRODUCT)
        )
        .join(orders.select("order_number", "customer_name"), "order_number")
        .groupBy("customer_name", "product_line")
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
        .join(segment_customers_by_value(orders), "customer_name")
        .groupBy("segment_label", "product_line")
        .agg(
            exact_sum("sales").alias("sales"),
            F.sum("quantity").alias("quantity"),
            count("*").alias("customers"),
        )
    )


def segment_new_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train value segments on the warehouse, publish `segment_model`, and assign new customers."""
    centroids = fit_three_means(
        materialize_customer_totals(Source(spark, source).read(WH_CUSTOMER_ORDER))
    )
    model = centroids.selectExpr("posexplode(centres) AS (segment, centre)").select(
        segment_label("segment").alias("segment_label"), "centre"
    )
    store = open_target(spark, target, "segments")
    store.publish(SEGMENT_MODEL, model)
    return assign_new_customers(spark, source, store.folder.root)


def assign_new_customers(
    spark: SparkSession, source: str, model_folder: str
) -> DataFrame:
    """Apply a published `segment_model` to customers in the export who have no warehouse orders.

    Totals use the last complete line of each order, matching what a warehouse load would store.
    """
    tables = Source(spark, source)
    model = Store(spark, model_folder).read(SEGMENT_MODEL)
    centroids = sorted(row.centre for row in model.take(len(SEGMENT_LABELS)))
    facts = read_complete_facts(tables, FACT_CUSTOMER_ORDER).filter(is_finite("sales"))
    existing_customers = (
        tables.read(WH_CUSTOMER_ORDER)
        .selectExpr("customer_name AS customername")
        .distinct()
    )
    totals = (
        get_latest_order_sales(facts)
        .groupBy("customername")
        .agg(stable_sum("sales").alias("value"))
        .join(existing_customers, "customername", "left_anti")
        .withColumn("centres", lit(centroids or None).cast("array<double>"))
        .filter("centres IS NOT NULL")
    )
    return with_segments(totals).selectExpr(
        "customername", "value AS total_sales", "segment_label"
    )
