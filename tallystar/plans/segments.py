"""Value segments: customers split three ways by their total sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from tallystar.operators.joins import join_dimension
from tallystar.operators.lloyd import nearest_centre, fit_three_means
from tallystar.plans.rollups import aggregate_customer_totals
from tallystar.sources.scratch import materialize

# Segment names, by ascending centre.
SEGMENT_LABELS = ("Low Value", "Medium Value", "High Value")

# The cohort of customers that are all segmented together.
GLOBAL_COHORT = 0


def segment_label(index: str) -> Column:
    """The name of the segment with this zero-based index."""
    labels = ", ".join(f"'{label}'" for label in SEGMENT_LABELS)
    return expr(f"elt({index} + 1, {labels})")


def materialize_customer_totals(orders: DataFrame) -> DataFrame:
    """Each customer's total as `value`, in one cohort, stored for the passes of a clustering."""
    totals = aggregate_customer_totals(orders)
    return materialize(
        totals.selectExpr(
            "customer_name", f"{GLOBAL_COHORT} AS cohort", "total_sales AS value"
        )
    )


def with_segments(totals: DataFrame) -> DataFrame:
    """Add the `segment` index, `segment_label` and `centre` of the `centres` nearest to `value`."""
    return totals.withColumn("segment", nearest_centre("value")).withColumns(
        {"segment_label": segment_label("segment"), "centre": expr("centres[segment]")}
    )


def assign_segments(totals: DataFrame, centres: DataFrame) -> DataFrame:
    """`with_segments`, where each total takes the centres of its cohort."""
    return with_segments(join_dimension(totals, centres, ["cohort"]))


def segment_customers_by_value(orders: DataFrame) -> DataFrame:
    """Every customer's total and segment, the same on every run and cluster size."""
    totals = materialize_customer_totals(orders)
    return assign_segments(totals, fit_three_means(totals)).selectExpr(
        "customer_name", "value AS total_sales", "segment_label", "centre"
    )


def count_customers_by_segment(segments: DataFrame) -> DataFrame:
    """The number of `customers` in each segment that has any."""
    return segments.groupBy("segment_label").agg(count("*").alias("customers"))
