"""Dimension table reports, ordered by each key's first occurrence in the export."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.stars import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    read_star,
)
from tallystar.sources.tables import Source


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Return each product with the product line and list price of its first export line."""
    return read_star(Source(spark, source), DIM_PRODUCT).orderBy("first_line_id")


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer with the contact details and deal size of its first export line."""
    return read_star(Source(spark, source), DIM_CUSTOMER).orderBy("first_line_id")


def dim_location(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer with the product line, country and address of its first export line."""
    return read_star(Source(spark, source), DIM_LOCATION).orderBy("first_line_id")


def dim_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each order date with its month and year; all unparseable dates share one null row."""
    return read_star(Source(spark, source), DIM_TIME).orderBy("first_line_id")
