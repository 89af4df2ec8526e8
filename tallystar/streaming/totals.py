"""Streaming aggregates over order lines. Each micro-batch adds only its delta to the totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallystar.functions.dates import format_period, time_index
from tallystar.functions.money import exact_sum
from tallystar.operators.regression import fit_linear_trends
from tallystar.plans.stars import FACT_SALES, FACT_SALES_BY_LOCATION
from tallystar.schemas import WH_LOCATION, WH_PRODUCT
from tallystar.sources.store import Store
from tallystar.sources.tables import Source
from tallystar.streaming.runner import (
    add_to_totals,
    append_new_facts,
    run_stream,
    stream_lines,
)

COUNTRY_MONTHS = "live_country_months"
LINE_MONTHS = "live_product_line_months"
LINE_TRENDS = "live_product_line_trends"


def stream_sales_by_country_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sales totals and fact counts per country and month in `live_country_months`.

    Late-arriving lines update their month, and duplicates are counted once. Customers without a
    stored location are grouped under a null country.
    """
    lines = stream_lines(spark, source, [FACT_SALES_BY_LOCATION], files_per_batch)
    process_batch = partial(_update_country_totals, source)
    store = run_stream("stream_sales_by_country_month", lines, target, process_batch)
    return store.read(COUNTRY_MONTHS)


def stream_product_line_trend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refit each product line's monthly trend in `live_product_line_trends` after every batch."""
    lines = stream_lines(spark, source, [FACT_SALES], files_per_batch)
    store = run_stream(
        "stream_product_line_trend",
        lines,
        target,
        partial(_update_product_line_trends, source),
    )
    return store.read(LINE_TRENDS)


def _update_country_totals(source: str, batch: DataFrame, store: Store) -> None:
    locations = Source(store.spark, source).read(
        WH_LOCATION, "customer_name", "country"
    )
    new_facts = append_new_facts(
        store, "seen_location_facts", FACT_SALES_BY_LOCATION, batch
    )
    deltas = (
        _aggregate_monthly_sales(new_facts, "customername")
        .join(locations.toDF("customername", "country"), "customername", "left")
        .select("country", format_period().alias("period"), "sales", "fact_count")
    )
    agg_exprs = exact_sum("sales").alias("sales"), F.sum("fact_count").alias(
        "fact_count"
    )
    add_to_totals(store, COUNTRY_MONTHS, deltas, ["country", "period"], *agg_exprs)


def _update_product_line_trends(source: str, batch: DataFrame, store: Store) -> None:
    products = Source(store.spark, source).read(
        WH_PRODUCT, "product_code", "product_line"
    )
    new_facts = append_new_facts(store, "seen_sales_facts", FACT_SALES, batch)
    group_keys = ["product_line", "time_index"]
    deltas = (
        _aggregate_monthly_sales(new_facts, "productcode")
        .join(products.toDF("productcode", "product_line"), "productcode")
        .select(*group_keys, "sales")
    )
    add_to_totals(
        store, LINE_MONTHS, deltas, group_keys, exact_sum("sales").alias("sales")
    )
    store.replace(
        LINE_TRENDS, fit_linear_trends(store.read(LINE_MONTHS), ["product_line"])
    )


def _aggregate_monthly_sales(facts: DataFrame, group_key: str) -> DataFrame:
    return (
        facts.filter("orderdate IS NOT NULL AND sales IS NOT NULL")
        .groupBy(group_key, time_index("orderdate").alias("time_index"))
        .agg(exact_sum("sales").alias("sales"), count("*").alias("fact_count"))
    )
