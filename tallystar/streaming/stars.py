"""Incrementally update star schema tables from order lines that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.joins import join_on
from tallystar.operators.sizing import materialize_if_large
from tallystar.plans.stars import DIM_CUSTOMER, FACT_SALES
from tallystar.sources.store import Store
from tallystar.streaming.runner import (
    append_new_rows,
    append_new_facts,
    run_stream,
    stream_lines,
)

LIVE_FACT_SALES = "live_fact_sales"
LIVE_DIM_CUSTOMER = "live_dim_customer"


def stream_fact_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append sales facts to `live_fact_sales`, dropping duplicates however late they arrive."""
    lines = stream_lines(spark, source, [FACT_SALES], files_per_batch)
    return run_stream("stream_fact_sales", lines, target, _append_facts).read(
        LIVE_FACT_SALES
    )


def stream_dim_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `live_dim_customer` from each customer's earliest line, even if it arrives late."""
    lines = stream_lines(spark, source, [DIM_CUSTOMER], files_per_batch)
    store = run_stream("stream_dim_customer", lines, target, _merge_customers)
    return store.read(LIVE_DIM_CUSTOMER)


def _append_facts(batch: DataFrame, store: Store) -> None:
    append_new_facts(store, LIVE_FACT_SALES, FACT_SALES, batch)


def _merge_customers(batch: DataFrame, store: Store) -> None:
    """Append new customers, rewriting the table only if a customer's earliest line arrives late."""
    customers = DIM_CUSTOMER.build(batch)
    if store.has(LIVE_DIM_CUSTOMER):
        customers = materialize_if_large(customers)
        published = store.read(LIVE_DIM_CUSTOMER)
        published_line_ids = published.selectExpr(
            *DIM_CUSTOMER.key, "first_line_id AS published_line_id"
        )
        matched = join_on(
            customers, published_line_ids, DIM_CUSTOMER.key, null_safe=True
        )
        if not matched.filter("first_line_id < published_line_id").isEmpty():
            store.replace(LIVE_DIM_CUSTOMER, DIM_CUSTOMER.merge(published, customers))
            return
    append_new_rows(store, LIVE_DIM_CUSTOMER, customers, DIM_CUSTOMER.key)
