"""Streaming sales totals per customer, where each order's latest line determines its value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallystar.functions.money import stable_sum
from tallystar.operators.joins import colocate, join_dimension
from tallystar.plans.rollups import get_latest_order_sales
from tallystar.plans.stars import FACT_CUSTOMER_ORDER, get_complete_lines_by_order
from tallystar.sources.blocks import OrderBlocks
from tallystar.sources.store import Store
from tallystar.streaming.runner import run_stream, stream_lines

ORDER_SUMMARY = "live_order_summary"

_SEEN_FACTS = "seen_order_facts"
_ORDER_VALUES = "live_order_values"


def stream_order_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each customer's order count and total sales in `live_order_summary`.

    An order's value is the sales amount of its latest distinct line. A correction therefore
    replaces the earlier value in the total, and a redelivered duplicate never restores it.
    """
    lines = stream_lines(spark, source, [FACT_CUSTOMER_ORDER], files_per_batch)
    return run_stream(
        "stream_order_summary", lines, target, _recompute_order_summary
    ).read(ORDER_SUMMARY)


def _recompute_order_summary(batch: DataFrame, store: Store) -> None:
    """Recompute the values of the batch's orders and re-aggregate the affected customers.

    Subtracting an old value instead would permanently leave its rounding error in the total.
    """
    blocks = OrderBlocks.touched_by(store, batch)
    facts = blocks.append(
        _SEEN_FACTS, FACT_CUSTOMER_ORDER.build(get_complete_lines_by_order(batch))
    )
    if not store.has(ORDER_SUMMARY):
        blocks.replace(_ORDER_VALUES, get_latest_order_sales(facts))
        store.replace(ORDER_SUMMARY, _summarize_orders(store.read(_ORDER_VALUES)))
        return

    def join_batch_keys(df: DataFrame, join_key: str, how: str) -> DataFrame:
        return join_dimension(df, facts.select(join_key).distinct(), [join_key], how)

    affected_facts = join_batch_keys(
        blocks.read(_SEEN_FACTS), "ordernumber", "left_semi"
    )
    history = FACT_CUSTOMER_ORDER.merge(colocate(affected_facts, ["ordernumber"]))
    unchanged_orders = join_batch_keys(
        blocks.read(_ORDER_VALUES), "ordernumber", "left_anti"
    )
    blocks.replace(
        _ORDER_VALUES, unchanged_orders.unionByName(get_latest_order_sales(history))
    )

    customer_orders = join_batch_keys(
        store.read(_ORDER_VALUES), "customername", "left_semi"
    )
    unchanged_customers = join_batch_keys(
        store.read(ORDER_SUMMARY), "customername", "left_anti"
    )
    store.replace(
        ORDER_SUMMARY,
        unchanged_customers.unionByName(_summarize_orders(customer_orders)),
    )


def _summarize_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customername").agg(
        count("*").alias("order_count"), stable_sum("sales").alias("total_sales")
    )
