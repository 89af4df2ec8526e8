"""Incremental jobs that process the data added since the last run with the same target."""

from tallystar.streaming.extract import stream_extract_csv
from tallystar.streaming.orders import stream_order_summary
from tallystar.streaming.stars import stream_dim_customer, stream_fact_sales
from tallystar.streaming.totals import (
    stream_product_line_trend,
    stream_sales_by_country_month,
)
from tallystar.streaming.warehouse import stream_daily_refresh, stream_load_warehouse

__all__ = [
    "stream_daily_refresh",
    "stream_dim_customer",
    "stream_extract_csv",
    "stream_fact_sales",
    "stream_load_warehouse",
    "stream_order_summary",
    "stream_product_line_trend",
    "stream_sales_by_country_month",
]
