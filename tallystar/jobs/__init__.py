"""Batch jobs that extract, transform, load and publish data."""

from tallystar.jobs.backlog import load_successive_exports
from tallystar.jobs.daily import daily_refresh
from tallystar.jobs.dashboard import (
    dashboard_chart_json,
    dashboard_refresh,
    product_line_chart_json,
)
from tallystar.jobs.deliveries import (
    etl_stars_from_deliveries,
    load_mixed_date_deliveries,
)
from tallystar.jobs.etl import etl_customer_order, etl_sales, etl_sales_by_location
from tallystar.jobs.exports import (
    publish_customer_csv,
    publish_star_csv,
    published_tables,
)
from tallystar.jobs.extract import csv_quarantine, extract_csv
from tallystar.jobs.history import customer_location_history
from tallystar.jobs.load import (
    load_warehouse,
    rejects_customer_order,
    rejects_dimensions,
    rejects_sales_by_location,
    rejects_sales_fact,
    upsert_customer,
    upsert_customer_order,
    upsert_location,
    upsert_product,
    upsert_sales_by_location,
    upsert_sales_fact,
    upsert_time,
)

__all__ = [
    "csv_quarantine",
    "customer_location_history",
    "daily_refresh",
    "dashboard_chart_json",
    "dashboard_refresh",
    "etl_customer_order",
    "etl_sales",
    "etl_sales_by_location",
    "etl_stars_from_deliveries",
    "extract_csv",
    "load_mixed_date_deliveries",
    "load_successive_exports",
    "load_warehouse",
    "product_line_chart_json",
    "publish_customer_csv",
    "publish_star_csv",
    "published_tables",
    "rejects_customer_order",
    "rejects_dimensions",
    "rejects_sales_by_location",
    "rejects_sales_fact",
    "upsert_customer",
    "upsert_customer_order",
    "upsert_location",
    "upsert_product",
    "upsert_sales_by_location",
    "upsert_sales_fact",
    "upsert_time",
]
