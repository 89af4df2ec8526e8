"""DuckDB reference queries for testing each stream's result after all input is processed."""

from tallystar.jobs import sql as jobs
from tallystar.plans.sql import (
    EXTRACTION_CTES,
    LINEAR_FIT_AGGREGATES,
    STAR_CTES,
    build_query,
)
from tallystar.quality import sql as quality

STREAM_LOAD_WAREHOUSE = jobs.UPSERT_SALES_FACT
STREAM_DAILY_REFRESH = jobs.DAILY_REFRESH
STREAM_DIM_CUSTOMER = build_query(STAR_CTES, "FROM dim_customer")
STREAM_FACT_SALES = build_query(
    STAR_CTES, "SELECT * EXCLUDE first_line_id FROM fact_sales"
)

STREAM_EXTRACT_CSV = build_query(
    EXTRACTION_CTES,
    """
SELECT file_name, count(s.line_id) AS accepted_records, count(reason) AS refused_records,
       coalesce(sum(s.quantityordered), 0)::BIGINT AS quantity
FROM headers LEFT JOIN verdicts v USING (file_name) LEFT JOIN staged s ON s.line_id = v.line_id
GROUP BY 1""",
)

STREAM_ORDER_SUMMARY = f"""
SELECT customername, order_count, last_line_sales AS total_sales
FROM ({quality.ORDER_VALUE_LAST_VS_SUM})"""

STREAM_SALES_BY_COUNTRY_MONTH = build_query(
    STAR_CTES,
    """
SELECT country, strftime(orderdate, '%Y-%m') AS period, sum(sales) AS sales, count(*) AS fact_count
FROM fact_sales_by_location LEFT JOIN wh_location ON customername = customer_name
WHERE orderdate IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2""",
)

STREAM_PRODUCT_LINE_TREND = build_query(
    STAR_CTES,
    f"""
SELECT product_line, {LINEAR_FIT_AGGREGATES}
FROM (SELECT product_line, year(orderdate) * 12 + month(orderdate) AS time_index,
             sum(sales) AS sales
      FROM fact_sales JOIN wh_product ON productcode = product_code
      WHERE orderdate IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2)
GROUP BY 1""",
)
