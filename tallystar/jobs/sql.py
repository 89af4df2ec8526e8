"""DuckDB reference queries that give the expected output of the batch jobs in tests."""

from tallystar.models import sql as models
from tallystar.plans.sql import (
    EXTRACTION_CTES,
    LOAD_CTES,
    STAR_CTES,
    day,
    build_extraction_ctes,
    build_star_ctes,
    build_query,
)
from tallystar.plans.stars import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    STAR_TABLES,
    StarTable,
)
from tallystar.reports import sql as reports
from tallystar.schemas import SOURCE_TYPES, WAREHOUSE, Table


def _result_cte_name(table: StarTable | Table) -> str:
    """Return the name of the CTE that holds a table's rows after a run."""
    return table.name.replace("wh_", "loaded_").replace("dim_time_loc", "dim_time")


EXTRACT_CSV = build_query(EXTRACTION_CTES, "FROM staged")
CSV_QUARANTINE = build_query(
    EXTRACTION_CTES,
    """
SELECT line_id, file_name, line_no, raw_text, reason,
       CASE WHEN reason = 'bad_number' THEN unreadable END AS bad_column
FROM verdicts WHERE reason IS NOT NULL""",
)

_CALENDAR = "month(orderdate)::INT AS month, year(orderdate)::INT AS year"
_PRODUCT_FACTS = f"SELECT * EXCLUDE (first_line_id, period, time_index), {_CALENDAR} FROM product_facts"
_LOCATION_FACTS = (
    f"SELECT * EXCLUDE (first_line_id, period), {_CALENDAR} FROM location_facts"
)
_ORDER_FACTS = """
SELECT f.* EXCLUDE first_line_id, c.* EXCLUDE (customername, first_line_id)
FROM fact_customer_order f
JOIN dim_customer c ON f.customername IS NOT DISTINCT FROM c.customername"""
ETL_SALES = build_query(STAR_CTES, _PRODUCT_FACTS)
ETL_SALES_BY_LOCATION = build_query(STAR_CTES, _LOCATION_FACTS)
ETL_CUSTOMER_ORDER = build_query(STAR_CTES, _ORDER_FACTS)


def _star_from_deliveries_sql(job: str, needed: str, facts_sql: str) -> str:
    columns = needed.split()
    unused_columns = [name for name in SOURCE_TYPES if name not in columns]
    null_exprs = (f"NULL::{SOURCE_TYPES[name]} AS {name}" for name in unused_columns)
    star_ctes = build_star_ctes(f"(SELECT *, {', '.join(null_exprs)} FROM staged)")
    return f"SELECT '{job}' AS job, * FROM ({build_query(build_extraction_ctes(columns), star_ctes, facts_sql)})"


_STARS_FROM_DELIVERIES = (
    _star_from_deliveries_sql(
        "etl_sales",
        "ordernumber productcode orderdate quantityordered priceeach productline msrp",
        _PRODUCT_FACTS,
    ),
    _star_from_deliveries_sql(
        "etl_customer_order",
        "ordernumber customername sales days_since_lastorder contactfirstname contactlastname"
        " phone addressline1 city country dealsize",
        f"SELECT * RENAME (sales AS billed_sales) FROM ({_ORDER_FACTS})",
    ),
    _star_from_deliveries_sql(
        "etl_sales_by_location",
        "ordernumber customername orderdate quantityordered priceeach productline country"
        " addressline1",
        _LOCATION_FACTS,
    ),
)
ETL_STARS_FROM_DELIVERIES = f"""
SELECT job, ordernumber, productcode, customername, orderdate, quantityordered, priceeach, sales,
       billed_sales, days_since_lastorder, productline, msrp, contactfirstname, contactlastname,
       phone, addressline1, city, country, dealsize, month, year
FROM ({" UNION ALL BY NAME ".join(_STARS_FROM_DELIVERIES)})"""

LOAD_MIXED_DATE_DELIVERIES = build_query(
    EXTRACTION_CTES,
    f"""
readings AS (
    SELECT line_id, file_name, {day("orderdate", "%Y-%m-%d")} AS year_first,
           {day("orderdate", "%m/%d/%Y")} AS month_first, {day("orderdate")} AS day_first
    FROM verdicts WHERE well_formed),
chosen AS (
    SELECT line_id,
           CASE greatest(count(year_first) OVER own, count(month_first) OVER own,
                         count(day_first) OVER own)
                WHEN count(year_first) OVER own THEN year_first
                WHEN count(month_first) OVER own THEN month_first ELSE day_first END AS read_date
    FROM readings WINDOW own AS (PARTITION BY file_name)),
redated AS (
    SELECT staged.* REPLACE (strftime(read_date, '%d/%m/%Y') AS orderdate)
    FROM staged JOIN chosen USING (line_id))""",
    build_star_ctes("redated"),
    LOAD_CTES,
    "FROM loaded_sales_fact",
)

CUSTOMER_LOCATION_HISTORY = build_query(
    STAR_CTES,
    """
located_days AS (
    SELECT customername, orderdate, addressline1, city, country
    FROM (SELECT line_id, customername, orderdate, addressline1, city, country FROM lines)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY customername, orderdate)),
moves AS (
    FROM located_days
    QUALIFY [addressline1, city, country] IS DISTINCT FROM
            lag([addressline1, city, country]) OVER (PARTITION BY customername ORDER BY orderdate)),
versions AS (
    SELECT customername, (row_number() OVER by_date)::INT AS version_no, addressline1, city,
           country, orderdate AS valid_from, lead(orderdate) OVER by_date AS valid_to
    FROM moves WINDOW by_date AS (PARTITION BY customername ORDER BY orderdate))""",
    """
SELECT v.*, count(f.sales) AS fact_count, coalesce(sum(f.sales), 0)::DECIMAL(38,2) AS sales
FROM versions v LEFT JOIN fact_sales_by_location f
  ON f.customername = v.customername AND (f.orderdate >= valid_from OR version_no = 1)
     AND (f.orderdate < valid_to OR valid_to IS NULL) AND f.orderdate IS NOT NULL
GROUP BY ALL""",
)

UPSERT_CUSTOMER = build_query(STAR_CTES, LOAD_CTES, "FROM loaded_customer")
UPSERT_CUSTOMER_ORDER = build_query(STAR_CTES, LOAD_CTES, "FROM loaded_customer_order")
UPSERT_PRODUCT = build_query(STAR_CTES, LOAD_CTES, "FROM loaded_product")
UPSERT_TIME = build_query(STAR_CTES, LOAD_CTES, "FROM loaded_time")
UPSERT_SALES_FACT = build_query(STAR_CTES, LOAD_CTES, "FROM loaded_sales_fact")
UPSERT_LOCATION = build_query(STAR_CTES, LOAD_CTES, "FROM loaded_location")
UPSERT_SALES_BY_LOCATION = build_query(
    STAR_CTES, LOAD_CTES, "FROM loaded_sales_by_location"
)

LOAD_WAREHOUSE = build_query(
    STAR_CTES,
    LOAD_CTES,
    " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
       count(*) - (SELECT count(*) FROM {table.name}) AS rows_inserted, count(*) AS rows_after
FROM {_result_cte_name(table)}""" for table in WAREHOUSE),
)

LOAD_SUCCESSIVE_EXPORTS = build_query(
    """
offers AS (
    SELECT customername, contactfirstname, contactlastname, phone, addressline1, city, country,
           dealsize, received_at::DATE AS export_day
    FROM order_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY export_day, customername)),
latest AS (
    FROM offers WHERE COLUMNS(*) IS NOT NULL
    QUALIFY export_day = max(export_day) OVER (PARTITION BY customername))""",
    """
SELECT *, NULL::DATE AS last_loaded
FROM wh_customer ANTI JOIN latest ON customer_name = customername
UNION ALL FROM latest""",
)


def _rejects_sql(validated_cte: str, extra_columns: str) -> str:
    columns = f"first_line_id AS line_id, ordernumber, {extra_columns}, reason"
    return build_query(
        STAR_CTES,
        LOAD_CTES,
        f"SELECT {columns} FROM {validated_cte} WHERE reason IS NOT NULL",
    )


REJECTS_CUSTOMER_ORDER = _rejects_sql("checked_orders", "customername")
REJECTS_SALES_FACT = _rejects_sql("checked_sales", "productcode, orderdate")
REJECTS_SALES_BY_LOCATION = _rejects_sql(
    "checked_location_sales", "customername, orderdate"
)


def _incomplete_keys_sql(table: StarTable) -> str:
    null_columns_sql = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in table.columns
    )
    return f"""
SELECT '{table.name}' AS dimension, *,
       min(line_id) FILTER (null_columns = '') OVER (PARTITION BY key_value)
       AS first_complete_line_id
FROM (SELECT line_id, {table.key[0]} AS key_value, concat_ws(',', {null_columns_sql}) AS null_columns
      FROM order_lines)
QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value) AND null_columns != ''"""


REJECTS_DIMENSIONS = " UNION ALL ".join(
    map(_incomplete_keys_sql, (DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT))
)

DAILY_REFRESH = build_query(
    EXTRACTION_CTES,
    build_star_ctes("staged"),
    LOAD_CTES,
    " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, count(*) AS row_count,
       {"coalesce(sum(sales), 0)" if "sales" in table.columns else "NULL"}::DOUBLE AS sales_total
FROM {_result_cte_name(table)}""" for table in (*STAR_TABLES, *WAREHOUSE)),
)

_CSV_FIELDS = ", ".join(
    rf"""CASE WHEN regexp_matches({name}, '[,"\r\n]') THEN '"' || replace({name}, '"', '""') || '"'
              ELSE coalesce({name}, '') END"""
    for name in DIM_CUSTOMER.columns
)
PUBLISH_CUSTOMER_CSV = build_query(
    STAR_CTES,
    f"SELECT first_line_id, concat_ws(',', {_CSV_FIELDS}) AS csv_record FROM dim_customer",
)

PUBLISH_STAR_CSV = build_query(
    STAR_CTES,
    " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{",".join(table.columns).upper()}' AS header,
       count(*) AS records
FROM {_result_cte_name(table)}""" for table in STAR_TABLES),
)

PRODUCT_LINE_CHART_JSON = build_query(
    STAR_CTES,
    """
SELECT productline,
       concat('[', string_agg('"' || period || '"', ',' ORDER BY period), ']') AS labels_json,
       concat('[', string_agg(sales::VARCHAR, ',' ORDER BY period) FILTER (period IS NOT NULL), ']')
       AS values_json
FROM (SELECT productline, period, coalesce(sum(sales), 0) AS sales FROM product_facts GROUP BY 1, 2)
WHERE productline IS NOT NULL GROUP BY 1""",
)

_SALES = {"'sales'": "sales"}
_FIT = {"'actual'": "actual", "'predicted'": "predicted"}
# Chart name -> (query, label column, {series name expression: value column}).
_CHARTS = {
    "order_summary": (
        reports.ORDER_SUMMARY,
        "customer_name",
        {"'total_sales'": "total_sales"},
    ),
    "customer_segment_counts": (
        models.CUSTOMER_SEGMENT_COUNTS,
        "segment_label",
        {"'customers'": "customers"},
    ),
    "sales_by_country": (reports.SALES_BY_COUNTRY, "country", _SALES),
    "sales_by_country_month": (
        reports.SALES_BY_COUNTRY_MONTH,
        "period",
        {"country": "sales"},
    ),
    "sales_by_product_line": (
        reports.SALES_BY_PRODUCT_LINE,
        "productline",
        {**_SALES, "'quantity'": "quantity"},
    ),
    "sales_by_product_line_month": (
        reports.SALES_BY_PRODUCT_LINE_MONTH,
        "period",
        _SALES,
    ),
    "predict_sales_month": (models.PREDICT_SALES_MONTH, "period", _FIT),
    "predict_sales_by_product_line_month": (
        models.PREDICT_SALES_BY_PRODUCT_LINE_MONTH,
        "period",
        _FIT,
    ),
}
DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""
SELECT '{report}' AS report, {name} AS series, {label} AS label,
       row_number() OVER (PARTITION BY series ORDER BY {label}) AS point_no,
       {value}::DOUBLE AS value
FROM ({query})"""
    for report, (query, label, series) in _CHARTS.items()
    for name, value in series.items()
)
