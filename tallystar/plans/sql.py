"""Shared transformation logic as DuckDB common table expressions (CTEs).

Each package's `sql` module builds its reference queries from these. The SQL favors readability
over performance; tests compare the Spark results against it.
"""

from collections.abc import Iterable

from tallystar.schemas import SOURCE_TYPES

# Convert NaN to null. Avoid DuckDB's isnan: it relies on Parquet statistics, which exclude NaN.
SALES_OR_NULL = "CASE WHEN NOT ends_with(sales::VARCHAR, 'nan') THEN sales END"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{select}"


def day(expr: str, date_format: str = "%d/%m/%Y") -> str:
    """Return SQL that parses a date strictly, yielding null unless the string round-trips."""
    parsed = f"try_strptime({expr}, '{date_format}')"
    return f"""CASE WHEN strftime({parsed}, '{date_format}') = {expr}
                         AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed}::DATE END"""


def build_star_ctes(export_table: str) -> str:
    """Build CTEs for the cleaned `lines` and the star schema tables of an export."""
    return f"""
lines AS (
    SELECT * REPLACE ({day("orderdate")} AS orderdate,
                      {SALES_OR_NULL} AS sales)
    FROM {export_table}),
fact_sales AS (
    SELECT ordernumber, productcode, orderdate, quantityordered, priceeach,
           (quantityordered * priceeach::DECIMAL(21,2))::DECIMAL(21,2) AS sales,
           min(line_id) AS first_line_id
    FROM lines GROUP BY 1, 2, 3, 4, 5),
fact_sales_by_location AS (
    SELECT ordernumber, customername, orderdate, quantityordered, priceeach,
           (quantityordered * priceeach::DECIMAL(21,2))::DECIMAL(21,2) AS sales,
           min(line_id) AS first_line_id
    FROM lines GROUP BY 1, 2, 3, 4, 5),
fact_customer_order AS (
    SELECT ordernumber, customername, sales, days_since_lastorder, min(line_id) AS first_line_id
    FROM lines GROUP BY 1, 2, 3, 4),
dim_product AS (
    SELECT productcode, productline, msrp, line_id AS first_line_id
    FROM lines WHERE line_id IN (SELECT min(line_id) FROM lines GROUP BY productcode)),
dim_customer AS (
    SELECT customername, contactfirstname, contactlastname, phone, addressline1, city, country,
           dealsize, line_id AS first_line_id
    FROM lines WHERE line_id IN (SELECT min(line_id) FROM lines GROUP BY customername)),
dim_location AS (
    SELECT customername, productline, country, addressline1, line_id AS first_line_id
    FROM lines WHERE line_id IN (SELECT min(line_id) FROM lines GROUP BY customername)),
dim_time AS (
    SELECT orderdate, month(orderdate)::INT AS month, year(orderdate)::INT AS year,
           min(line_id) AS first_line_id
    FROM lines GROUP BY orderdate),
product_facts AS (
    SELECT f.*, p.productline, p.msrp, strftime(orderdate, '%Y-%m') AS period,
           (year(orderdate) * 12 + month(orderdate))::INT AS time_index
    FROM fact_sales f JOIN dim_product p ON f.productcode IS NOT DISTINCT FROM p.productcode),
location_facts AS (
    SELECT f.*, l.productline, l.country, l.addressline1, strftime(orderdate, '%Y-%m') AS period
    FROM fact_sales_by_location f
    JOIN dim_location l ON f.customername IS NOT DISTINCT FROM l.customername)"""


STAR_CTES = build_star_ctes("order_lines")

# The seven warehouse tables after loading the star schemas, and each incoming fact's
# validation result.
LOAD_CTES = """
new_customers AS (SELECT * EXCLUDE first_line_id FROM dim_customer WHERE COLUMNS(*) IS NOT NULL),
new_products AS (SELECT * EXCLUDE first_line_id FROM dim_product WHERE COLUMNS(*) IS NOT NULL),
new_locations AS (SELECT * EXCLUDE first_line_id FROM dim_location WHERE COLUMNS(*) IS NOT NULL),
new_days AS (SELECT * EXCLUDE first_line_id FROM dim_time WHERE orderdate IS NOT NULL),
loaded_customer AS (
    FROM wh_customer ANTI JOIN new_customers ON customer_name = customername
    UNION ALL FROM new_customers),
loaded_product AS (
    FROM wh_product ANTI JOIN new_products ON product_code = productcode
    UNION ALL FROM new_products),
loaded_location AS (
    FROM wh_location ANTI JOIN new_locations ON customer_name = customername
    UNION ALL FROM new_locations),
loaded_time AS (FROM wh_time ANTI JOIN new_days ON order_date = orderdate UNION ALL FROM new_days),
screened_orders AS (
    SELECT *, CASE WHEN ordernumber IS NULL OR customername IS NULL OR sales IS NULL
                        OR days_since_lastorder IS NULL THEN 'null_value'
                   WHEN customername NOT IN (SELECT customer_name FROM loaded_customer)
                   THEN 'missing_customer' END AS reason
    FROM fact_customer_order),
checked_orders AS (
    SELECT s.* REPLACE (coalesce(
        s.reason,
        CASE WHEN s.customername != coalesce(w.customer_name, c.customername)
             THEN 'order_customer_conflict' END) AS reason)
    FROM screened_orders s
    LEFT JOIN wh_customer_order w ON w.order_number = s.ordernumber
    LEFT JOIN (SELECT ordernumber, arg_min(customername, first_line_id) AS customername
               FROM screened_orders WHERE reason IS NULL GROUP BY 1) c
           ON c.ordernumber = s.ordernumber),
new_orders AS (
    SELECT * EXCLUDE (first_line_id, reason) FROM checked_orders WHERE reason IS NULL
    QUALIFY first_line_id = max(first_line_id) OVER (PARTITION BY ordernumber)),
loaded_customer_order AS (
    FROM wh_customer_order ANTI JOIN new_orders ON order_number = ordernumber
    UNION ALL FROM new_orders),
checked_sales AS (
    SELECT *, CASE WHEN ordernumber IS NULL OR productcode IS NULL OR orderdate IS NULL
                        OR try_cast(sales AS DECIMAL(15,2)) IS NULL THEN 'null_value'
                   WHEN ordernumber NOT IN (SELECT order_number FROM loaded_customer_order)
                   THEN 'missing_order'
                   WHEN productcode NOT IN (SELECT product_code FROM loaded_product)
                   THEN 'missing_product' END AS reason
    FROM fact_sales),
new_sales AS (
    SELECT ordernumber, productcode, orderdate, quantityordered, priceeach, sales::DECIMAL(15,2)
    FROM checked_sales WHERE reason IS NULL
    QUALIFY first_line_id = max(first_line_id)
            OVER (PARTITION BY ordernumber, productcode, orderdate)),
loaded_sales_fact AS (
    FROM wh_sales_fact ANTI JOIN new_sales
      ON order_number = ordernumber AND product_code = productcode AND order_date = orderdate
    UNION ALL FROM new_sales),
checked_location_sales AS (
    SELECT *, CASE WHEN ordernumber IS NULL OR customername IS NULL OR orderdate IS NULL
                        OR try_cast(sales AS DECIMAL(15,2)) IS NULL THEN 'null_value' END AS reason
    FROM fact_sales_by_location),
new_location_sales AS (
    SELECT ordernumber, customername, orderdate, quantityordered, priceeach, sales::DECIMAL(15,2)
    FROM checked_location_sales WHERE reason IS NULL
    QUALIFY first_line_id = max(first_line_id)
            OVER (PARTITION BY ordernumber, customername, orderdate)),
loaded_sales_by_location AS (
    FROM wh_sales_by_location ANTI JOIN new_location_sales
      ON order_number = ordernumber AND customer_name = customername AND order_date = orderdate
    UNION ALL FROM new_location_sales)"""

# Warehouse facts joined to the product dimension, and sales totals by product line and month.
PRODUCT_LINE_MONTHLY_CTES = """
line_facts AS (
    SELECT *, strftime(order_date, '%Y-%m') AS period,
           year(order_date) * 12 + month(order_date) AS time_index
    FROM wh_sales_fact JOIN wh_product USING (product_code)),
line_months AS (
    SELECT product_line, time_index, sum(sales)::DOUBLE AS sales FROM line_facts GROUP BY 1, 2)"""

# Warehouse sales by country and month, zero-filled over the full date range.
COUNTRY_GRID_CTES = """
country_facts AS (
    SELECT country, date_trunc('month', order_date) AS month, sales
    FROM wh_sales_by_location JOIN wh_location USING (customer_name)),
country_grid AS (
    SELECT country, month, year(month) * 12 + month(month) AS time_index,
           coalesce(sum(sales), 0) AS sales
    FROM (SELECT country,
                 unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                         FROM country_facts)) AS month
          FROM (SELECT DISTINCT country FROM country_facts))
    LEFT JOIN country_facts USING (country, month)
    GROUP BY 1, 2)"""

LINEAR_FIT_AGGREGATES = """count(*)::INT AS months,
    if(count(*) > 1, regr_slope(sales, time_index), 0) AS slope,
    if(count(*) > 1, regr_intercept(sales, time_index), max(sales)::DOUBLE) AS intercept"""

CUSTOMER_TOTALS_CTE = """
customer_totals AS (
    SELECT customer_name, fsum(if(isfinite(sales), sales, 0)) AS total, count(*) AS order_count
    FROM wh_customer_order GROUP BY 1)"""

_NEAREST_SEGMENT_EXPR = """CASE WHEN total <= (low + medium) / 2 THEN 'Low Value'
                   WHEN total <= (medium + high) / 2 THEN 'Medium Value' ELSE 'High Value' END"""


def build_segment_ctes(totals_query: str) -> str:
    """Build the `centres` and `segments` CTEs using k-means (Lloyd's algorithm) per cohort.

    `totals_query` must return the customer, cohort and total.
    """
    return f"""
members AS MATERIALIZED ({totals_query}),
steps AS (
    SELECT cohort, 0 AS step, min(total) AS low,
           least(greatest(avg(total), min(total)), max(total)) AS medium, max(total) AS high,
           [0, 0]::BIGINT[] AS sizes, false AS settled
    FROM members GROUP BY cohort
    UNION ALL
    SELECT cohort, step + 1,
           coalesce(avg(total) FILTER (label = 'Low Value'), low),
           coalesce(avg(total) FILTER (label = 'Medium Value'), medium),
           coalesce(avg(total) FILTER (label = 'High Value'), high),
           [count(*) FILTER (label = 'Low Value'), count(*) FILTER (label = 'High Value')] AS now,
           now = sizes
    FROM (SELECT *, {_NEAREST_SEGMENT_EXPR} AS label
          FROM steps JOIN members USING (cohort) WHERE NOT settled AND step < 300 AND low < high)
    GROUP BY cohort, step, low, medium, high, sizes),
centres AS (FROM steps QUALIFY step = max(step) OVER (PARTITION BY cohort)),
segments AS ({build_segment_label_sql("members")})"""


def build_segment_label_sql(totals_table: str) -> str:
    """Build SQL that gives each total the `segment_label` of its cohort's nearest centroid."""
    return f"SELECT t.*, {_NEAREST_SEGMENT_EXPR} AS segment_label FROM {totals_table} t JOIN centres USING (cohort)"


SEGMENT_CTES = f"{CUSTOMER_TOTALS_CTE}, {build_segment_ctes('SELECT *, 0 AS cohort FROM customer_totals')}"

# Null markers and number patterns deliberately duplicate the library's definitions so that
# tests catch a mistake in either copy.
NULL_MARKERS_SQL = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
              '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_NUMBER_PATTERNS = {
    "ordernumber": "-?[0-9]+",
    "quantityordered": "-?[0-9]+",
    "priceeach": "-?[0-9]+([.][0-9][0-9]?)?",
    "sales": "-?[0-9]+([.][0-9]+)?",
    "days_since_lastorder": "-?[0-9]+",
    "msrp": "-?[0-9]+([.][0-9][0-9]?)?",
}
_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'

# Parse each file into header `names` and `records` with unquoted `fields`.
CSV_RECORD_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN text != '' AND regexp_full_match(text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*')
                   THEN [if(starts_with(f, ',"'), replace(f[3:-2], '""', '"'), f[2:])
                         FOR f IN regexp_extract_all(',' || text, ',(?:{_FIELD_PATTERN})')] END AS fields
    FROM (SELECT *, if(line_no = 1 AND starts_with(raw_text, chr(65279)), raw_text[2:], raw_text)
                    AS text
          FROM csv_lines)),
headers AS (
    SELECT file_name, coalesce(first(fields ORDER BY line_id) FILTER (line_no = 1), []) AS names
    FROM split_lines GROUP BY 1),
records AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS well_formed
    FROM split_lines JOIN headers USING (file_name) WHERE line_no != 1 AND raw_text != '')"""


def build_field_expr(column: str) -> str:
    """Build SQL that extracts a source column from a record, converting null markers to null."""
    field_expr = f"fields[list_position(names, '{column.upper()}')]"
    return f"(CASE WHEN {field_expr} NOT IN {NULL_MARKERS_SQL} THEN {field_expr} END)"


def build_extraction_ctes(columns: Iterable[str]) -> str:
    """Build CTEs that validate `columns` in each record and expose valid records as `staged`."""
    column_types = {name: SOURCE_TYPES[name] for name in columns}
    field_exprs = ", ".join(
        f"{build_field_expr(name)} AS {name}" for name in column_types
    )
    cast_exprs = ", ".join(
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    invalid_number_cases = " ".join(
        f"""WHEN {name} IS NOT NULL AND NOT (regexp_full_match({name}, '{pattern}')
                 AND coalesce(isfinite(try_cast({name} AS {column_types[name]})::DOUBLE), false))
            THEN '{name.upper()}'"""
        for name, pattern in _NUMBER_PATTERNS.items()
        if name in column_types
    )
    return f"""{CSV_RECORD_CTES},
verdicts AS (
    SELECT *, CASE {invalid_number_cases} END AS unreadable,
           CASE WHEN NOT list_has_all(names, {[name.upper() for name in column_types]})
                THEN 'bad_header'
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN NOT well_formed THEN 'field_count'
                WHEN unreadable IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, {field_exprs} FROM records)),
staged AS (SELECT line_id, {cast_exprs} FROM verdicts WHERE reason IS NULL)"""


EXTRACTION_CTES = build_extraction_ctes(SOURCE_TYPES)
