"""DuckDB reference queries used to test the data quality checks."""

from string import ascii_lowercase, ascii_uppercase

from tallystar.plans.sql import (
    CSV_RECORD_CTES,
    NULL_MARKERS_SQL,
    STAR_CTES,
    day,
    build_field_expr,
    build_query,
)
from tallystar.schemas import SOURCE_COLUMNS

# Deliberately duplicates the library's length limits so that tests catch a mistake in either copy.
MAX_LENGTHS = {
    **dict.fromkeys(["customername", "addressline1"], 255),
    **dict.fromkeys(
        ["contactfirstname", "contactlastname", "city", "country", "productline"], 100
    ),
    **dict.fromkeys(["phone", "dealsize", "productcode"], 50),
}

CSV_REQUIRED_COLUMNS = build_query(
    CSV_RECORD_CTES,
    f"""
SELECT file_name,
       coalesce(array_to_string([name FOR name IN {sorted(map(str.upper, SOURCE_COLUMNS))}
                                 IF NOT list_contains(names, name)], ','), '') AS missing_columns,
       list_has_all(names, ['ORDERNUMBER', 'PRODUCTCODE', 'ORDERDATE', 'QUANTITYORDERED',
                            'PRICEEACH', 'PRODUCTLINE', 'MSRP']) AS sales_ok,
       list_has_all(names, ['ORDERNUMBER', 'CUSTOMERNAME', 'SALES', 'DAYS_SINCE_LASTORDER',
                            'CONTACTFIRSTNAME', 'CONTACTLASTNAME', 'PHONE', 'ADDRESSLINE1', 'CITY',
                            'COUNTRY', 'DEALSIZE']) AS customer_order_ok,
       list_has_all(names, ['ORDERNUMBER', 'CUSTOMERNAME', 'ORDERDATE', 'QUANTITYORDERED',
                            'PRICEEACH', 'PRODUCTLINE', 'COUNTRY', 'ADDRESSLINE1']) AS location_ok
FROM headers""",
)

CSV_COLUMN_PROFILE = build_query(
    CSV_RECORD_CTES,
    f"""
cells AS (
    SELECT c.file_name, column_name, fields[list_position(names, column_name)] AS cell,
           cell NOT IN {NULL_MARKERS_SQL} AS filled
    FROM (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM headers) c
    LEFT JOIN records r ON r.file_name = c.file_name AND well_formed)""",
    """
SELECT file_name, column_name,
       CASE WHEN count(*) FILTER (filled) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) FILTER (filled) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) FILTER (filled)
            THEN 'decimal' ELSE 'text' END AS inferred_type,
       count(*) FILTER (NOT filled) AS null_values, count(*) FILTER (filled) AS filled_values
FROM cells GROUP BY 1, 2""",
)

CSV_DATE_FORMATS = build_query(
    CSV_RECORD_CTES,
    f"""
fits AS (
    SELECT file_name, line_no, {day("written", "%Y-%m-%d")} AS iso,
           {day("written", "%m/%d/%Y")} AS month_first, {day("written")} AS day_first
    FROM (SELECT *, {build_field_expr("orderdate")} AS written FROM records WHERE well_formed)
    WHERE written IS NOT NULL),
files AS (
    SELECT file_name, count(*) AS date_values,
           ['yyyy-MM-dd', 'MM/dd/yyyy', 'dd/MM/yyyy'] AS formats,
           [count(iso), count(month_first), count(day_first)] AS counts,
           first(list_position([iso IS NULL, month_first IS NULL, day_first IS NULL], false)
                 ORDER BY line_no) AS guess
    FROM fits GROUP BY 1)""",
    """
SELECT file_name, date_values, formats[guess] AS guessed_format,
       CASE WHEN list_max(counts) > 0 THEN formats[list_position(counts, list_max(counts))] END
       AS best_format,
       date_values - coalesce(counts[guess], 0) AS unreadable_as_guessed,
       date_values - list_max(counts) AS unreadable_as_best
FROM files""",
)

CSV_LENIENT_MONTHLY_SALES = build_query(
    CSV_RECORD_CTES,
    f"""
SELECT strftime({day("written")}, '%Y-%m') AS period, count(*) AS records,
       count(*) FILTER (NOT readable) AS zeroed_records,
       sum(if(readable, try_cast(amount AS DOUBLE), 0)) AS sales
FROM (SELECT {build_field_expr("orderdate")} AS written, {build_field_expr("sales")} AS amount,
             regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?') AS readable
      FROM records WHERE well_formed)
WHERE period IS NOT NULL AND amount IS NOT NULL GROUP BY 1""",
)

_BROKEN = {
    **{column: f"length({column}) > {limit}" for column, limit in MAX_LENGTHS.items()},
    "orderdate": f"orderdate IS NOT NULL AND {day('orderdate')} IS NULL",
    "sales": "NOT isfinite(sales)",
}
SOURCE_CONSTRAINT_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_lines,
       count(*) FILTER (broken) AS invalid_lines,
       min(line_id) FILTER ({column} IS NULL OR broken) AS first_bad_line_id
FROM (SELECT *, {_BROKEN.get(column, "false")} AS broken FROM order_lines)"""
    for column in SOURCE_COLUMNS
)

DIMENSION_CONFLICTS = """
SELECT dimension, key_value, attribute, count(DISTINCT value) AS distinct_values,
       arg_min(value, line_id) AS earliest_value, arg_max(value, line_id) AS latest_value
FROM (SELECT 'customer' AS dimension, customername AS key_value, line_id,
             unnest(['phone', 'addressline1', 'city', 'country']) AS attribute,
             unnest([phone, addressline1, city, country]) AS value
      FROM order_lines
      UNION ALL
      SELECT 'product', productcode, line_id, unnest(['productline', 'msrp']),
             unnest([productline, msrp::VARCHAR])
      FROM order_lines)
WHERE key_value IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3 HAVING distinct_values > 1"""

CUSTOMER_NAME_VARIANTS = f"""
SELECT *, first_value(customername)
          OVER (PARTITION BY match_key ORDER BY line_count DESC, customername) AS main_name
FROM (SELECT customername,
             translate(regexp_replace(trim(customername, ' '), ' +', ' ', 'g'),
                       '{ascii_uppercase}', '{ascii_lowercase}') AS match_key,
             count(*) AS line_count
      FROM order_lines WHERE customername IS NOT NULL GROUP BY 1)
QUALIFY count(*) OVER (PARTITION BY match_key) > 1"""

RECONCILE_FACT_TOTALS = build_query(
    STAR_CTES,
    """
complete AS (
    SELECT *, quantityordered * priceeach::DECIMAL(21,2) AS amount,
           min(line_id) OVER (PARTITION BY ordernumber, productcode, orderdate, quantityordered,
                                           priceeach) AS product_place,
           min(line_id) OVER (PARTITION BY ordernumber, customername, orderdate, quantityordered,
                                           priceeach) AS location_place
    FROM (SELECT line_id, ordernumber, productcode, customername, orderdate, quantityordered,
                 priceeach FROM lines)
    WHERE COLUMNS(*) IS NOT NULL)""",
    """
SELECT strftime(orderdate, '%Y-%m') AS period, sum(amount) AS delivered_sales,
       sum(amount) FILTER (line_id = product_place) AS product_fact_sales,
       sum(amount) FILTER (line_id = product_last) AS product_loaded_sales,
       sum(amount) FILTER (line_id = location_place) AS location_fact_sales,
       sum(amount) FILTER (line_id = location_last) AS location_loaded_sales
FROM (SELECT *,
             max(product_place) OVER (PARTITION BY ordernumber, productcode, orderdate)
             AS product_last,
             max(location_place) OVER (PARTITION BY ordernumber, customername, orderdate)
             AS location_last
      FROM complete)
GROUP BY 1""",
)

ORDER_VALUE_LAST_VS_SUM = build_query(
    STAR_CTES,
    """
SELECT customername, count(*) AS order_count, sum(total) AS all_lines_sales,
       sum(latest) AS last_line_sales
FROM (SELECT customername, sum(sales) AS total, arg_max(sales, first_line_id) AS latest
      FROM fact_customer_order WHERE COLUMNS(*) IS NOT NULL GROUP BY customername, ordernumber)
GROUP BY 1""",
)

SALES_DEFINITION_GAP = build_query(
    STAR_CTES,
    """
SELECT strftime(orderdate, '%Y-%m') AS period, productline, count(*) AS line_count,
       fsum(sales) AS billed_sales, sum(amount) AS computed_sales,
       count(*) FILTER (sales - amount > 0.005) AS billed_higher,
       count(*) FILTER (amount - sales > 0.005) AS billed_lower
FROM (SELECT *, quantityordered * priceeach::DECIMAL(21,2) AS amount FROM lines)
WHERE orderdate IS NOT NULL AND amount IS NOT NULL AND isfinite(sales) GROUP BY 1, 2""",
)

LATE_DELIVERY_RESTATEMENT = build_query(
    STAR_CTES,
    """
SELECT strftime(orderdate, '%Y-%m') AS period,
       coalesce(sum(amount) FILTER (NOT late), 0) AS sales_at_close, sum(amount) AS final_sales,
       count(*) FILTER (late) AS late_facts
FROM (SELECT orderdate, quantityordered * priceeach::DECIMAL(21,2) AS amount,
             min(received_at)::DATE > date_trunc('month', orderdate) + INTERVAL 1 MONTH AS late
      FROM lines GROUP BY ordernumber, productcode, orderdate, quantityordered, priceeach)
WHERE orderdate IS NOT NULL AND amount IS NOT NULL GROUP BY 1""",
)

LOAD_CHANGE_PREVIEW = build_query(
    STAR_CTES,
    """
incoming AS (
    FROM fact_sales WHERE COLUMNS(*) IS NOT NULL
    QUALIFY first_line_id = max(first_line_id)
            OVER (PARTITION BY ordernumber, productcode, orderdate))""",
    """
SELECT strftime(coalesce(orderdate, order_date), '%Y-%m') AS period,
       CASE WHEN order_number IS NULL THEN 'new' WHEN ordernumber IS NULL THEN 'absent'
            WHEN quantityordered = quantity_ordered AND priceeach = price_each
                 AND i.sales = w.sales THEN 'same' ELSE 'changed' END AS status,
       count(*) AS key_count, coalesce(sum(w.sales), 0) AS stored_sales,
       coalesce(sum(i.sales), 0) AS incoming_sales
FROM incoming i FULL JOIN wh_sales_fact w
  ON ordernumber = order_number AND productcode = product_code AND orderdate = order_date
GROUP BY 1, 2""",
)

_FAILS_WITHOUT = {
    "order_without_customer": (
        "wh_customer_order",
        "wh_customer USING (customer_name)",
    ),
    "order_without_facts": ("wh_customer_order", "wh_sales_fact USING (order_number)"),
    "fact_without_order": ("wh_sales_fact", "wh_customer_order USING (order_number)"),
    "fact_without_product": ("wh_sales_fact", "wh_product USING (product_code)"),
    "fact_without_time": ("wh_sales_fact", "wh_time USING (order_date)"),
    "location_fact_without_location": (
        "wh_sales_by_location",
        "wh_location USING (customer_name)",
    ),
    "location_fact_without_order": (
        "wh_sales_by_location",
        "wh_customer_order USING (order_number, customer_name)",
    ),
}
WAREHOUSE_INTEGRITY_AUDIT = """
SELECT 'location_differs_from_customer' AS check_name,
       (SELECT count(*) FROM wh_location) AS rows_checked, count(*) AS rows_failed
FROM wh_location l JOIN wh_customer c USING (customer_name)
WHERE l.country != c.country OR l.address != c.address""" + "".join(
    f"""
UNION ALL
SELECT '{check_name}', (SELECT count(*) FROM {table}), count(*) FROM {table} ANTI JOIN {join_clause}"""
    for check_name, (table, join_clause) in _FAILS_WITHOUT.items()
)
