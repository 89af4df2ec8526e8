"""DuckDB SQL reference queries that tests compare the reports against."""

from tallystar.plans.sql import (
    COUNTRY_GRID_CTES,
    CUSTOMER_TOTALS_CTE,
    PRODUCT_LINE_MONTHLY_CTES,
    SALES_OR_NULL,
    STAR_CTES,
    build_query,
)

DIM_PRODUCT = build_query(STAR_CTES, "FROM dim_product ORDER BY first_line_id")
DIM_CUSTOMER = build_query(STAR_CTES, "FROM dim_customer ORDER BY first_line_id")
DIM_LOCATION = build_query(STAR_CTES, "FROM dim_location ORDER BY first_line_id")
DIM_TIME = build_query(STAR_CTES, "FROM dim_time ORDER BY first_line_id")

ORDER_SUMMARY = f"""
SELECT customer_name, coalesce(sum({SALES_OR_NULL}), 0) AS total_sales
FROM wh_customer_order JOIN wh_customer USING (customer_name) GROUP BY 1 ORDER BY 1"""

TOP_CUSTOMERS_PER_COUNTRY = build_query(
    CUSTOMER_TOTALS_CTE,
    """
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY round(total, 2) DESC, customer_name)::INT
       AS sales_rank,
       customer_name, round(total, 2) AS total_sales, order_count
FROM customer_totals JOIN wh_customer USING (customer_name) QUALIFY sales_rank <= 10""",
)

SALES_BY_DEAL_SIZE = """
SELECT country, deal_size, count(DISTINCT customer_name) AS customers,
       count(order_number) AS order_count, fsum(if(isfinite(sales), sales, 0)) AS total_sales,
       avg(days_since_last_order) AS mean_days_since_last_order
FROM wh_customer LEFT JOIN wh_customer_order USING (customer_name) GROUP BY 1, 2"""

DAYS_SINCE_LAST_ORDER = build_query(
    STAR_CTES,
    """
SELECT *, lag(ordernumber) OVER history AS previous_ordernumber,
       (orderdate - lag(orderdate) OVER history)::INT AS days_since_previous
FROM (SELECT customername, ordernumber, min(orderdate) AS orderdate FROM lines
      WHERE customername IS NOT NULL AND ordernumber IS NOT NULL AND orderdate IS NOT NULL
      GROUP BY 1, 2)
WINDOW history AS (PARTITION BY customername ORDER BY orderdate, ordernumber)""",
)

SALES_BY_COUNTRY = build_query(
    STAR_CTES,
    """
SELECT country, sum(sales) AS sales FROM location_facts
WHERE country IS NOT NULL AND sales IS NOT NULL GROUP BY 1 ORDER BY 1""",
)

SALES_BY_COUNTRY_MONTH = build_query(
    STAR_CTES,
    "placed AS (FROM location_facts WHERE country IS NOT NULL AND period IS NOT NULL)",
    """
SELECT country, period, coalesce(sum(sales), 0) AS sales
FROM (SELECT country, unnest((SELECT list(DISTINCT period) FROM placed)) AS period
      FROM (SELECT DISTINCT country FROM placed))
LEFT JOIN placed USING (country, period) GROUP BY 1, 2 ORDER BY 1, 2""",
)

COUNTRY_MONTH_SERIES = f"""
SELECT country AS label, list(period ORDER BY period) AS periods,
       list(sales::DOUBLE ORDER BY period) AS data
FROM ({SALES_BY_COUNTRY_MONTH}) GROUP BY 1"""

COUNTRY_MONTH_GROWTH = build_query(
    COUNTRY_GRID_CTES,
    """
SELECT country, strftime(month, '%Y-%m') AS period, sales,
       lag(sales, 1) OVER (PARTITION BY country ORDER BY month) AS previous_month_sales,
       lag(sales, 12) OVER (PARTITION BY country ORDER BY month) AS previous_year_sales,
       sum(sales) OVER (PARTITION BY country, year(month) ORDER BY month) AS year_to_date_sales
FROM country_grid""",
)

SALES_BY_PRODUCT_LINE = build_query(
    STAR_CTES,
    """
SELECT productline, sum(sales) AS sales, sum(quantityordered)::BIGINT AS quantity
FROM product_facts WHERE productline IS NOT NULL AND sales IS NOT NULL GROUP BY 1 ORDER BY 1""",
)

PRODUCT_LINE_OPTIONS = build_query(
    STAR_CTES,
    """
SELECT productline, row_number() OVER (ORDER BY productline)::INT AS option_no,
       option_no = 1 AS is_default
FROM dim_product WHERE productline IS NOT NULL GROUP BY 1 ORDER BY 1""",
)

SALES_BY_PRODUCT_LINE_MONTH = build_query(
    STAR_CTES,
    """
SELECT productline, period, coalesce(sum(sales), 0) AS sales FROM product_facts
WHERE productline = (SELECT min(productline) FROM product_facts) AND period IS NOT NULL
GROUP BY 1, 2 ORDER BY 2""",
)

TOTAL_SALES = "SELECT coalesce(sum(sales), 0) AS total_sales FROM wh_sales_fact"

PRODUCT_LINE_RANKING = """
SELECT product_line, sum(sales) AS total_sales,
       row_number() OVER (ORDER BY sum(sales) DESC, product_line)::INT AS sales_rank
FROM wh_sales_fact JOIN wh_product USING (product_code) GROUP BY 1 ORDER BY 3"""

MONTHLY_SALES = """
SELECT year, month, sum(sales) AS total_sales
FROM wh_sales_fact JOIN wh_time USING (order_date) GROUP BY 1, 2 ORDER BY 1, 2"""

TOP_PRODUCTS_PER_LINE_MONTH = build_query(
    PRODUCT_LINE_MONTHLY_CTES,
    """
SELECT product_line, period,
       row_number() OVER (line_month ORDER BY sales DESC, product_code)::INT AS sales_rank,
       product_code, sales, sales / nullif(sum(sales) OVER line_month, 0) AS sales_share
FROM (SELECT product_line, period, product_code, sum(sales) AS sales FROM line_facts GROUP BY ALL)
WINDOW line_month AS (PARTITION BY product_line, period)
QUALIFY sales_rank <= 5""",
)

PRICE_AGAINST_MSRP = build_query(
    PRODUCT_LINE_MONTHLY_CTES,
    """
SELECT product_line, period, sum(sales) AS sales,
       sum(quantity_ordered * msrp::DECIMAL(21,2)) AS list_value,
       sum(sales) / nullif(list_value, 0) AS price_ratio,
       count(*) AS fact_count, count(*) FILTER (price_each < msrp) AS below_list
FROM line_facts GROUP BY 1, 2""",
)

SALES_CUBE_COUNTRY_LINE_YEAR = """
SELECT country, product_line, year, sum(sales) AS sales, sum(quantity_ordered)::BIGINT AS quantity,
       count(DISTINCT order_number) AS order_count
FROM (SELECT f.*, country, product_line, year(order_date)::INT AS year
      FROM wh_sales_fact f JOIN wh_product USING (product_code)
      JOIN wh_customer_order USING (order_number) JOIN wh_customer USING (customer_name))
GROUP BY CUBE (country, product_line, year) HAVING count(*) > 0"""

WAREHOUSE_SALES_DETAIL = """
SELECT f.*, customer_name, city, country, deal_size, product_line, msrp, year, month
FROM wh_sales_fact f JOIN wh_customer_order USING (order_number)
JOIN wh_customer USING (customer_name) JOIN wh_product USING (product_code)
JOIN wh_time USING (order_date)"""
