"""DuckDB reference queries that tests use to validate the deterministic models."""

from tallystar.plans.sql import (
    COUNTRY_GRID_CTES,
    CUSTOMER_TOTALS_CTE,
    LINEAR_FIT_AGGREGATES,
    PRODUCT_LINE_MONTHLY_CTES,
    SEGMENT_CTES,
    STAR_CTES,
    build_segment_label_sql,
    build_segment_ctes,
    build_query,
)


def _trend_fit_sql(group_expr: str) -> str:
    return build_query(
        STAR_CTES,
        f"""
monthly AS (
    SELECT {group_expr} AS productline, period, time_index, sum(sales) AS sales FROM product_facts
    WHERE period IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3)""",
        f"fits AS (SELECT productline, {LINEAR_FIT_AGGREGATES} FROM monthly GROUP BY 1)",
        """
SELECT productline, period, time_index, sales AS actual,
       round(intercept + slope * time_index, 2) AS predicted
FROM monthly JOIN fits USING (productline)""",
    )


TREND_ALL_PRODUCT_LINES = _trend_fit_sql("productline")
PREDICT_SALES_MONTH = (
    f"SELECT * EXCLUDE productline FROM ({_trend_fit_sql('true')}) ORDER BY time_index"
)
PREDICT_SALES_BY_PRODUCT_LINE_MONTH = f"""{TREND_ALL_PRODUCT_LINES}
WHERE productline = (SELECT min(productline) FROM product_facts) ORDER BY time_index"""

TREND_PER_PRODUCT = f"""
SELECT product_code, {LINEAR_FIT_AGGREGATES}
FROM (SELECT product_code, year(order_date) * 12 + month(order_date) AS time_index,
             sum(sales) AS sales
      FROM wh_sales_fact GROUP BY 1, 2)
GROUP BY 1"""

TREND_BY_COUNTRY = build_query(
    COUNTRY_GRID_CTES,
    f"""
SELECT country, {LINEAR_FIT_AGGREGATES},
       CASE WHEN count(DISTINCT sales) > 1 THEN corr(sales, time_index) ** 2 END AS r_squared
FROM country_grid GROUP BY 1""",
)

_PERIOD = "printf('%04d-%02d', (time_index - 1) // 12, (time_index - 1) % 12 + 1)"
_LATEST = "(SELECT max(time_index) FROM line_months)"

FORECAST_PRODUCT_LINES = build_query(
    PRODUCT_LINE_MONTHLY_CTES,
    f"fits AS (SELECT product_line, {LINEAR_FIT_AGGREGATES} FROM line_months GROUP BY 1)",
    "horizons AS (SELECT *, unnest(generate_series(1, 6))::INT AS horizon FROM fits)",
    f"""
SELECT product_line, horizon, {_PERIOD} AS period, intercept + slope * time_index AS forecast
FROM (SELECT *, {_LATEST} + horizon AS time_index FROM horizons)""",
)

SEASONAL_SALES_FORECAST = build_query(
    PRODUCT_LINE_MONTHLY_CTES,
    """
levels AS (
    SELECT product_line, time_index % 12 AS season, avg(time_index) AS x, avg(sales) AS y
    FROM line_months GROUP BY 1, 2),
slopes AS (
    SELECT m.product_line,
           coalesce(sum((time_index - x) * (sales - y)) / nullif(sum((time_index - x) ** 2), 0), 0)
           AS slope
    FROM line_months m JOIN levels l ON m.product_line = l.product_line AND time_index % 12 = season
    GROUP BY 1)""",
    f"ahead AS (SELECT *, {_LATEST} + unnest(generate_series(1, 12)) AS time_index FROM slopes)",
    f"""
SELECT a.product_line, {_PERIOD} AS period, y + slope * (time_index - x) AS forecast
FROM ahead a JOIN levels l ON a.product_line = l.product_line AND time_index % 12 = season""",
)

TREND_BACKTEST = build_query(
    PRODUCT_LINE_MONTHLY_CTES,
    """
errors AS (
    SELECT m.product_line,
           regr_intercept(e.sales, e.time_index)
           + regr_slope(e.sales, e.time_index) * m.time_index - m.sales AS trend,
           arg_max(e.sales, e.time_index) - m.sales AS naive
    FROM line_months m
    JOIN line_months e ON e.product_line = m.product_line AND e.time_index < m.time_index
    GROUP BY m.product_line, m.time_index, m.sales HAVING count(*) >= 6)""",
    """
SELECT product_line, count(*)::INT AS tested_months, avg(abs(trend)) AS trend_mae,
       sqrt(avg(trend ** 2)) AS trend_rmse, avg(abs(naive)) AS naive_mae
FROM errors GROUP BY 1""",
)

CUSTOMER_SEGMENTS_REPRODUCIBLE = build_query(
    SEGMENT_CTES,
    """
SELECT customer_name, total AS total_sales, segment_label,
       avg(total) OVER (PARTITION BY segment_label) AS centre
FROM segments""",
)

CUSTOMER_SEGMENT_COUNTS = build_query(
    SEGMENT_CTES,
    "SELECT segment_label, count(*) AS customers FROM segments GROUP BY 1 ORDER BY 1",
)

CUSTOMER_SEGMENT_FILTER = build_query(
    SEGMENT_CTES,
    """
SELECT customer_name, segment_label FROM segments
WHERE segment_label = 'Medium Value' ORDER BY 1""",
)

SEGMENTS_PER_COUNTRY = build_query(
    CUSTOMER_TOTALS_CTE,
    build_segment_ctes("""SELECT customer_name, country AS cohort, total
           FROM customer_totals JOIN wh_customer USING (customer_name)"""),
    """
SELECT cohort AS country, segment_label, count(*) AS customers,
       min(total) AS min_total, avg(total) AS centre, max(total) AS max_total
FROM segments GROUP BY 1, 2""",
)

SEGMENT_MIGRATION = build_query(
    build_segment_ctes(
        """SELECT customer_name, year(order_date)::INT AS cohort, sum(f.sales)::DOUBLE AS total
           FROM wh_sales_fact f JOIN wh_customer_order USING (order_number) GROUP BY 1, 2"""
    ),
    """
SELECT from_year, from_label, to_label, count(*) AS customers
FROM (SELECT coalesce(a.cohort, b.cohort - 1) AS from_year,
             coalesce(a.segment_label, 'No Orders') AS from_label,
             coalesce(b.segment_label, 'No Orders') AS to_label
      FROM segments a
      FULL JOIN segments b ON a.customer_name = b.customer_name AND b.cohort = a.cohort + 1)
WHERE from_year IN (SELECT cohort FROM centres) AND from_year + 1 IN (SELECT cohort FROM centres)
GROUP BY 1, 2, 3""",
)

SEGMENT_PRODUCT_LINE_MIX = build_query(
    SEGMENT_CTES,
    """
SELECT segment_label, product_line, sum(f.sales) AS sales,
       sum(quantity_ordered)::BIGINT AS quantity, count(DISTINCT customer_name) AS customers
FROM wh_sales_fact f JOIN wh_product USING (product_code)
JOIN wh_customer_order USING (order_number) JOIN segments USING (customer_name)
GROUP BY 1, 2""",
)

SEGMENT_NEW_CUSTOMERS = build_query(
    STAR_CTES,
    SEGMENT_CTES,
    """
newcomers AS (
    SELECT customername, 0 AS cohort, fsum(sales) AS total
    FROM (SELECT customername, arg_max(sales, first_line_id) AS sales FROM fact_customer_order
          WHERE COLUMNS(*) IS NOT NULL AND isfinite(sales) GROUP BY customername, ordernumber)
    WHERE customername NOT IN (SELECT customer_name FROM wh_customer_order) GROUP BY 1)""",
    f"SELECT customername, total AS total_sales, segment_label FROM ({build_segment_label_sql('newcomers')})",
)
