"""Jobs that publish the dashboard's chart data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct, when

from tallystar.functions.dates import format_period
from tallystar.functions.money import exact_sum
from tallystar.operators.ordering import with_row_number
from tallystar.plans import charts
from tallystar.plans.segments import (
    count_customers_by_segment,
    segment_customers_by_value,
)
from tallystar.plans.stars import read_location_star, read_product_star
from tallystar.schemas import WH_CUSTOMER, WH_CUSTOMER_ORDER
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

CHART_POINTS = "chart_points"
CHART_PAGES = "chart_pages"
PRODUCT_LINE_CHARTS = "product_line_charts"


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the data for all eight dashboard charts as `chart_points`, partitioned by report.

    All reports share one input file listing, and each star schema is aggregated only once. Reports
    are published atomically: if one fails, the job fails and the previous charts remain in place.
    """
    points = build_chart_points(Source(spark, source))
    store = open_target(spark, target, "dashboard")
    store.replace(CHART_POINTS, points, partition=col("report"))
    store.commit()
    return store.read(CHART_POINTS)


def dashboard_chart_json(
    spark: SparkSession, source: str, target: str | None = None, page_size: int = 1000
) -> DataFrame:
    """Publish each dashboard series to `chart_pages` as JSON arrays of labels and values.

    A series with one point per customer is too large for one payload, so each series is paginated
    with `page_size` points per page. Values have two decimal places; infinite values become null.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    point = "struct(point_no, label, try_cast(value AS decimal(38,2)) AS value)"
    pages = (
        build_chart_points(Source(spark, source))
        .groupBy(
            "report", "series", expr(f"(point_no - 1) div {page_size:d} + 1 AS page_no")
        )
        .agg(expr(f"sort_array(collect_list({point})) AS points"))
        .selectExpr(
            "report",
            "series",
            "page_no",
            "to_json(points.label) AS labels_json",
            "to_json(points.value) AS values_json",
        )
    )
    return open_target(spark, target, "dashboard").publish(CHART_PAGES, pages)


def product_line_chart_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each product line's months and monthly sales as two JSON arrays."""
    point = struct(format_period().alias("period"), expr("coalesce(sales, 0) AS sales"))
    dated_points = collect_list(when(expr("time_index IS NOT NULL"), point))
    payloads = (
        charts.aggregate_product_line_sales(
            *read_product_star(Source(spark, source)), monthly=True
        )
        .filter("productline IS NOT NULL")
        .groupBy("productline")
        .agg(sort_array(dated_points).alias("points"))
        .selectExpr(
            "productline",
            "to_json(points.period) AS labels_json",
            "to_json(points.sales) AS values_json",
        )
    )
    return open_target(spark, target, "dashboard").publish(
        PRODUCT_LINE_CHARTS, payloads
    )


def build_chart_points(tables: Source) -> DataFrame:
    """Return one row per point of the eight charts, numbered by label per report and series."""
    orders = tables.read(WH_CUSTOMER_ORDER, "customer_name", "sales")
    customers = tables.read(WH_CUSTOMER, "customer_name")
    by_country = charts.aggregate_country_sales(
        *read_location_star(tables), monthly=True
    )
    by_product_line = charts.aggregate_product_line_sales(
        *read_product_star(tables), monthly=True
    )
    point_dfs = run_concurrently(
        tables.spark,
        [
            lambda: _customer_points(orders, customers),
            lambda: _country_points(materialize(by_country)),
            lambda: _product_points(materialize(by_product_line)),
        ],
    )
    points = with_row_number(
        _union_points(*point_dfs), ["label"], "point_no", group=["report", "series"]
    )
    return points.select("report", "series", "label", "point_no", "value")


def _customer_points(orders: DataFrame, customers: DataFrame) -> DataFrame:
    totals = charts.aggregate_customer_sales(orders, customers)
    counts = count_customers_by_segment(segment_customers_by_value(orders))
    return _union_points(
        _unpivot_report("order_summary", totals, "customer_name", "total_sales"),
        _unpivot_report(
            "customer_segment_counts", counts, "segment_label", "customers"
        ),
    )


def _country_points(monthly_sales: DataFrame) -> DataFrame:
    totals = (
        monthly_sales.filter("sales IS NOT NULL")
        .groupBy("country")
        .agg(exact_sum("sales").alias("sales"))
    )
    grid = charts.country_grid(monthly_sales).selectExpr(
        "'sales_by_country_month' AS report",
        "country AS series",
        "period AS label",
        "double(sales) AS value",
    )
    return _union_points(
        _unpivot_report("sales_by_country", totals, "country", "sales"), grid
    )


def _product_points(monthly_sales: DataFrame) -> DataFrame:
    totals = (
        monthly_sales.filter("productline IS NOT NULL AND sales IS NOT NULL")
        .groupBy("productline")
        .agg(exact_sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
    )
    default_line_sales = monthly_sales.filter(
        col("productline") == charts.get_default_product_line(monthly_sales)
    )
    period_sales = charts.get_product_line_period_sales(default_line_sales)
    trend_columns = ("period", "actual", "predicted")
    return _union_points(
        _unpivot_report(
            "sales_by_product_line", totals, "productline", "sales", "quantity"
        ),
        _unpivot_report("sales_by_product_line_month", period_sales, "period", "sales"),
        _unpivot_report(
            "predict_sales_month", charts.trend(monthly_sales), *trend_columns
        ),
        _unpivot_report(
            "predict_sales_by_product_line_month",
            charts.trend(default_line_sales),
            *trend_columns,
        ),
    )


def _unpivot_report(
    report: str, df: DataFrame, label_col: str, *series_cols: str
) -> DataFrame:
    """Unpivot a report to long format, with one series named after each of `series_cols`."""
    stack_args = ", ".join(f"'{column}', double({column})" for column in series_cols)
    return df.selectExpr(
        f"'{report}' AS report",
        f"{label_col} AS label",
        f"stack({len(series_cols)}, {stack_args}) AS (series, value)",
    )


def _union_points(*point_dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, point_dfs)
