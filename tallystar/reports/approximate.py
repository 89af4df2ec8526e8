"""Fast estimates from mergeable sketches and samples, without shuffling export rows or keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull, percentile_approx, when

from tallystar.functions.dates import format_period, time_index
from tallystar.functions.money import exact_sum, is_finite
from tallystar.operators.filters import filter_without_pushdown
from tallystar.plans.stars import clean_lines
from tallystar.schemas import ORDER_LINES, WH_SALES_FACT
from tallystar.sources.tables import Source

PERCENTILES = (5, 25, 50, 75, 95)

# 2**14 registers give a standard error of 0.8%, so the 5% tolerance is six standard errors.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# Enough counters to keep the count error below 0.1% of all lines.
_TRACKED_KEYS = 3000
_HEAVY_HITTER_THRESHOLD = 0.0075
_SKETCH_MERGE_GROUPS = 256
_SAMPLING_FACTOR = 10


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers and orders per country, by month and overall, within 5%.

    The overall counts (period 'all') merge the monthly HyperLogLog sketches in the same pass.
    """
    export = Source(spark, source).read(
        ORDER_LINES, "country", "orderdate", "customername", "ordernumber"
    )
    # Prefix the names: sketches ignore the empty string, which is a valid customer name here.
    monthly_sketches = (
        clean_lines(export.filter("country IS NOT NULL"))
        .groupBy("country", time_index("orderdate").alias("time_index"))
        .agg(
            expr(
                f"hll_sketch_agg(concat('-', customername), {_HLL_LOG_REGISTERS}) AS customers"
            ),
            expr(f"hll_sketch_agg(ordernumber, {_HLL_LOG_REGISTERS}) AS orders"),
        )
        .transform(filter_without_pushdown, "time_index IS NOT NULL")
    )
    return (
        monthly_sketches.groupingSets(
            [("country", "time_index"), ("country",)], "country", "time_index"
        )
        .agg(
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
            expr("hll_sketch_estimate(hll_union_agg(orders)) AS order_count"),
        )
        .withColumn(
            "period", when(isnull("time_index"), "all").otherwise(format_period())
        )
        .select("country", "period", "customers", "order_count")
    )


def approx_line_sales_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate billed amount percentiles (5, 25, 50, 75, 95) per product line and deal size."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        Source(spark, source)
        .read(ORDER_LINES, "productline", "dealsize", "sales")
        .filter("productline IS NOT NULL AND dealsize IS NOT NULL")
        .filter(is_finite("sales"))
        .groupBy("productline", "dealsize")
        .agg(
            count("*").alias("line_count"),
            percentile_approx("sales", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumn("pairs", expr(f"arrays_zip(array{PERCENTILES}, quantiles)"))
        .selectExpr("*", "inline(pairs) AS (percentile_no, sales)")
        .select("productline", "dealsize", "percentile_no", "line_count", "sales")
    )


def approx_heavy_customers_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the export's heavy-hitter customers and products, with estimated line counts.

    Every key with at least 1% of the lines is reported, and none with less than 0.5%.
    """
    export = Source(spark, source).read(ORDER_LINES, "customername", "productcode")
    keys = {"customer": "customername", "product": "productcode"}
    sketches = reduce(
        DataFrame.union, (_build_key_sketches(export, *key) for key in keys.items())
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_KEYS}), "
        f"{round(2 / _HEAVY_HITTER_THRESHOLD)})"
    )
    return (
        sketches.groupBy("dimension")
        .agg(expr(f"{top_k_expr} AS heaviest"), expr("sum(lines) AS lines"))
        .selectExpr(
            "dimension", "lines", "inline(heaviest) AS (key_value, estimated_lines)"
        )
        .filter(f"estimated_lines >= {_HEAVY_HITTER_THRESHOLD} * lines")
        .drop("lines")
    )


def approx_monthly_sales_sample(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly sales from a 10% sample of the warehouse facts.

    Facts are sampled by key hash, so reruns and retried tasks select the same rows.
    """
    sample_predicate = (
        f"pmod(xxhash64({', '.join(WH_SALES_FACT.key)}), {_SAMPLING_FACTOR}) = 0"
    )
    return (
        Source(spark, source)
        .read(WH_SALES_FACT)
        .withColumn("drawn_sales", expr(f"if({sample_predicate}, sales, NULL)"))
        .groupBy(time_index("order_date").alias("time_index"))
        .agg(
            count("drawn_sales").alias("sampled_facts"),
            exact_sum(f"drawn_sales * {_SAMPLING_FACTOR}").alias("estimated_sales"),
        )
        .select(format_period().alias("period"), "sampled_facts", "estimated_sales")
    )


def _build_key_sketches(export: DataFrame, dimension: str, key: str) -> DataFrame:
    """Build partial frequent-item sketches for a two-stage merge, avoiding a one-task bottleneck."""
    return (
        export.filter(f"{key} IS NOT NULL")
        .selectExpr(key, f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger")
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate({key}, {_TRACKED_KEYS}) AS sketch"),
            expr("count(*) AS lines"),
        )
        .selectExpr(f"'{dimension}' AS dimension", "sketch", "lines")
    )
