"""Profile delivered CSV files before extraction."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, when

from tallystar.functions.csv_text import field_value, matches_number_pattern, unescape
from tallystar.functions.dates import EXPORT_DATE_FORMAT, parse_date_strict, time_index
from tallystar.functions.money import stable_sum
from tallystar.operators.series import label_months
from tallystar.operators.sizing import create_local_dataframe, materialize_if_large
from tallystar.plans.deliveries import (
    DATE_FORMATS,
    count_date_format_matches,
    parse_file_headers,
    parse_records,
)
from tallystar.plans.stars import CUSTOMER_STAR, LOCATION_STAR, PRODUCT_STAR
from tallystar.schemas import SOURCE_COLUMNS
from tallystar.sources.csv_files import read_deliveries, find_skipped_files
from tallystar.sources.tables import Source

_STAR_FLAGS = {
    "sales_ok": PRODUCT_STAR,
    "customer_order_ok": CUSTOMER_STAR,
    "location_ok": LOCATION_STAR,
}


def csv_required_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's missing source columns and which star schemas it can still populate."""
    flag_exprs = [
        f"size({_missing_columns_sql(name for table in star for name in table.source_columns)}) = 0 AS {flag}"
        for flag, star in _STAR_FLAGS.items()
    ]
    data_source = Source(spark, source)
    lines_df = read_deliveries(data_source)
    empty_files = [
        (name,)
        for name, reason in find_skipped_files(data_source).items()
        if reason == "empty"
    ]
    files_df = (
        lines_df.select("file_name")
        .distinct()
        .union(create_local_dataframe(spark, empty_files, "file_name string"))
    )
    headers_df = files_df.join(parse_file_headers(lines_df), "file_name", "left")
    return headers_df.withColumn("names", coalesce("names", array())).selectExpr(
        "file_name",
        f"array_join({_missing_columns_sql(SOURCE_COLUMNS)}, ',') AS missing_columns",
        *flag_exprs,
    )


def csv_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null markers and non-null values, and infer the narrowest type, per file and column.

    Types are empty, integer, decimal and text. Malformed records are ignored. If a header has
    duplicate column names, only the first occurrence is profiled.
    """
    lines_df = read_deliveries(Source(spark, source))
    headers_df = materialize_if_large(parse_file_headers(lines_df))
    type_rank = (
        when(matches_number_pattern("field", "bigint"), 1)
        .when(matches_number_pattern("field", "double"), 2)
        .when(field_value(col("field")).isNotNull(), 3)
    )
    column_stats_df = (
        parse_records(lines_df, headers_df)
        .selectExpr(
            "file_name", "posexplode(if(well_formed, fields, NULL)) AS (place, field)"
        )
        .withColumn("breadth", type_rank)
        .groupBy("file_name", "place")
        .agg(
            expr("max(breadth) AS breadth"),
            expr("count(*) AS records"),
            expr("count(breadth) AS filled"),
        )
    )
    columns_df = headers_df.selectExpr(
        "*", "posexplode(names) AS (place, name)"
    ).filter("array_position(names, name) = place + 1")
    return columns_df.join(column_stats_df, ["file_name", "place"], "left").select(
        "file_name",
        unescape(col("name")).alias("column_name"),
        expr(
            "coalesce(elt(breadth, 'integer', 'decimal', 'text'), 'empty') AS inferred_type"
        ),
        expr("coalesce(records - filled, 0) AS null_values"),
        expr("coalesce(filled, 0) AS filled_values"),
    )


def csv_date_formats(spark: SparkSession, source: str) -> DataFrame:
    """Compare the date format inferred from each file's first value with its best-matching one.

    If they differ, a reader that infers the format from the first value swaps days and months.
    """
    return count_date_format_matches(read_deliveries(Source(spark, source))).selectExpr(
        "file_name",
        "date_values",
        f"try_element_at(array{DATE_FORMATS}, guessed) AS guessed_format",
        "best_format",
        "date_values - coalesce(try_element_at(fits, guessed), 0) AS unreadable_as_guessed",
        "date_values - array_max(fits) AS unreadable_as_best",
    )


def csv_lenient_monthly_sales(
    spark: SparkSession, source: str, date_format: str = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Aggregate monthly billed sales from the raw files, treating unparseable amounts as 0.

    Includes every well-formed record with a parseable ORDERDATE and a non-null SALES value, even
    if other values or columns are missing.
    """
    lines_df = read_deliveries(Source(spark, source))
    is_eligible = expr("well_formed AND sales IS NOT NULL")
    return (
        parse_records(lines_df, parse_file_headers(lines_df), ["orderdate", "sales"])
        .select(
            when(is_eligible, parse_date_strict("orderdate", date_format)).alias("day"),
            when(
                matches_number_pattern("sales", "double"), expr("double(sales)")
            ).alias("amount"),
        )
        .groupBy(time_index("day").alias("time_index"))
        .agg(
            expr("count(*) AS records"),
            expr("count_if(amount IS NULL) AS zeroed_records"),
            stable_sum("amount").alias("sales"),
        )
        .transform(label_months)
    )


def _missing_columns_sql(columns: Iterable[str]) -> str:
    """Build SQL for the sorted, upper-case `columns` missing from a header's `names`."""
    required_names = ", ".join(
        f"'{name}'" for name in sorted({column.upper() for column in columns})
    )
    return f"array_except(array({required_names}), names)"
