"""Profile the flat export for issues that the star schemas would mask or the load would reject."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    translate,
    trim,
)

from tallystar.functions.dates import EXPORT_DATE_FORMAT, parse_date_strict
from tallystar.functions.money import is_finite
from tallystar.operators.joins import join_dimension
from tallystar.operators.sizing import materialize_if_large
from tallystar.schemas import ORDER_LINES, SOURCE_COLUMNS
from tallystar.sources.tables import Source

# Maximum length, in characters, of each string column in the warehouse schema.
MAX_LENGTHS = {
    "productcode": 50,
    "productline": 100,
    "customername": 255,
    "contactfirstname": 100,
    "contactlastname": 100,
    "phone": 50,
    "addressline1": 255,
    "city": 100,
    "country": 100,
    "dealsize": 50,
}


def source_constraint_profile(
    spark: SparkSession, source: str, date_format: str = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Report null and invalid counts and the first failing line per source column, in one pass.

    Dates must be parseable, sales finite, and strings within the warehouse's length limits.
    """
    violation_conditions = {
        column: expr(f"octet_length({column}) > {limit} AND length({column}) > {limit}")
        for column, limit in MAX_LENGTHS.items()
    }
    violation_conditions["orderdate"] = isnotnull("orderdate") & isnull(
        parse_date_strict("orderdate", date_format)
    )
    violation_conditions["sales"] = ~is_finite("sales")
    no_violation = lit(False)
    profile_exprs = ", ".join(f"""struct('{column}' AS column_name,
                   count(*) - count({column}) AS null_lines,
                   count_if({column}_broken) AS invalid_lines,
                   min(if({column} IS NULL OR {column}_broken, line_id, NULL))
                   AS first_bad_line_id)""" for column in SOURCE_COLUMNS)
    return (
        Source(spark, source)
        .read(ORDER_LINES, "line_id", *SOURCE_COLUMNS)
        .withColumns(
            {
                f"{column}_broken": violation_conditions.get(column, no_violation)
                for column in SOURCE_COLUMNS
            }
        )
        .selectExpr(f"array({profile_exprs}) AS profiles")
        .selectExpr("inline(profiles)")
    )


def dimension_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find customer and product attributes with multiple values per key in the export.

    Dimensions keep only the first line per key. This reports each conflicting attribute with its
    distinct count and its earliest and latest values. Nulls are ignored.
    """
    data_source = Source(spark, source)
    customer_conflicts_df = _find_attribute_conflicts(
        data_source,
        "customer",
        "customername",
        ["phone", "addressline1", "city", "country"],
    )
    return customer_conflicts_df.union(
        _find_attribute_conflicts(
            data_source, "product", "productcode", ["productline", "msrp"]
        )
    )


def customer_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map customer names that differ only in ASCII case or spacing to a canonical `main_name`.

    The canonical name is the spelling with the most lines; ties go to the first in sort order.
    """
    match_key = translate(
        trim(regexp_replace("customername", " +", " ")),
        ascii_uppercase,
        ascii_lowercase,
    )
    name_counts_df = materialize_if_large(
        Source(spark, source)
        .read(ORDER_LINES, "customername")
        .filter("customername IS NOT NULL")
        .groupBy("customername")
        .agg(match_key.alias("match_key"), count("*").alias("line_count"))
    )
    canonical_names_df = (
        name_counts_df.groupBy("match_key")
        .agg(
            expr("count(*) AS spellings"),
            expr(
                "min_by(customername, struct(-line_count, customername)) AS main_name"
            ),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )
    return join_dimension(name_counts_df, canonical_names_df, ["match_key"])


def _find_attribute_conflicts(
    source: Source, dimension: str, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Find attributes with multiple values per key, deduplicating rows before unpivoting."""
    line_range_aggs = (expr("min(first) AS first"), expr("max(last) AS last"))
    stack_args = ", ".join(
        f"'{attribute}', string({attribute})" for attribute in attributes
    )
    return (
        source.read(ORDER_LINES, "line_id", key, *attributes)
        .filter(f"{key} IS NOT NULL")
        .selectExpr(
            f"{key} AS key_value", *attributes, "line_id AS first", "line_id AS last"
        )
        .groupBy("key_value", *attributes)
        .agg(*line_range_aggs)
        .selectExpr(
            "*", f"stack({len(attributes)}, {stack_args}) AS (attribute, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("key_value", "attribute", "value")
        .agg(*line_range_aggs)
        .groupBy("key_value", "attribute")
        .agg(
            expr("count(*) AS distinct_values"),
            expr("min_by(value, first) AS earliest_value"),
            expr("max_by(value, last) AS latest_value"),
        )
        .filter("distinct_values > 1")
        .selectExpr(f"'{dimension}' AS dimension", "*")
    )
