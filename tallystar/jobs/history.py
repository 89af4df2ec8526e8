"""Customer address history (SCD Type 2), which the first-row-per-key dimensions do not retain."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from tallystar.functions.money import exact_sum
from tallystar.operators.joins import join_dimension
from tallystar.plans.stars import (
    FACT_SALES_BY_LOCATION,
    clean_lines,
    get_export_columns,
)
from tallystar.schemas import ORDER_LINES
from tallystar.session import run_concurrently
from tallystar.sources.scratch import Workspace
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

LOCATION_VERSIONS = "dim_location_version"
VERSIONED_FACTS = "fact_sales_by_location_version"

_LOCATION = ("addressline1", "city", "country")
_VERSION_KEY = ["customername", "version_no"]


def customer_location_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish customer addresses as an SCD Type 2 dimension and assign each sale to a version.

    A customer's daily location comes from that day's first line with an address, city and country.
    Every change starts a new version, including a return to a previous address. Each sale maps to
    the version valid on its date, or to version 1 if it predates all versions. Sales of customers
    who never had a location are left unassigned. Publishes `dim_location_version` and
    `fact_sales_by_location_version`, and returns each version with its fact count and total sales.
    """
    columns = get_export_columns([FACT_SALES_BY_LOCATION])
    export = Source(spark, source).read(ORDER_LINES, *columns, *_LOCATION)
    store = open_target(spark, target, "location_history")
    join_keys = ["customername", "orderdate"]
    lines = clean_lines(export)
    with Workspace(spark) as workspace:
        daily_versions = workspace.materialize(_assign_daily_versions(lines))
        facts = FACT_SALES_BY_LOCATION.build(export).dropna(
            subset=[*join_keys, "sales"]
        )
        versioned_facts = join_dimension(
            facts,
            daily_versions.select(*join_keys, "version_no"),
            join_keys,
            keys_from=lines,
        )
        outputs = {
            LOCATION_VERSIONS: _build_location_versions(daily_versions),
            VERSIONED_FACTS: versioned_facts,
        }
        run_concurrently(
            spark, (partial(store.replace, *output) for output in outputs.items())
        )
    store.commit()

    totals = store.read(VERSIONED_FACTS).groupBy(*_VERSION_KEY)
    totals = totals.agg(
        count("*").alias("fact_count"), exact_sum("sales").alias("sales")
    )
    versions = store.read(LOCATION_VERSIONS).join(totals, _VERSION_KEY, "left")
    return versions.fillna(0, ["fact_count", "sales"])


def _assign_daily_versions(lines: DataFrame) -> DataFrame:
    """Return `location`, the `moved` flag and `version_no` for each customer and order date.

    Lines are aggregated by day first, so even the largest customer's window has one row per date.
    """
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in _LOCATION)
    first_location = min_by(
        struct(*_LOCATION), expr(f"if({is_complete}, line_id, NULL)")
    )
    daily_locations = lines.groupBy("customername", "orderdate").agg(
        first_location.alias("location")
    )
    customer_window = Window.partitionBy("customername")
    running_window = customer_window.orderBy("orderdate").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_location = last("location", True).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    version_no = greatest(count_if("moved").over(running_window), lit(1)).cast("int")
    return (
        daily_locations.dropna(subset=["customername", "orderdate"])
        .withColumn(
            "moved", isnotnull("location") & ~col("location").eqNullSafe(prev_location)
        )
        .withColumn(
            "version_no", when(bool_or("moved").over(customer_window), version_no)
        )
    )


def _build_location_versions(daily_versions: DataFrame) -> DataFrame:
    valid_to = lead("orderdate").over(
        Window.partitionBy("customername").orderBy("orderdate")
    )
    return daily_versions.filter("moved").select(
        *_VERSION_KEY,
        "location.*",
        col("orderdate").alias("valid_from"),
        valid_to.alias("valid_to"),
    )
