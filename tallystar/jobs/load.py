"""Batch jobs that load all or one of the warehouse tables and log rejected rows.

Loads are idempotent upserts: they insert new keys, update existing ones and never delete. The
first run starts from the wh_ tables in `source`, later runs from those in `target`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.jobs.warehouse import WarehouseLoad, reject_log_name
from tallystar.plans.stars import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    StarTable,
    get_export_columns,
)
from tallystar.schemas import (
    ORDER_LINES,
    WAREHOUSE,
    WH_CUSTOMER,
    WH_CUSTOMER_ORDER,
    WH_LOCATION,
    WH_PRODUCT,
    WH_SALES_BY_LOCATION,
    WH_SALES_FACT,
    WH_TIME,
    Table,
)
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source


def load_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the export's star tables into all seven warehouse tables and log rejected rows.

    The tables are committed atomically, so a failed load leaves the warehouse unchanged.
    Returns each table's row count before and after the load, computed from the written data.
    """
    with _start_load(spark, source, target) as load:
        before = {table: load.current(table) for table in WAREHOUSE}
        load.load_all()
    load.store.commit()
    row_counts = (
        _summarize_row_changes(table.name, before[table], load.current(table))
        for table in WAREHOUSE
    )
    return reduce(DataFrame.union, row_counts)


def upsert_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each customer's first export line into wh_customer, unless that line has a null."""
    return _upsert(spark, source, target, WH_CUSTOMER)


def upsert_customer_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the order facts of known customers into wh_customer_order, one row per order.

    The latest fact is kept, so `sales` is a single line's value, not the order total. A duplicate
    line keeps the position of its first occurrence, so it cannot overwrite a later correction.
    """
    return _upsert(spark, source, target, WH_CUSTOMER_ORDER)


def upsert_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each product's first export line into wh_product, unless that line has a null."""
    return _upsert(spark, source, target, WH_PRODUCT)


def upsert_time(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert every parseable order date, with its month and year, into wh_time."""
    return _upsert(spark, source, target, WH_TIME)


def upsert_sales_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest sales fact for each order, product and date into wh_sales_fact.

    The referenced order and product must already exist or be loadable from this export.
    """
    return _upsert(spark, source, target, WH_SALES_FACT)


def upsert_location(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each customer's first product line, country and address into wh_location."""
    return _upsert(spark, source, target, WH_LOCATION)


def upsert_sales_by_location(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert location facts into wh_sales_by_location by order, customer and date.

    Order lines are deduplicated to the latest fact per key. Foreign keys are not validated.
    """
    return _upsert(spark, source, target, WH_SALES_BY_LOCATION)


def rejects_customer_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log the order facts that a load would reject, without loading any.

    Reasons, in order of precedence: null_value, missing_customer, and order_customer_conflict
    (the order belongs to another customer).
    """
    return _select_rejects(spark, source, target, WH_CUSTOMER_ORDER, "customername")


def rejects_sales_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log the sales facts that a load would reject: null_value, missing_order, missing_product."""
    return _select_rejects(
        spark, source, target, WH_SALES_FACT, "productcode", "orderdate"
    )


def rejects_sales_by_location(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log the location facts that a load would reject for a null or an out-of-range amount."""
    return _select_rejects(
        spark, source, target, WH_SALES_BY_LOCATION, "customername", "orderdate"
    )


def rejects_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log the customers, locations and products whose first line is rejected for null values.

    `null_columns` lists the columns that are null in that line. `first_complete_line_id` is the
    key's first line without nulls, which could be used to repair the row.
    """
    dimensions = (DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT)
    export_df = Source(spark, source).read(ORDER_LINES, *get_export_columns(dimensions))
    rejects_df = reduce(
        DataFrame.union,
        (_find_incomplete_keys(export_df, table) for table in dimensions),
    )
    return open_target(spark, target, "rejects").publish(
        "rejects_dimensions", rejects_df
    )


def _start_load(spark: SparkSession, source: str, target: str | None) -> WarehouseLoad:
    return WarehouseLoad(Source(spark, source), open_target(spark, target, "warehouse"))


def _upsert(
    spark: SparkSession, source: str, target: str | None, table: Table
) -> DataFrame:
    with _start_load(spark, source, target) as load:
        load.load(table)
    load.store.commit()
    return load.current(table)


def _select_rejects(
    spark: SparkSession,
    source: str,
    target: str | None,
    table: Table,
    *extra_columns: str,
) -> DataFrame:
    with _start_load(spark, source, target) as load:
        load.log_rejects(table, load.checked(table))
    load.store.commit()
    rejects_df = load.store.read(reject_log_name(table))
    return rejects_df.selectExpr(
        "first_line_id AS line_id", "ordernumber", *extra_columns, "reason"
    )


def _summarize_row_changes(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    combined_df = before_df.selectExpr("false AS loaded").union(
        after_df.selectExpr("true AS loaded")
    )
    return combined_df.selectExpr(
        f"'{table_name}' AS table_name",
        "count_if(NOT loaded) AS rows_before",
        "count_if(loaded) - count_if(NOT loaded) AS rows_inserted",
        "count_if(loaded) AS rows_after",
    )


def _find_incomplete_keys(export_df: DataFrame, table: StarTable) -> DataFrame:
    """Find keys whose first line has nulls, using a bitmask to avoid aggregating non-key text."""
    column_bits = {column: 1 << index for index, column in enumerate(table.columns)}
    null_mask_sql = " + ".join(
        f"if({column} IS NULL, {bit}, 0)" for column, bit in column_bits.items()
    )
    null_columns_sql = ", ".join(
        f"if(nulls & {bit} > 0, '{column}', NULL)"
        for column, bit in column_bits.items()
    )
    return (
        export_df.selectExpr(
            "line_id", f"{table.key[0]} AS key_value", f"{null_mask_sql} AS nulls"
        )
        .groupBy("key_value")
        .agg(
            expr("min(line_id) AS line_id"),
            expr("min_by(nulls, line_id) AS nulls"),
            expr("min(line_id) FILTER (WHERE nulls = 0) AS first_complete_line_id"),
        )
        .filter("nulls > 0")
        .selectExpr(
            f"'{table.name}' AS dimension",
            "line_id",
            "key_value",
            f"concat_ws(',', {null_columns_sql}) AS null_columns",
            "first_complete_line_id",
        )
    )
