"""Daily ETL jobs that transform the flat export into star schemas."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.dates import EXPORT_DATE_FORMAT
from tallystar.operators.joins import join_dimension
from tallystar.plans.stars import (
    CUSTOMER_STAR,
    LOCATION_STAR,
    PRODUCT_STAR,
    STAR_TABLES,
    StarTable,
    get_export_columns,
    record_lineage,
    find_unparseable_dates,
)
from tallystar.schemas import ORDER_LINES
from tallystar.session import run_concurrently
from tallystar.sources.store import Store, open_target
from tallystar.sources.tables import Source

STAR_JOBS = {
    "etl_sales": PRODUCT_STAR,
    "etl_customer_order": CUSTOMER_STAR,
    "etl_sales_by_location": LOCATION_STAR,
}


def etl_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_format: str = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Publish the product star schema: fact_sales, dim_product and dim_time.

    Sales are quantity times price. Lines with an unparseable date are kept with a null date and
    listed in `fact_sales_unreadable_dates`. Returns the published facts with their product and date
    attributes.
    """
    return _run_star(spark, source, target, PRODUCT_STAR, date_format)


def etl_customer_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the customer star schema: fact_customer_order and dim_customer.

    Sales are the billed amounts from the source. Returns the published facts with their customer
    attributes.
    """
    return _run_star(spark, source, target, CUSTOMER_STAR, EXPORT_DATE_FORMAT)


def etl_sales_by_location(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_format: str = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Publish the location star schema: fact_sales_by_location, dim_location and dim_time_loc.

    The fact table has no product key, so products in an order with the same quantity and price are
    deduplicated to one fact. `fact_sales_by_location_unreadable_dates` lists unparseable dates.
    Returns the published facts with their customer and date attributes.
    """
    return _run_star(spark, source, target, LOCATION_STAR, date_format)


def date_report_name(fact_table: StarTable) -> str:
    """Return the unparseable-dates table name, unique per star schema so jobs never share one."""
    return f"{fact_table.name}_unreadable_dates"


def write_star(
    store: Store, export: DataFrame, star: Sequence[StarTable], date_format: str
) -> None:
    """Overwrite a star schema's tables and, if it has dates, its unparseable-dates report."""
    fact_table, *dimensions = star
    date_dims = [table for table in dimensions if table.key == ("orderdate",)]
    outputs = {
        t.name: t.build(export, date_format) for t in dimensions if t not in date_dims
    }
    if date_dims:
        outputs[date_report_name(fact_table)] = find_unparseable_dates(
            export, date_format
        ).hint("rebalance")

    def write_facts_and_date_dims() -> None:
        store.replace(fact_table.name, fact_table.build(export, date_format))
        for date_dim in date_dims:
            store.replace(date_dim.name, date_dim.derive(store.read(fact_table.name)))

    other_writes = (partial(store.replace, *output) for output in outputs.items())
    run_concurrently(store.spark, [write_facts_and_date_dims, *other_writes])
    for table in star:
        record_lineage(store, table, date_format)


def write_stars(store: Store, export: DataFrame, date_format: str) -> None:
    """Write all three star schemas concurrently."""
    writes = (
        partial(write_star, store, export, star, date_format)
        for star in STAR_JOBS.values()
    )
    run_concurrently(store.spark, writes)


def read_denormalized_facts(store: Store, star: Sequence[StarTable]) -> DataFrame:
    """Read a star schema's published fact table, left-joined to its dimensions."""
    fact_table, *dimensions = star
    joined = facts = store.read(fact_table.name).drop("first_line_id")
    for table in dimensions:
        dimension = store.read(table.name).drop("first_line_id")
        joined = join_dimension(
            joined, dimension, table.key, "left", null_safe=True, keys_from=facts
        )
    return joined


def read_star_tables(store: Store) -> dict[StarTable, DataFrame]:
    """Read all eight star tables from a store."""
    return {table: store.read(table.name) for table in STAR_TABLES}


def _run_star(
    spark: SparkSession,
    source: str,
    target: str | None,
    star: Sequence[StarTable],
    date_format: str,
) -> DataFrame:
    export = Source(spark, source).read(ORDER_LINES, *get_export_columns(star))
    store = open_target(spark, target, star[0].name)
    write_star(store, export, star, date_format)
    store.commit()
    return read_denormalized_facts(store, star)
