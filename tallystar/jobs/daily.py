"""Single entry point for the end-to-end daily pipeline."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType

from tallystar.functions.dates import EXPORT_DATE_FORMAT, check_date_format
from tallystar.functions.money import exact_sum, stable_sum
from tallystar.jobs.etl import read_star_tables, write_stars
from tallystar.jobs.extract import stage_records
from tallystar.jobs.warehouse import WarehouseLoad
from tallystar.plans.deliveries import validate_records
from tallystar.plans.stars import STAR_TABLES
from tallystar.schemas import WAREHOUSE
from tallystar.sources.csv_files import read_deliveries
from tallystar.sources.store import Store, open_target
from tallystar.sources.tables import Source


def daily_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_format: str = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Extract the delivered CSV files, publish the three star schemas, and load the warehouse.

    Each stage reads the previous stage's output and commits atomically. A failure stops downstream
    stages. Every stage is idempotent, so a restart gives the same result as an uninterrupted run.
    Returns the row count and total sales of the eight star and seven warehouse tables.
    """
    check_date_format(date_format)
    inputs = Source(spark, source)
    store = open_target(spark, target, "daily_refresh")

    staged, _ = stage_records(store, validate_records(read_deliveries(inputs)))
    store.commit()

    write_stars(store, staged, date_format)
    store.commit()

    with WarehouseLoad(inputs, store, read_star_tables(store)) as loader:
        loader.load_all()
    store.commit()
    return build_run_summary(store)


def build_run_summary(store: Store) -> DataFrame:
    """Return the row count and total sales, if any, of each published star and warehouse table."""
    names = [table.name for table in (*STAR_TABLES, *WAREHOUSE)]
    return reduce(
        DataFrame.union, (_summarize_table(name, store.read(name)) for name in names)
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    if "sales" not in df.columns:
        total = lit(None)
    elif df.schema["sales"].dataType == DoubleType():
        total = stable_sum("sales")
    else:
        total = exact_sum("sales")
    return df.agg(
        expr(f"'{name}' AS table_name"),
        expr("count(*) AS row_count"),
        total.cast("double").alias("sales_total"),
    )
