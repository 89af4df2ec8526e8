"""CSV exports of star tables and paths of published tables, for consumers outside Spark."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallystar.functions.csv_text import format_plain_decimal
from tallystar.operators.sizing import create_local_dataframe
from tallystar.plans.stars import DIM_CUSTOMER, STAR_TABLES, StarTable, read_star
from tallystar.session import run_concurrently
from tallystar.sources.csv_files import PUBLISHED_CSV, csv_record
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store, open_target
from tallystar.sources.tables import Source


def publish_customer_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension as UTF-8 CSV files with an upper-case header.

    Quoting preserves commas, quotes and line breaks, and values are not trimmed. Nulls and empty
    strings are both written as empty fields. Returns each customer's record as written.
    """
    customers = materialize(read_star(Source(spark, source), DIM_CUSTOMER))
    store = open_target(spark, target, "csv")
    _write_csv(store, DIM_CUSTOMER, customers)
    store.commit()
    return customers.select(
        "first_line_id", csv_record(*DIM_CUSTOMER.columns).alias("csv_record")
    )


def publish_star_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all eight star tables as CSV files, with yyyy-MM-dd dates and plain decimals.

    Returns each table's header and record count, read back from the published files.
    """
    tables = Source(spark, source)
    store = open_target(spark, target, "csv")
    run_concurrently(
        spark,
        (
            partial(_write_csv, store, table, read_star(tables, table))
            for table in STAR_TABLES
        ),
    )
    store.commit()
    return reduce(
        DataFrame.union,
        (_summarize_published_csv(store, table) for table in STAR_TABLES),
    )


def published_tables(
    spark: SparkSession, source: str, table: str | None = None
) -> DataFrame:
    """List the current paths of all tables published under `source`, or only those of `table`."""
    store = Store(spark, source)
    names = [table] if table else store.names()
    table_paths = [(name, path) for name in names for path in store.paths(name)]
    return create_local_dataframe(
        spark, table_paths, "table_name string, folder string"
    )


def csv_name(table: StarTable) -> str:
    """Return the name under which a star table's CSV files are published."""
    return f"{table.name}_csv"


def _write_csv(store: Store, table: StarTable, rows: DataFrame) -> None:
    dtypes = dict(rows.dtypes)
    fields = (
        (format_plain_decimal(name) if dtypes[name] == "double" else col(name)).alias(
            name.upper()
        )
        for name in table.columns
    )
    read_schema = (
        rows.select(*table.columns).toDF(*map(str.upper, table.columns)).schema
    )
    store.replace(
        csv_name(table),
        rows.select(*fields),
        file_format=PUBLISHED_CSV,
        schema=read_schema,
    )


def _summarize_published_csv(store: Store, table: StarTable) -> DataFrame:
    df = store.spark.read.csv(
        store.paths(csv_name(table)), **PUBLISHED_CSV.read_options
    )
    return df.select(
        lit(table.name).alias("table_name"),
        lit(",".join(df.columns)).alias("header"),
        count("*").alias("records"),
    )
