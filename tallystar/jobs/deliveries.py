"""Jobs for heterogeneous deliveries: files with missing columns or different date formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallystar.functions.dates import (
    EXPORT_DATE_FORMAT,
    format_export_date,
    parse_date_strict,
)
from tallystar.jobs.etl import (
    STAR_JOBS,
    read_star_tables,
    read_denormalized_facts,
    write_star,
    write_stars,
)
from tallystar.jobs.extract import stage_records
from tallystar.jobs.warehouse import WarehouseLoad
from tallystar.operators.joins import join_dimension
from tallystar.plans.deliveries import (
    DATE_FORMATS,
    validate_records,
    count_date_format_matches,
)
from tallystar.plans.stars import CUSTOMER_STAR, get_export_columns
from tallystar.schemas import SOURCE_COLUMNS, WH_SALES_FACT
from tallystar.session import run_concurrently
from tallystar.sources.csv_files import read_deliveries
from tallystar.sources.scratch import new_folder
from tallystar.sources.store import Store, open_target
from tallystar.sources.tables import Source

FILE_DATE_FORMATS = "file_date_formats"
UNREADABLE_DELIVERED_DATES = "unreadable_delivered_dates"

_ALL_STAR_COLUMNS = {
    "ordernumber": "bigint",
    "productcode": "string",
    "customername": "string",
    "orderdate": "date",
    "quantityordered": "int",
    "priceeach": "decimal(10,2)",
    "sales": "decimal(21,2)",
    "billed_sales": "double",
    "days_since_lastorder": "int",
    "productline": "string",
    "msrp": "decimal(10,2)",
    "contactfirstname": "string",
    "contactlastname": "string",
    "phone": "string",
    "addressline1": "string",
    "city": "string",
    "country": "string",
    "dealsize": "string",
    "month": "int",
    "year": "int",
}


def etl_stars_from_deliveries(
    spark: SparkSession, source: str, target: str | None = None, job: str | None = None
) -> DataFrame:
    """Run the three daily jobs concurrently, or only `job`, directly on the delivered files.

    Each job reads every file that has its star schema's columns and validates only those columns.
    It publishes its star schema, `<job>_lines` and `<job>_refused` independently, so one failure
    does not stop the other jobs. Returns the denormalized facts of each `job`. The customer star's
    amount is `billed_sales`, and columns missing from a star schema are null.
    """
    if job not in (None, *STAR_JOBS):
        raise ValueError(f"job must be one of {', '.join(STAR_JOBS)}")
    lines = read_deliveries(Source(spark, source))
    target = target or new_folder(spark, "stars")
    selected_jobs = [job] if job else STAR_JOBS
    tasks = (
        partial(_build_star_from_lines, name, lines, target) for name in selected_jobs
    )
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def load_mixed_date_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the daily refresh on files with mixed date formats and return wh_sales_fact.

    Each file's format is inferred as the one matching the most dates, with ties broken in the order
    yyyy-MM-dd, MM/dd/yyyy, dd/MM/yyyy. `file_date_formats` records the format and flags ties.
    Dates are normalized to dd/MM/yyyy in staging so all other jobs can read them. Dates that do not
    match their file's format become null and are listed in `unreadable_delivered_dates`.
    """
    inputs = Source(spark, source)
    store = open_target(spark, target, "mixed_dates")
    lines = read_deliveries(inputs)

    formats = count_date_format_matches(lines).selectExpr(
        "file_name",
        "best_format AS date_format",
        "size(filter(fits, count -> count > 0 AND count = array_max(fits))) > 1 AS ambiguous",
    )
    store.replace(FILE_DATE_FORMATS, formats)
    lines_with_format = join_dimension(
        lines, store.read(FILE_DATE_FORMATS).drop("ambiguous"), ["file_name"], "left"
    )
    staged, _ = stage_records(
        store, _with_export_dates(validate_records(lines_with_format))
    )
    unparseable = staged.filter("delivered_orderdate IS NOT NULL AND orderdate IS NULL")
    report = unparseable.select(
        "line_id", "file_name", "ordernumber", "delivered_orderdate"
    )
    store.replace(UNREADABLE_DELIVERED_DATES, report.hint("rebalance"))
    store.commit()

    write_stars(store, staged, EXPORT_DATE_FORMAT)
    store.commit()

    with WarehouseLoad(inputs, store, read_star_tables(store)) as loader:
        loader.load_all()
    store.commit()
    return loader.current(WH_SALES_FACT)


def _build_star_from_lines(job: str, lines: DataFrame, target: str) -> DataFrame:
    star = STAR_JOBS[job]
    store = Store(lines.sparkSession, target)
    required_columns = [
        name for name in SOURCE_COLUMNS if name in get_export_columns(star)
    ]
    validated = validate_records(lines, required_columns)
    staged, _ = stage_records(
        store, validated, staging=f"{job}_lines", quarantine=f"{job}_refused"
    )
    write_star(store, staged, star, EXPORT_DATE_FORMAT)
    store.commit()

    facts = read_denormalized_facts(store, star)
    if star is CUSTOMER_STAR:
        facts = facts.withColumnRenamed("sales", "billed_sales")
    columns = (
        name if name in facts.columns else f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in _ALL_STAR_COLUMNS.items()
    )
    return facts.selectExpr(f"'{job}' AS job", *columns)


def _with_export_dates(records: DataFrame) -> DataFrame:
    """Normalize `orderdate` using each record's `date_format`, keeping a copy of the raw value."""
    parsed_dates = (
        when(
            col("date_format") == date_format,
            parse_date_strict("orderdate", date_format),
        )
        for date_format in DATE_FORMATS
    )
    return (
        records.withColumn("day", coalesce(*parsed_dates))
        .withColumn("delivered_orderdate", col("orderdate"))
        .withColumn("orderdate", format_export_date("day"))
        .drop("day", "date_format")
    )
