"""Extract typed order lines from delivered CSV files and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.operators.filters import filter_without_pushdown
from tallystar.plans.deliveries import QUARANTINE_COLUMNS, validate_records
from tallystar.schemas import ORDER_LINES, SOURCE_COLUMNS
from tallystar.sources.csv_files import read_deliveries
from tallystar.sources.store import Store, open_target
from tallystar.sources.tables import Source

QUARANTINE = "csv_quarantine"


def extract_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage valid records from delivered CSV files as order lines, and quarantine the rest.

    Columns are resolved from each file's header. Records are rejected for a missing source column,
    malformed quoting, a wrong field count or an unparseable number. Null markers become null; all
    other text is unchanged. Publishes `csv_quarantine` and `order_lines`, which also includes each
    line's `file_name` and `received_at`. Returns the lines without those two columns.
    """
    store = open_target(spark, target, "extract_csv")
    staged, _ = stage_records(
        store, validate_records(read_deliveries(Source(spark, source)))
    )
    store.commit()
    return staged.select("line_id", *SOURCE_COLUMNS)


def csv_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish only the rejected CSV records, each with its raw text and first rejection reason.

    Reasons in order of precedence are bad_header, broken_quoting, field_count and bad_number. For
    bad_number, `bad_column` names the first unparseable column.
    """
    validated = validate_records(read_deliveries(Source(spark, source)))
    rejected = filter_without_pushdown(
        validated.select(*QUARANTINE_COLUMNS), "reason IS NOT NULL"
    )
    return open_target(spark, target, QUARANTINE).publish(QUARANTINE, rejected)


def stage_records(
    store: Store,
    validated: DataFrame,
    *,
    staging: str = ORDER_LINES.name,
    quarantine: str = QUARANTINE,
    append: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Route validated records to staging or quarantine in one pass, and return both outputs."""
    destination = expr(f"if(reason IS NULL, '{staging}', '{quarantine}')")
    records = validated.withColumn(
        "raw_text", expr("if(reason IS NULL, NULL, raw_text)")
    )
    staged_columns = validated.drop(
        "line_no", "raw_text", "reason", "bad_column"
    ).columns
    columns_by_table = {staging: staged_columns, quarantine: QUARANTINE_COLUMNS}
    outputs = store.distribute(records, destination, columns_by_table, append=append)
    return outputs[staging], outputs[quarantine]
