"""Read and number the lines of input CSV files, and define the CSV output format."""

import logging
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    to_csv,
)

from tallystar.operators.ordering import with_running_total
from tallystar.operators.sizing import materialize_if_large
from tallystar.schemas import CSV_LINES
from tallystar.sources.store import FileFormat
from tallystar.sources.tables import Source, create_stream_reader

log = logging.getLogger(__name__)

# Input file name pattern, as a Hadoop glob and as a regular expression.
_CSV_FILES = "*.[cC][sS][vV]{,.gz,.bz2}"
_CSV_NAME = re.compile(r".*\.(?i:csv)(\.gz|\.bz2)?")
_RECEIVED_AT = """convert_timezone('UTC', cast(_metadata.file_modification_time AS timestamp_ntz))
                  AS received_at"""

# A field is quoted only if it contains a comma, a quote or a line break, and is never trimmed.
# The writer also quotes values that start with the comment character, so that is set to a comma.
_RECORD_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_RECORD_OPTIONS, "comment": ","}
PUBLISHED_CSV = FileFormat(
    "csv",
    write_options={**_WRITE_OPTIONS, "header": "true", "encoding": "UTF-8"},
    read_options={
        **_RECORD_OPTIONS,
        "header": "true",
        "encoding": "UTF-8",
        "multiLine": "true",
    },
)


def csv_record(*columns: str) -> Column:
    """Serialize the columns as a `PUBLISHED_CSV` record, without the line terminator."""
    return to_csv(struct(*columns), _WRITE_OPTIONS)


def read_deliveries(source: Source) -> DataFrame:
    """Read the source's `csv_lines` table, falling back to the lines of its raw CSV files.

    `received_at` is the modification time, in UTC, of the file containing the line.
    """
    if source.has(CSV_LINES):
        return source.read(CSV_LINES).selectExpr("*", _RECEIVED_AT)
    _log_skipped_files(source)
    return number_lines(
        _with_file_metadata(source.spark.read.text(source.folder.path(_CSV_FILES)))
    )


def stream_deliveries(source: Source, files_per_batch: int | None = None) -> DataFrame:
    """Streaming version of `read_deliveries`. Raw CSV batches still need `number_lines`."""
    if source.has(CSV_LINES):
        lines = source.stream(CSV_LINES, files_per_batch=files_per_batch)
        return lines.selectExpr("*", _RECEIVED_AT)
    _log_skipped_files(source)
    reader = create_stream_reader(source.spark, files_per_batch)
    return _with_file_metadata(reader.text(source.folder.path(_CSV_FILES)))


def find_skipped_files(source: Source) -> dict[str, str]:
    """Map each skipped input file to its skip reason, `empty` or `not_csv`."""
    if source.has(CSV_LINES):
        return {}
    return {
        name: "empty" if _CSV_NAME.fullmatch(name) else "not_csv"
        for name, size in source.folder.file_sizes().items()
        if not name.endswith(".parquet") and not (size and _CSV_NAME.fullmatch(name))
    }


def number_lines(raw_lines: DataFrame, last_line_id: int = 0) -> DataFrame:
    """Add a per-file `line_no` and a global `line_id` to lines taken directly from a file scan.

    Files are ordered by name. Lines are counted per input split and only one row per split is
    sorted, which avoids shuffling a whole file into a single task. The input is re-read rather
    than materialized, so the files must not change while the result is in use.
    """
    lines = _with_fixed_splits(
        raw_lines.withColumn("serial", monotonically_increasing_id())
    )
    split_key = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets = with_running_total(split_stats, split_key, "lines", "reached").select(
        *split_key,
        (F.sum("lines").over(file_window) - col("last")).alias("line_no_shift"),
        (col("reached") - col("last") + last_line_id).alias("line_id_shift"),
    )
    return lines.join(materialize_if_large(offsets), split_key).selectExpr(
        "serial + line_id_shift AS line_id",
        "file_name",
        "serial + line_no_shift AS line_no",
        "raw_text",
        "received_at",
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Plan the scan once so that every action and task retry reads the same input splits.

    Spark would otherwise recompute the splits for each action, based on the cores then available.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _log_skipped_files(source: Source) -> None:
    for name, reason in find_skipped_files(source).items():
        log.warning("no lines are read from %s: %s", source.folder.path(name), reason)


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_text",
        _RECEIVED_AT,
    )
