"""Detect Parquet files that are missing required columns, using a distributed scan.

With an explicit schema, Spark reads a missing column as null, which would silently exclude those
rows from aggregates. This module assigns each column a sentinel default instead. The filter on that
sentinel is pushed down, so valid files are skipped using their footer statistics. Real data can
also contain the sentinel, so each matching file is confirmed against its footer schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallystar.schemas import Table, require_columns
from tallystar.sources.files import read_parquet_columns

SUSPECT_FILE = "suspect_file"

_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7E308D",
    "decimal(10,2)": "-99999999.99BD",
    "decimal(15,2)": "-9999999999999.99BD",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00'",
}


def build_sentinel_schema(table: Table) -> StructType:
    """Return the table's schema with sentinel defaults for columns missing from a file."""
    schema = StructType.fromDDL(table.ddl)
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": _SENTINEL_DEFAULTS[table.types[field.name]]}
    return schema


def has_sentinel_value(table: Table, required: Sequence[str]) -> Column:
    return expr(
        " OR ".join(
            f"{name} = {_SENTINEL_DEFAULTS[table.types[name]]}" for name in required
        )
    )


def require_columns_in_file(
    spark: SparkSession, uri: str, required: Sequence[str]
) -> list[str]:
    """Return a file's column names, raising if a required column is missing."""
    file_columns = read_parquet_columns(spark, uri)
    require_columns(uri, file_columns, required)
    return file_columns


def require_columns_in_all_files(
    spark: SparkSession, table: Table, path: str, required: Sequence[str]
) -> None:
    """Raise with the file's URI if a non-empty file under `path` is missing a required column."""
    df = spark.read.schema(build_sentinel_schema(table)).parquet(path)
    _validate_suspect_files(
        df.filter(has_sentinel_value(table, required)).select("_metadata.file_path"),
        required,
    )


def validate_batch_columns(batch: DataFrame) -> DataFrame:
    """Return the micro-batch without SUSPECT_FILE, raising if a file lacks a required column."""
    df = batch.drop(SUSPECT_FILE)
    if SUSPECT_FILE in batch.columns:
        _validate_suspect_files(
            batch.select(SUSPECT_FILE).dropna(),
            batch.schema[SUSPECT_FILE].metadata["needed"],
        )
    return df


def _validate_suspect_files(suspect_files: DataFrame, required: Sequence[str]) -> None:
    for (uri,) in suspect_files.distinct().toLocalIterator():
        require_columns_in_file(suspect_files.sparkSession, uri, required)
