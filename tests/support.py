"""Helpers for writing small test datasets and comparing results."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallystar.jobs import sql as jobs_sql
from tallystar.schemas import CSV_LINES, ORDER_LINES, SOURCE_COLUMNS, WAREHOUSE, Table
from tallystar.sources.store import Store

TABLES = (ORDER_LINES, CSV_LINES, *WAREHOUSE)
HEADER = ",".join(SOURCE_COLUMNS).upper()

# With broadcast joins disabled no input counts as small, so operators use their large-data plans.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(15,2)": pa.decimal128(15, 2),
}
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


def data_folder(scale: str) -> str:
    """Return the path to the generated tables for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_order_line(line_id: int, **overrides: object) -> dict:
    """Build a fully populated order line with synthetic customer and contact data."""
    return {
        "line_id": line_id,
        "received_at": datetime(2024, 1, 16, 3),
        "ordernumber": 1,
        "productcode": "P1",
        "orderdate": "15/01/2024",
        "quantityordered": 2,
        "priceeach": Decimal("10.00"),
        "sales": 20.0,
        "days_since_lastorder": 5,
        "productline": "Boats",
        "msrp": Decimal("12.00"),
        "customername": "Acme",
        "contactfirstname": "Ada",
        "contactlastname": "Byte",
        "phone": "000-555",
        "addressline1": "1 Quay",
        "city": "Port",
        "country": "Norland",
        "dealsize": "Minor",
        **overrides,
    }


def make_csv_record(**overrides: str) -> str:
    """Build a CSV record matching `HEADER`. Overrides are inserted verbatim, without quoting."""
    values = make_order_line(0, **overrides)
    return ",".join(str(values[column]) for column in SOURCE_COLUMNS)


def make_csv_rows(files: Mapping[str, Sequence[str]], first_id: int = 1) -> list[tuple]:
    """Build csv_lines rows from a mapping of file names to their lines."""
    rows = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=first_id)]


def write_table(path: Path, table: Table, rows: Sequence[dict | tuple]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(folder: Path, **rows: Sequence[dict | tuple] | None) -> str:
    """Write all nine tables to a folder. Tables default to empty; pass None to skip one."""
    for table in TABLES:
        if rows.get(table.name, ()) is not None:
            write_table(
                folder / f"{table.name}.parquet", table, rows.get(table.name, ())
            )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered=False
) -> None:
    """Assert that the rows are equal, allowing rounding error only in doubles."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns, types and rows as a DuckDB query over `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
        assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


def assert_full_load(store: Store, folder: str) -> None:
    """Assert that the store's warehouse tables and rejected facts match a full load of `folder`."""
    for table in WAREHOUSE:
        reference_sql = getattr(jobs_sql, table.name.replace("wh_", "upsert_").upper())
        assert_matches_sql(store.read(table.name), reference_sql, folder)
    for name, detail_columns in {
        "rejects_customer_order": ["customername"],
        "rejects_sales_fact": ["productcode", "orderdate"],
        "rejects_sales_by_location": ["customername", "orderdate"],
    }.items():
        rejects_df = store.read(name).withColumnRenamed("first_line_id", "line_id")
        reference_sql = getattr(jobs_sql, name.upper())
        assert_matches_sql(
            rejects_df.select("line_id", "ordernumber", *detail_columns, "reason"),
            reference_sql,
            folder,
        )


@contextmanager
def fail_on_table_replace(table_name: str) -> Iterator[None]:
    """Make any job fail when it is about to replace this table."""
    original_replace = Store.replace

    def replace_or_fail(store, name, *args, **kwargs):
        if name == table_name:
            raise Stopped
        original_replace(store, name, *args, **kwargs)

    with patch.object(Store, "replace", replace_or_fail):
        yield


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the block, from any thread."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    return got == wanted
