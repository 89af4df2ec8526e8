"""Test batch job outputs, idempotency and failure recovery."""

import csv
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from math import isfinite
from pathlib import Path

import pytest

from tallystar import jobs, models, reports, streaming
from tallystar.jobs import sql
from tallystar.jobs.backlog import LOADED_EXPORTS, REJECTED_OFFERS
from tallystar.jobs.dashboard import CHART_POINTS
from tallystar.jobs.deliveries import FILE_DATE_FORMATS, UNREADABLE_DELIVERED_DATES
from tallystar.jobs.etl import date_report_name
from tallystar.jobs.exports import csv_name
from tallystar.jobs.extract import QUARANTINE
from tallystar.plans import charts
from tallystar.plans.stars import (
    DIM_CUSTOMER,
    FACT_CUSTOMER_ORDER,
    FACT_SALES,
    STAR_TABLES,
    read_star,
)
from tallystar.schemas import ORDER_LINES, MissingColumnsError, Table
from tallystar.sources.blocks import ORDERS_PER_BLOCK
from tallystar.sources.store import Store
from tallystar.sources.tables import Source
from tests.support import (
    HEADER,
    Stopped,
    assert_full_load,
    assert_matches_sql,
    assert_same_rows,
    make_csv_rows,
    connect_duckdb,
    make_order_line,
    make_csv_record,
    capture_write_plans,
    collect_rows,
    fail_on_table_replace,
    write_source,
    write_table,
)


def test_extraction_replaces_staging_and_quarantine(spark, sample, awkward, target):
    jobs.extract_csv(spark, sample, target)
    jobs.extract_csv(spark, awkward, target)
    store = Store(spark, target)
    staged_df = store.read("order_lines").drop("file_name", "received_at")
    assert_matches_sql(staged_df, sql.EXTRACT_CSV, awkward)
    assert_matches_sql(store.read(QUARANTINE), sql.CSV_QUARANTINE, awkward)
    reasons = {reason for (reason,) in collect_rows(store.read(QUARANTINE), "reason")}
    assert reasons == {"bad_header", "broken_quoting", "field_count", "bad_number"}


def test_job_target_can_be_used_as_downstream_source(spark, tmp_path):
    landing_dir, staging_dir, stars_dir = (
        tmp_path / name for name in ("inbox", "staging", "stars")
    )
    landing_dir.mkdir()
    records = [
        make_csv_record(orderdate="2024-01-15"),
        make_csv_record(ordernumber="2", orderdate="15/01/2024"),
    ]
    (landing_dir / "monday.csv").write_text("\n".join([HEADER, *records, records[0]]))
    jobs.extract_csv(spark, str(landing_dir), str(staging_dir))
    jobs.etl_sales(spark, str(staging_dir), str(stars_dir), date_format="yyyy-MM-dd")

    invalid_dates_df = Store(spark, str(stars_dir)).read(date_report_name(FACT_SALES))
    assert collect_rows(invalid_dates_df) == [(3, 2, "15/01/2024")]
    assert collect_rows(reports.sales_by_product_line(spark, str(stars_dir))) == [
        ("Boats", 40, 4)
    ]
    assert collect_rows(models.predict_sales_month(spark, str(stars_dir))) == [
        ("2024-01", 24289, 20, 20.0)
    ]


def test_star_job_fails_only_when_required_columns_are_missing(
    spark, tmp_path, awkward, target
):
    export_df = spark.read.parquet(f"{awkward}/order_lines.parquet")
    export_df.drop("country").write.parquet(str(tmp_path / "order_lines.parquet"))
    jobs_requiring_country = (
        jobs.etl_customer_order,
        jobs.etl_sales_by_location,
        reports.sales_by_country_month,
    )
    for job in jobs_requiring_country:
        with pytest.raises(MissingColumnsError, match="country"):
            job(spark, str(tmp_path))
    assert_matches_sql(
        jobs.etl_sales(spark, str(tmp_path), target), sql.ETL_SALES, awkward
    )


def write_three_file_export(directory, incomplete_index=None):
    """Write three single-row files, omitting both amount columns from file `incomplete_index`.

    The other files have the full schema, with null or edge-case prices.
    """
    source = write_source(directory, order_lines=None)
    types_without_amounts = {
        c: data_type
        for c, data_type in ORDER_LINES.types.items()
        if c not in ("priceeach", "sales")
    }
    for index, price in enumerate([None, Decimal("-99999999.99"), Decimal(1)]):
        table = (
            Table("order_lines", types_without_amounts, ORDER_LINES.key)
            if index == incomplete_index
            else ORDER_LINES
        )
        path = directory / "order_lines.parquet" / f"part {index}.parquet"
        write_table(
            path, table, [make_order_line(index, ordernumber=index, priceeach=price)]
        )
    return source


@pytest.mark.parametrize("narrow", range(3))
@pytest.mark.parametrize(
    "job",
    [
        jobs.etl_sales,
        jobs.etl_customer_order,
        jobs.etl_sales_by_location,
        jobs.dashboard_refresh,
        streaming.stream_fact_sales,
        lambda spark, source, _: reports.sales_by_country_month(spark, source),
        lambda spark, source, _: models.predict_sales_month(spark, source),
    ],
)
def test_job_fails_if_any_file_lacks_required_column(
    spark, tmp_path, target, job, narrow
):
    with pytest.raises(
        MissingColumnsError, match=f"{narrow}.parquet lacks the columns"
    ):
        job(spark, write_three_file_export(tmp_path, narrow), target)
    assert Store(spark, target).names() == []


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(spark, tmp_path):
    source = write_three_file_export(tmp_path)
    assert jobs.etl_sales(spark, source).count() == 3
    assert streaming.stream_fact_sales(spark, source).count() == 3


def test_daily_jobs_run_concurrently_and_publish_tables_by_name(spark, awkward, target):
    daily_jobs = (jobs.etl_sales, jobs.etl_customer_order, jobs.etl_sales_by_location)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda job: job(spark, awkward, target), daily_jobs))
    published_paths = dict(collect_rows(jobs.published_tables(spark, target)))
    for table in STAR_TABLES:
        assert Path(target, "current", table.name).read_text().splitlines() == [
            published_paths[table.name]
        ]


def test_failed_star_job_does_not_block_other_star_jobs(spark, tmp_path, target):
    source = write_source(
        tmp_path, csv_lines=make_csv_rows({"f": [HEADER, make_csv_record(msrp="x")]})
    )
    with fail_on_table_replace("dim_product"), pytest.raises(Stopped):
        jobs.etl_stars_from_deliveries(spark, source, target)
    missing_tables = {table.name for table in STAR_TABLES}.difference(
        Store(spark, target).names()
    )
    assert missing_tables == {"fact_sales", "dim_product", "dim_time"}

    assert jobs.etl_stars_from_deliveries(
        spark, source, target, job="etl_sales"
    ).isEmpty()
    store = Store(spark, target)
    assert collect_rows(store.read("etl_sales_refused"), "bad_column") == [("MSRP",)]
    assert store.read("fact_customer_order").count() == 1


def test_records_date_format_and_unparseable_dates_per_file(spark, tmp_path, target):
    dates = {"tie": ["02/03/2024"], "iso": ["2024-01-15", "2024-01-16", "15/01/2024"]}
    files = {
        name: [HEADER, *(make_csv_record(orderdate=day) for day in dates[name])]
        for name in dates
    }
    source = write_source(tmp_path, csv_lines=make_csv_rows(files))
    jobs.load_mixed_date_deliveries(spark, source, target)
    store = Store(spark, target)
    formats = sorted(collect_rows(store.read(FILE_DATE_FORMATS)))
    assert formats == [("iso", "yyyy-MM-dd", False), ("tie", "MM/dd/yyyy", True)]
    assert collect_rows(store.read(UNREADABLE_DELIVERED_DATES)) == [
        (6, "iso", 1, "15/01/2024")
    ]
    assert {row.month for row in jobs.etl_sales(spark, target).collect()} == {
        1,
        2,
        None,
    }


def test_star_schema_older_than_export_is_rebuilt(spark, tmp_path, target):
    for day in "12":
        files = {"f": [HEADER, make_csv_record(ordernumber=day, productcode=f"P{day}")]}
        jobs.extract_csv(
            spark, write_source(tmp_path / day, csv_lines=make_csv_rows(files)), target
        )
        if day == "1":
            jobs.etl_sales(spark, target, target)
    jobs.load_warehouse(spark, target, target)
    facts_df = Store(spark, target).read("wh_sales_fact")
    assert collect_rows(facts_df, "order_number", "product_code") == [(2, "P2")]


def test_large_load_scans_export_once_per_star_schema(
    spark, sample, target, large_data_plans
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with capture_write_plans() as plans:
        jobs.load_warehouse(spark, sample, target)
    scans = [node for plan in plans for node in plan.splitlines() if "FileScan" in node]
    assert sum("[line_id#" in scan for scan in scans) == 7
    assert not list(checkpoint_dir.glob("tallystar/work-*"))


def test_header_filter_is_pushed_down_to_scan(spark, sample):
    with capture_write_plans() as plans:
        jobs.extract_csv(spark, sample)
    assert any(" EqualTo(line_no,1)" in plan for plan in plans)


def test_failed_star_job_leaves_previous_version_intact(spark, sample, awkward, target):
    jobs.etl_sales(spark, sample, target)
    published_paths = Store(spark, target).paths("fact_sales")
    with fail_on_table_replace("dim_time"), pytest.raises(Stopped):
        jobs.etl_sales(spark, awkward, target)
    assert Store(spark, target).paths("fact_sales") == published_paths
    assert_matches_sql(jobs.etl_sales(spark, awkward, target), sql.ETL_SALES, awkward)


def test_load_is_restartable_and_idempotent(spark, awkward, target):
    with fail_on_table_replace("wh_sales_fact"), pytest.raises(Stopped):
        jobs.load_warehouse(spark, awkward, target)
    assert Store(spark, target).names() == []

    assert_matches_sql(
        jobs.load_warehouse(spark, awkward, target), sql.LOAD_WAREHOUSE, awkward
    )
    assert_full_load(Store(spark, target), awkward)

    assert set(
        collect_rows(jobs.load_warehouse(spark, awkward, target), "rows_inserted")
    ) == {(0,)}
    assert_full_load(Store(spark, target), awkward)


def test_load_creates_new_warehouse_but_rejects_incomplete_one(spark, tmp_path):
    write_table(
        tmp_path / "new" / "order_lines.parquet", ORDER_LINES, [make_order_line(1)]
    )
    facts_df = jobs.upsert_sales_fact(spark, str(tmp_path / "new"))
    assert collect_rows(facts_df) == [(1, "P1", date(2024, 1, 15), 2, 10, 20)]
    with pytest.raises(FileNotFoundError, match="wh_product"):
        jobs.upsert_sales_fact(spark, write_source(tmp_path / "half", wh_product=None))


def test_order_upsert_keeps_original_customer_and_corrected_amount(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path,
        wh_customer_order=[(2, "Stored", 1.0, 0)],
        order_lines=[
            make_order_line(1, customername="No phone", phone=None),
            make_order_line(2, sales=20.0),
            make_order_line(3, sales=25.0),
            make_order_line(4, sales=20.0),
            make_order_line(5, customername="Rival"),
            make_order_line(6, ordernumber=2),
            make_order_line(7, ordernumber=3, sales=float("nan")),
        ],
    )
    orders_df = jobs.upsert_customer_order(spark, source, target)
    assert sorted(collect_rows(orders_df)) == [
        (1, "Acme", 25.0, 5),
        (2, "Stored", 1.0, 0),
    ]
    rejects_df = Store(spark, target).read("rejects_customer_order")
    assert sorted(collect_rows(rejects_df, "first_line_id", "reason")) == [
        (1, "missing_customer"),
        (5, "order_customer_conflict"),
        (6, "order_customer_conflict"),
        (7, "null_value"),
    ]


def test_overflowing_amount_is_rejected_by_warehouse_but_kept_in_star_schema(
    spark, tmp_path
):
    price = Decimal("99999999.99")
    in_range_line = make_order_line(-(2**63), quantityordered=100_000, priceeach=price)
    overflow_line = make_order_line(
        2**63 - 1, quantityordered=2**31 - 1, priceeach=price
    )
    source = write_source(tmp_path, order_lines=[in_range_line, overflow_line])
    assert collect_rows(jobs.upsert_sales_by_location(spark, source), "sales") == [
        (100_000 * price,)
    ]
    total = (100_000 + 2**31 - 1) * price
    assert collect_rows(reports.sales_by_country(spark, source)) == [("Norland", total)]


def test_incremental_load_rewrites_only_affected_blocks(spark, tmp_path, target):
    old_order, recent_order = 1, 5 * ORDERS_PER_BLOCK
    initial_source = write_source(
        tmp_path / "1",
        order_lines=[make_order_line(1), make_order_line(2, ordernumber=recent_order)],
    )
    correction = make_order_line(3, ordernumber=recent_order, quantityordered=9)
    incremental_source = write_source(tmp_path / "2", order_lines=[correction])
    jobs.upsert_sales_by_location(spark, initial_source, target)
    paths_before = Store(spark, target).paths("wh_sales_by_location")
    facts_df = jobs.upsert_sales_by_location(spark, incremental_source, target)
    paths_after = Store(spark, target).paths("wh_sales_by_location")

    assert sorted(collect_rows(facts_df, "order_number", "sales")) == [
        (old_order, 20),
        (recent_order, Decimal(90)),
    ]
    assert paths_before[0] == paths_after[0] and paths_before[1] != paths_after[1]


def test_backlog_loads_each_export_once_in_date_order(spark, tmp_path, target, caplog):
    def make_received_line(line_id, day, **overrides):
        return make_order_line(
            line_id, received_at=datetime(2024, 3, day, 4), **overrides
        )

    initial_lines = [
        make_received_line(1, 2, city="Second"),
        make_received_line(2, 3, city=None),
        make_received_line(3, 3, city="Not the first"),
    ]
    backfill_lines = [
        make_received_line(4, 1, city="First"),
        make_received_line(5, 1, customername="New"),
    ]
    existing_customers = [("Idle", "A", "B", "0", "1 Quay", "Port", "Norland", "Minor")]
    initial_source = write_source(
        tmp_path / "1", order_lines=initial_lines, wh_customer=existing_customers
    )
    jobs.load_successive_exports(spark, initial_source, target)
    full_source = write_source(
        tmp_path / "2", order_lines=initial_lines + backfill_lines
    )
    customers_df = jobs.load_successive_exports(spark, full_source, target)

    assert sorted(
        collect_rows(customers_df, "customer_name", "city", "last_loaded")
    ) == [
        ("Acme", "Second", date(2024, 3, 2)),
        ("Idle", "Port", None),
        ("New", "Port", date(2024, 3, 1)),
    ]
    late_arrival_source = write_source(
        tmp_path / "3",
        order_lines=[*initial_lines, *backfill_lines, make_received_line(6, 2)],
    )
    rerun_df = jobs.load_successive_exports(spark, late_arrival_source, target)
    assert "1 lines came for the export of 2024-03-02" in caplog.text
    assert rerun_df.inputFiles() == customers_df.inputFiles()
    store = Store(spark, target)
    assert [
        (export_date.day, *counts)
        for export_date, *counts in sorted(collect_rows(store.read(LOADED_EXPORTS)))
    ] == [
        (1, 2, 0),
        (2, 1, 0),
        (3, 0, 1),
    ]
    rejected_rows = collect_rows(
        store.read(REJECTED_OFFERS), "export_day", "first_line_id"
    )
    assert rejected_rows == [(date(2024, 3, 3), 2)]


def test_daily_refresh_aborts_on_stage_failure_and_recovers_on_rerun(
    spark, awkward, target
):
    with fail_on_table_replace("dim_product"), pytest.raises(Stopped):
        jobs.daily_refresh(spark, awkward, target)
    assert Store(spark, target).names() == [QUARANTINE, "order_lines"]
    for _ in range(2):
        assert_matches_sql(
            jobs.daily_refresh(spark, awkward, target), sql.DAILY_REFRESH, awkward
        )


def test_report_failure_aborts_dashboard_refresh(spark, awkward, target, monkeypatch):
    def raise_stopped(*_):
        raise Stopped

    jobs.dashboard_refresh(spark, awkward, target)
    report_paths = Store(spark, target).paths(CHART_POINTS)
    monkeypatch.setattr(charts, "trend", raise_stopped)
    with pytest.raises(Stopped):
        jobs.dashboard_refresh(spark, awkward, target)
    assert (
        Store(spark, target).paths(CHART_POINTS) == report_paths
        and len(report_paths) == 8
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_json_pages_decode_to_dashboard_points(spark, request, tables):
    source = request.getfixturevalue(tables)
    decoded = []
    pages_df = jobs.dashboard_chart_json(spark, source, page_size=7)
    for report, series, page_no, labels, values in collect_rows(pages_df):
        points = zip(json.loads(labels), json.loads(values), strict=True)
        for point_no, (label, value) in enumerate(points, start=7 * page_no - 6):
            decoded.append((report, series, label, point_no, value))
    with connect_duckdb(source) as connection:
        points = connection.sql(sql.DASHBOARD_REFRESH).fetchall()
    expected = [
        (*key, round(value, 2) if isfinite(value) else None) for *key, value in points
    ]
    assert_same_rows(decoded, expected)


def test_customer_csv_files_contain_returned_records(spark, awkward, target):
    returned_records = collect_rows(
        jobs.publish_customer_csv(spark, awkward, target), "csv_record"
    )
    (output_dir,) = Store(spark, target).paths(csv_name(DIM_CUSTOMER))
    text, parsed_records = "", []
    for path in Path(output_dir).glob("*.csv"):
        text += path.read_bytes().decode()
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == [column.upper() for column in DIM_CUSTOMER.columns]
        parsed_records += records

    customers = collect_rows(
        reports.dim_customer(spark, awkward), *DIM_CUSTOMER.columns
    )
    assert sorted(parsed_records) == sorted(
        [value or "" for value in row] for row in customers
    )
    assert all(f"\n{csv_record}\n" in text for (csv_record,) in returned_records)


def test_star_tables_round_trip_through_csv(spark, awkward, target):
    jobs.publish_star_csv(spark, awkward, target)
    for table in STAR_TABLES:
        rows = collect_rows(read_star(Source(spark, awkward), table), *table.columns)
        expected = [
            tuple(None if value == "" else value for value in row) for row in rows
        ]
        assert_same_rows(
            collect_rows(Store(spark, target).read(csv_name(table))), expected
        )


def test_published_amounts_use_plain_decimal_notation(spark, tmp_path, target):
    amount_strings = (
        "12345678.9 0.0005 -0.00001234 10000000.0 -1200000000000000000000.0 2.5".split()
    )
    lines = [
        make_order_line(line_id, sales=float(amount))
        for line_id, amount in enumerate(amount_strings)
    ]
    jobs.publish_star_csv(spark, write_source(tmp_path, order_lines=lines), target)
    (output_dir,) = Store(spark, target).paths(csv_name(FACT_CUSTOMER_ORDER))
    readers = [
        csv.DictReader(path.read_text().splitlines())
        for path in Path(output_dir).glob("*.csv")
    ]
    assert sorted(row["SALES"] for reader in readers for row in reader) == sorted(
        amount_strings
    )
