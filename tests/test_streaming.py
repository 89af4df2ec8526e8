"""Test that streaming results match batch results regardless of batching, order or restarts."""

import os
from datetime import UTC, date, datetime
from math import inf
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallystar import jobs, quality, streaming
from tallystar.jobs import sql as jobs_sql
from tallystar.jobs.extract import QUARANTINE
from tallystar.operators.joins import TASK_SIZE_SETTING
from tallystar.schemas import (
    CSV_LINES,
    ORDER_LINES,
    WAREHOUSE,
    MissingColumnsError,
    Table,
)
from tallystar.sources.blocks import ORDERS_PER_BLOCK
from tallystar.sources.store import Store
from tallystar.streaming import sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    HEADER,
    Stopped,
    assert_full_load,
    assert_matches_sql,
    connect_duckdb,
    make_order_line,
    make_csv_record,
    collect_rows,
    override_spark_conf,
    fail_on_table_replace,
    write_source,
    write_table,
)

TABLES = generate_edge_case_tables(2)
FEB_2_TIMESTAMP = datetime(2024, 2, 2, tzinfo=UTC).timestamp()

# Spread some order numbers over a wide range so that one batch in each test spans many blocks.
LINES = [
    (
        {**row, "ordernumber": index % 41 * ORDERS_PER_BLOCK}
        if index in range(101, 300, 2)
        else row
    )
    for index, row in enumerate(TABLES["order_lines"])
]


class Inbox:
    """A streaming source directory that receives one table's rows as successive Parquet files."""

    def __init__(self, source_dir: Path, table=ORDER_LINES, stored=TABLES):
        self.source = write_source(source_dir, **{**stored, table.name: None})
        self._table = table
        self._files = source_dir / f"{table.name}.parquet"
        self._files.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self._files.iterdir()))
            path = self._files / f"{file_index}.parquet"
            write_table(path, self._table, rows)
            os.utime(path, (1.7e9 + file_index,) * 2)


def list_releases(target):
    return sorted(Path(target, "_releases").iterdir())


@pytest.mark.parametrize(
    "name",
    [
        "stream_fact_sales",
        "stream_dim_customer",
        "stream_order_summary",
        "stream_sales_by_country_month",
        "stream_product_line_trend",
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, tmp_path, target, monkeypatch, name
):
    inbox = Inbox(tmp_path)
    job = getattr(streaming, name)
    expected_sql = getattr(sql, name.upper())
    original_commit = Store.commit

    def fail_before_commit(store):
        raise Stopped

    def fail_after_commit(store):
        original_commit(store)
        raise Stopped

    inbox.deliver(LINES[450:])
    assert_matches_sql(job(spark, inbox.source, target), expected_sql, inbox.source)

    inbox.deliver(LINES[0:450:2], LINES[1:450:2])
    for failing_commit in (fail_before_commit, fail_after_commit):
        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="Stopped"),
        ):
            patch.setattr(Store, "commit", failing_commit)
            job(spark, inbox.source, target, files_per_batch=1)
    assert_matches_sql(
        job(spark, inbox.source, target, files_per_batch=1), expected_sql, inbox.source
    )

    releases_before = list_releases(target)
    job(spark, inbox.source, target)
    assert list_releases(target) == releases_before


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (1, 0, 2)], ids=["in order", "out of order"]
)
def test_incremental_load_matches_full_load(spark, tmp_path, target, order):
    inbox = Inbox(tmp_path)
    batches = [LINES[:60], LINES[60:300], LINES[300:]]
    inbox.deliver(*(batches[index] for index in order))
    streaming.stream_load_warehouse(spark, inbox.source, target, files_per_batch=1)
    assert_full_load(Store(spark, target), inbox.source)


def test_customer_dimension_is_append_only_for_in_order_lines(spark, tmp_path, target):
    inbox = Inbox(tmp_path)
    inbox.deliver(LINES[:30])
    initial_files = streaming.stream_dim_customer(
        spark, inbox.source, target
    ).inputFiles()
    inbox.deliver(LINES[30:])
    customers_df = streaming.stream_dim_customer(spark, inbox.source, target)
    assert set(initial_files) < set(customers_df.inputFiles())
    assert_matches_sql(customers_df, sql.STREAM_DIM_CUSTOMER, inbox.source)


def test_early_arriving_fact_is_deferred_until_order_exists(spark, tmp_path, target):
    inbox = Inbox(tmp_path, stored={})
    other_block_order = 3 * ORDERS_PER_BLOCK
    inbox.deliver(
        [
            make_order_line(1, sales=None),
            make_order_line(2, ordernumber=other_block_order, sales=None),
        ]
    )
    assert streaming.stream_load_warehouse(spark, inbox.source, target).isEmpty()

    inbox.deliver([make_order_line(3, productcode="P2")])
    with (
        fail_on_table_replace("wh_sales_fact"),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        streaming.stream_load_warehouse(spark, inbox.source, target)
    facts_df = streaming.stream_load_warehouse(spark, inbox.source, target)
    assert sorted(collect_rows(facts_df, "order_number", "product_code")) == [
        (1, "P1"),
        (1, "P2"),
    ]
    rejected_df = Store(spark, target).read("rejects_sales_fact")
    assert collect_rows(rejected_df, "ordernumber", "reason") == [
        (other_block_order, "missing_order")
    ]


def test_processes_files_with_old_modification_times(spark, tmp_path, target):
    inbox = Inbox(tmp_path / "inbox", stored={"csv_lines": None})
    for index, mtime in enumerate([1.7e9, 1.6e9]):
        inbox.deliver([make_order_line(index, ordernumber=index)])
        Path(inbox.source, f"{index}.csv").write_text(HEADER)
        for relative_path in (f"order_lines.parquet/{index}.parquet", f"{index}.csv"):
            os.utime(Path(inbox.source, relative_path), (mtime, mtime))
        assert (
            streaming.stream_fact_sales(spark, inbox.source, target).count()
            == index + 1
        )
        assert (
            streaming.stream_extract_csv(spark, inbox.source, target).count()
            == index + 1
        )


def test_stream_fails_on_missing_required_column(spark, tmp_path, target):
    inbox = Inbox(tmp_path)
    inbox.deliver([make_order_line(1)])
    incomplete_table = Table("order_lines", {"line_id": "bigint"}, key=("line_id",))
    write_table(
        tmp_path / "order_lines.parquet" / "1.parquet", incomplete_table, [(2,)]
    )
    with pytest.raises(MissingColumnsError, match="priceeach"):
        streaming.stream_fact_sales(spark, inbox.source, target)


def test_warehouse_stream_rejects_same_source_and_target(spark, empty):
    with pytest.raises(ValueError, match="must differ"):
        streaming.stream_load_warehouse(spark, empty, empty + "/")


def test_each_file_is_extracted_once(spark, tmp_path, target):
    inbox = Inbox(tmp_path / "inbox", CSV_LINES)
    rows = TABLES["csv_lines"]
    inbox.deliver([row for row in rows if row[1] < "n"], rows)
    ledger_df = streaming.stream_extract_csv(
        spark, inbox.source, target, files_per_batch=1
    )

    deduplicated_source = write_source(tmp_path / "once", csv_lines=rows)
    store = Store(spark, target)
    assert_matches_sql(ledger_df, sql.STREAM_EXTRACT_CSV, deduplicated_source)
    staged_df = store.read("order_lines").drop("file_name", "received_at")
    assert_matches_sql(staged_df, jobs_sql.EXTRACT_CSV, deduplicated_source)
    assert_matches_sql(
        store.read(QUARANTINE), jobs_sql.CSV_QUARANTINE, deduplicated_source
    )


def split_sample_into_batches(sample):
    with connect_duckdb(sample) as connection:
        rows = connection.sql("FROM csv_lines ORDER BY line_id").fetchall()
        warehouse_tables = {
            table.name: connection.sql(f"FROM {table.name}").fetchall()
            for table in WAREHOUSE
        }
    batch_size = len(rows) // 3
    return warehouse_tables, [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ]


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "headers last"])
def test_file_split_across_batches_preserves_all_lines(
    spark, sample, tmp_path, target, direction
):
    inbox = Inbox(tmp_path / "inbox", CSV_LINES)
    first_batch, *remaining_batches = split_sample_into_batches(sample)[1][::direction]
    inbox.deliver(first_batch)
    streaming.stream_extract_csv(spark, inbox.source, target)
    inbox.deliver(*remaining_batches)
    ledger_df = streaming.stream_extract_csv(
        spark, inbox.source, target, files_per_batch=1
    )

    store = Store(spark, target)
    assert_matches_sql(ledger_df, sql.STREAM_EXTRACT_CSV, sample)
    staged_df = store.read("order_lines").drop("file_name", "received_at")
    assert_matches_sql(staged_df, jobs_sql.EXTRACT_CSV, sample)
    assert_matches_sql(store.read(QUARANTINE), jobs_sql.CSV_QUARANTINE, sample)


def test_streaming_refresh_of_split_files_matches_daily_refresh(
    spark, sample, tmp_path, target
):
    warehouse_tables, (first_batch, second_batch, third_batch) = (
        split_sample_into_batches(sample)
    )
    inbox = Inbox(tmp_path / "inbox", CSV_LINES, warehouse_tables)
    inbox.deliver(second_batch, first_batch, third_batch)
    summary_df = streaming.stream_daily_refresh(
        spark, inbox.source, target, files_per_batch=1
    )
    assert_matches_sql(summary_df, jobs_sql.DAILY_REFRESH, sample)


def test_out_of_order_line_recomputes_only_affected_blocks(spark, tmp_path, target):
    def make_block_line(line_id, block, **overrides):
        return make_order_line(
            line_id, ordernumber=block * ORDERS_PER_BLOCK, **overrides
        )

    inbox = Inbox(tmp_path, stored={})
    inbox.deliver(
        [
            make_block_line(10, 1),
            make_block_line(11, 2, customername="Rival"),
            make_block_line(12, 3, productcode="P2"),
            make_block_line(13, 4),
        ]
    )
    streaming.stream_load_warehouse(spark, inbox.source, target)
    before = Store(spark, target)
    inbox.deliver(
        [
            make_block_line(
                1, 4, customername="Rival", phone=None, productcode="P2", msrp=None
            )
        ]
    )
    facts_df = streaming.stream_load_warehouse(spark, inbox.source, target)
    after = Store(spark, target)

    assert sorted(
        row.order_number // ORDERS_PER_BLOCK for row in facts_df.collect()
    ) == [1, 4]
    assert_full_load(after, inbox.source)
    for table_name in (
        "wh_sales_fact",
        "wh_customer_order",
        "wh_sales_by_location",
        "fact_sales",
    ):
        assert after.folders(table_name, [1]) == before.folders(table_name, [1]) != []

    inbox.deliver([make_block_line(20, 1, quantityordered=9)])
    streaming.stream_load_warehouse(spark, inbox.source, target)
    for table_name in (
        "wh_customer",
        "wh_product",
        "wh_time",
        "wh_location",
        "dim_customer",
    ):
        assert Store(spark, target).folders(table_name) == after.folders(table_name)


def test_extract_output_feeds_streams_and_arrival_time_reports(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"
    staging_dir = write_source(tmp_path / "staging", order_lines=None)
    input_dir.mkdir()
    for index, order_number in enumerate("12"):
        (input_dir / f"{order_number}.csv").write_text(
            "\n".join([HEADER, make_csv_record(ordernumber=order_number)])
        )
        os.utime(input_dir / f"{order_number}.csv", (FEB_2_TIMESTAMP - 1 + index,) * 2)
        jobs.extract_csv(spark, str(input_dir), staging_dir)
        assert (
            streaming.stream_fact_sales(spark, staging_dir, target).count() == index + 1
        )
    assert collect_rows(quality.late_delivery_restatement(spark, staging_dir)) == [
        ("2024-01", 20, 40, 1)
    ]
    load_dates = collect_rows(
        jobs.load_successive_exports(spark, staging_dir), "last_loaded"
    )
    assert load_dates == [(date(2024, 2, 2),)]


def test_daily_refresh_loads_csv_files_incrementally(spark, tmp_path, target):
    source = write_source(tmp_path / "inbox", csv_lines=None)
    Path(source, "b.csv").write_text(
        "\n".join([HEADER, make_csv_record(), make_csv_record(quantityordered="5")])
    )
    streaming.stream_daily_refresh(spark, source, target)
    Path(source, "a.csv").write_text(
        "\n".join([HEADER, make_csv_record(), make_csv_record(ordernumber="2")])
    )
    summary = collect_rows(streaming.stream_daily_refresh(spark, source, target))

    assert ("fact_sales", 3, 90.0) in summary and ("wh_sales_fact", 2, 70.0) in summary
    staged_df = Store(spark, target).read("order_lines")
    assert sorted(collect_rows(staged_df, "line_id", "ordernumber")) == [
        (2, 1),
        (3, 1),
        (5, 1),
        (6, 2),
    ]


def test_stream_without_input_publishes_empty_tables(spark, tmp_path, target):
    inbox = Inbox(tmp_path)
    assert streaming.stream_fact_sales(spark, inbox.source, target).isEmpty()
    inbox.deliver([make_order_line(1)])
    assert streaming.stream_fact_sales(spark, inbox.source, target).count() == 1


def test_correction_fully_retracts_previous_value_from_total(spark, tmp_path, target):
    inbox = Inbox(tmp_path)
    initial_sales = [inf, 1e300, 0.1 + 0.2, 0.125]
    inbox.deliver(
        [
            make_order_line(order, ordernumber=order, sales=initial_sales[order])
            for order in range(4)
        ]
    )
    totals_df = streaming.stream_order_summary(spark, inbox.source, target)
    assert collect_rows(totals_df) == [("Acme", 4, inf)]

    corrections = [
        make_order_line(10 + order, ordernumber=order, sales=1.0) for order in range(3)
    ]
    inbox.deliver(corrections, [make_order_line(20, ordernumber=0, sales=inf)])
    totals_df = streaming.stream_order_summary(
        spark, inbox.source, target, files_per_batch=1
    )
    assert collect_rows(totals_df) == [("Acme", 4, 3.125)]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_extreme_amounts_retain_precision_for_any_batch_size(
    spark, tmp_path, target, files_per_batch
):
    inbox = Inbox(tmp_path)
    small_amount_line = make_order_line(
        3, ordernumber=3, customername="Tiny", sales=4e-13
    )
    inbox.deliver(
        [
            make_order_line(1, sales=1e30),
            make_order_line(2, ordernumber=2, sales=2e12),
            small_amount_line,
        ]
    )
    inbox.deliver([make_order_line(4, sales=5.0)])
    totals_df = streaming.stream_order_summary(
        spark, inbox.source, target, files_per_batch
    )
    assert sorted(collect_rows(totals_df)) == [
        ("Acme", 2, 2000000000005.0),
        ("Tiny", 1, 4e-13),
    ]


def test_large_batches_update_order_values_with_bounded_task_size(
    spark, tmp_path, target, large_data_plans
):
    inbox, orders = Inbox(tmp_path), range(10_000)
    initial_lines = [
        make_order_line(order, ordernumber=order, sales=1.0) for order in orders
    ]
    corrections = [
        make_order_line(10_000 + order, ordernumber=order, sales=2.0)
        for order in orders
    ]
    inbox.deliver(
        initial_lines, [*corrections, make_order_line(20_000, ordernumber=0, sales=1.0)]
    )
    with override_spark_conf(spark, {TASK_SIZE_SETTING: "1000"}):
        totals_df = streaming.stream_order_summary(
            spark, inbox.source, target, files_per_batch=1
        )
    assert collect_rows(totals_df) == [("Acme", 10_000, 20_000.0)]

    # All orders are in one block, so each file contains the full output of one aggregation task.
    for table_name in ("seen_order_facts", "live_order_values"):
        rows_per_file_df = (
            Store(spark, target).read(table_name).groupBy("_metadata.file_path").count()
        )
        assert (
            max(row_count for _, row_count in collect_rows(rows_per_file_df)) < 1500
        ), table_name
