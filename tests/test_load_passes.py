"""Test that loads avoid redundant passes over the data without changing their results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tallystar import jobs, streaming
from tallystar.jobs import sql
from tallystar.jobs.warehouse import WarehouseLoad
from tallystar.operators import joins
from tallystar.operators.sizing import create_local_dataframe
from tallystar.schemas import ORDER_LINES, SOURCE_COLUMNS
from tallystar.sources.blocks import MAX_BLOCKS, ORDERS_PER_BLOCK, OrderBlocks
from tallystar.sources.scratch import Workspace
from tallystar.sources.store import Store
from tallystar.streaming import warehouse as streamed_warehouse
from tests.support import (
    assert_full_load,
    assert_matches_sql,
    make_order_line,
    capture_write_plans,
    collect_rows,
    write_source,
    write_table,
)

DAY = date(2024, 1, 15)
DISTANT_BLOCK_ORDER = 5 * ORDERS_PER_BLOCK

# Three orders of ten lines each. Every line yields a distinct fact row in each star schema.
PLAIN_LINES = [
    make_order_line(
        line_id, ordernumber=line_id % 3, quantityordered=line_id, sales=float(line_id)
    )
    for line_id in range(30)
]

# Synthetic order lines with deliberate data quality issues.
EDGE_CASE_LINES = [
    make_order_line(1),
    make_order_line(2, **dict.fromkeys(SOURCE_COLUMNS)),
    make_order_line(3, ordernumber=None),
    make_order_line(4, ordernumber=2, customername=None),
    make_order_line(5, productcode=None),
    make_order_line(
        6, ordernumber=-DISTANT_BLOCK_ORDER, customername="", productcode=""
    ),
    make_order_line(7, ordernumber=3, customername="No phone", phone=None),
    make_order_line(8, ordernumber=4, customername="No phone"),
    make_order_line(9, productcode="Unpriced", msrp=None),
    make_order_line(10, productcode="Unpriced", quantityordered=3),
    make_order_line(11, ordernumber=5, sales=float("nan")),
    make_order_line(12, customername="Rival", quantityordered=4),
    make_order_line(13, orderdate=""),
    make_order_line(14),
]
STORED_TABLES = {
    "wh_customer_order": [(DISTANT_BLOCK_ORDER, "Stored", 1.0, 0)],
    "wh_sales_fact": [
        (order, "P1", DAY, 1, Decimal(1), Decimal(1))
        for order in (1, DISTANT_BLOCK_ORDER)
    ],
}


@contextmanager
def capture_input_row_counts(owner: object, name: str) -> Iterator[list[int]]:
    """Temporarily patch a function to record the row count of each DataFrame passed to it."""
    counts, original = [], getattr(owner, name)

    def count_and_call(*args):
        counts.extend(arg.count() for arg in args if isinstance(arg, DataFrame))
        return original(*args)

    with patch.object(owner, name, count_and_call):
        yield counts


def is_fully_cached(df: DataFrame) -> bool:
    relation = df._jdf.queryExecution().withCachedData().collectLeaves().head()
    return relation.cacheBuilder().isCachedColumnBuffersLoaded()


def test_load_limits_rows_scanned_for_block_and_hot_key_detection(
    spark, tmp_path, target, large_data_plans
):
    source = write_source(tmp_path, order_lines=PLAIN_LINES, **STORED_TABLES)
    with (
        capture_input_row_counts(OrderBlocks, "touched_by") as block_scan_counts,
        capture_input_row_counts(joins, "hot_keys") as hot_key_scan_counts,
    ):
        jobs.load_warehouse(spark, source, target)
    assert sorted(block_scan_counts) == [0, 1, 1, 30]
    assert sorted(hot_key_scan_counts) == [3, 3, 30, 30, 30]
    assert_full_load(Store(spark, target), source)


def test_validated_facts_are_cached_before_merge(spark, tmp_path):
    cache_states = []
    original_merge = WarehouseLoad._merge

    def merge_spy(load, table, accepted_df):
        cache_states.append(is_fully_cached(accepted_df))
        original_merge(load, table, accepted_df)

    with patch.object(WarehouseLoad, "_merge", merge_spy):
        jobs.upsert_sales_fact(spark, write_source(tmp_path, order_lines=PLAIN_LINES))
    assert cache_states == [True]


@pytest.mark.parametrize("known", [(), (1,), (1, 2), (1, 3)])
def test_including_adds_all_affected_blocks_to_known_blocks(spark, target, known):
    store = Store(spark, target)
    blocks = OrderBlocks(store, frozenset(known))
    boundary_orders = [ORDERS_PER_BLOCK - 1, 2 * ORDERS_PER_BLOCK, 3 * ORDERS_PER_BLOCK]
    edge_case_orders = [None, -ORDERS_PER_BLOCK, (MAX_BLOCKS + 4) * ORDERS_PER_BLOCK]
    for orders, expected in (
        (boundary_orders, {0, 2, 3}),
        (edge_case_orders, {0, MAX_BLOCKS - 1, 4}),
        ([], set()),
    ):
        orders_df = create_local_dataframe(
            spark, [(order,) for order in orders], "ordernumber bigint"
        )
        assert blocks.including(orders_df).numbers == expected.union(known)


@pytest.mark.parametrize("stored, incoming", [(20, 1), (1, 20)])
def test_initial_load_partitions_rows_by_block(
    spark, tmp_path, target, stored, incoming
):
    existing_orders = [
        (-number * ORDERS_PER_BLOCK, "Stored", 1.0, 0)
        for number in range(1, stored + 1)
    ]
    lines = [
        make_order_line(number, ordernumber=number * ORDERS_PER_BLOCK)
        for number in range(incoming)
    ]
    source = write_source(
        tmp_path, order_lines=lines, wh_customer_order=existing_orders
    )
    with capture_write_plans() as plans:
        assert jobs.upsert_customer_order(spark, source, target).count() == 21
    assert len(Store(spark, target).paths("wh_customer_order")) == 21
    assert any("hashpartitioning(_block" in plan for plan in plans)


def test_load_handles_published_star_schemas_covering_different_blocks(
    spark, tmp_path, target
):
    distant_line = make_order_line(2, ordernumber=DISTANT_BLOCK_ORDER)
    jobs.load_warehouse(
        spark,
        write_source(tmp_path / "1", order_lines=[make_order_line(1), distant_line]),
        target,
    )
    first_block_source = write_source(tmp_path / "2", order_lines=[make_order_line(3)])
    distant_block_source = write_source(
        tmp_path / "3", order_lines=[{**distant_line, "quantityordered": 9}]
    )
    stars_dir = str(tmp_path / "stars")
    jobs.etl_customer_order(spark, first_block_source, stars_dir)
    jobs.etl_sales_by_location(spark, first_block_source, stars_dir)
    jobs.etl_sales(spark, distant_block_source, stars_dir)
    jobs.load_warehouse(spark, stars_dir, target)
    facts_df = Store(spark, target).read("wh_sales_fact")
    assert sorted(collect_rows(facts_df, "order_number", "quantity_ordered")) == [
        (1, 2),
        (DISTANT_BLOCK_ORDER, 9),
    ]


@pytest.mark.parametrize("lines", [EDGE_CASE_LINES, []], ids=["odd", "empty"])
def test_large_load_handles_nulls_and_duplicates(
    spark, tmp_path, target, large_data_plans, lines
):
    baseline_source = write_source(
        tmp_path / "once", order_lines=lines, **STORED_TABLES
    )
    duplicated_source = write_source(
        tmp_path / "twice", order_lines=2 * lines, **STORED_TABLES
    )
    jobs.load_warehouse(spark, duplicated_source, target)
    assert_full_load(Store(spark, target), baseline_source)


def test_stream_caches_micro_batch_and_detects_blocks_once(spark, tmp_path):
    cache_states = []
    original_load_lines = streamed_warehouse.load_lines

    def load_lines_spy(lines_df, *args):
        cache_states.append(is_fully_cached(lines_df))
        original_load_lines(lines_df, *args)

    with (
        patch.object(streamed_warehouse, "load_lines", load_lines_spy),
        capture_input_row_counts(OrderBlocks, "touched_by") as block_scan_counts,
    ):
        streaming.stream_load_warehouse(
            spark, write_source(tmp_path, order_lines=PLAIN_LINES)
        )
    assert (cache_states, sum(block_scan_counts)) == ([True], len(PLAIN_LINES))


def test_stream_handles_nulls_and_skips_block_rewrites_for_duplicates(
    spark, tmp_path, target
):
    baseline_source = write_source(
        tmp_path / "once", order_lines=EDGE_CASE_LINES, **STORED_TABLES
    )
    stream_source = write_source(tmp_path / "inbox", order_lines=None, **STORED_TABLES)
    landing_dir = tmp_path / "inbox" / "order_lines.parquet"
    write_table(landing_dir / "1.parquet", ORDER_LINES, 2 * EDGE_CASE_LINES)
    streaming.stream_load_warehouse(spark, stream_source, target)
    order_paths = Store(spark, target).paths("wh_customer_order")

    write_table(landing_dir / "2.parquet", ORDER_LINES, [make_order_line(99)])
    streaming.stream_load_warehouse(spark, stream_source, target)
    assert Store(spark, target).paths("wh_customer_order") == order_paths
    assert_full_load(Store(spark, target), baseline_source)


def test_sales_upsert_materializes_only_keys_of_other_star_schemas(
    spark, tmp_path, large_data_plans
):
    with capture_input_row_counts(Workspace, "materialize") as materialized_counts:
        jobs.upsert_sales_fact(spark, write_source(tmp_path, order_lines=PLAIN_LINES))
    customer_count = 1
    product_count = 1
    order_customer_count = 3
    sales_fact_count = 30
    assert sorted(materialized_counts) == [
        customer_count,
        product_count,
        order_customer_count,
        sales_fact_count,
    ]


@pytest.mark.parametrize("lines", [EDGE_CASE_LINES, []], ids=["odd", "empty"])
def test_large_upsert_handles_nulls_and_duplicates(
    spark, tmp_path, target, large_data_plans, lines
):
    baseline_source = write_source(
        tmp_path / "once", order_lines=lines, **STORED_TABLES
    )
    duplicated_source = write_source(
        tmp_path / "twice", order_lines=2 * lines, **STORED_TABLES
    )
    assert_matches_sql(
        jobs.upsert_sales_fact(spark, duplicated_source, target),
        sql.UPSERT_SALES_FACT,
        baseline_source,
    )
    rejects_df = Store(spark, target).read("rejects_sales_fact")
    select_exprs = (
        "first_line_id AS line_id",
        "ordernumber",
        "productcode",
        "orderdate",
        "reason",
    )
    assert_matches_sql(
        rejects_df.selectExpr(*select_exprs), sql.REJECTS_SALES_FACT, baseline_source
    )
