"""Incremental warehouse loads that produce the same result as a single full load."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import EXPORT_DATE_FORMAT
from tallystar.jobs.daily import build_run_summary
from tallystar.jobs.warehouse import SOURCE_STAR_TABLES, WarehouseLoad, reject_log_name
from tallystar.operators.joins import join_on, join_dimension
from tallystar.plans.admission import check_complete, get_rejected_rows
from tallystar.plans.stars import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CUSTOMER_ORDER,
    FACT_SALES,
    STAR_TABLES,
    StarTable,
)
from tallystar.schemas import WH_SALES_FACT, Table
from tallystar.session import run_concurrently
from tallystar.sources.blocks import OrderBlocks
from tallystar.sources.csv_files import stream_deliveries
from tallystar.sources.scratch import Workspace
from tallystar.sources.store import Store
from tallystar.sources.tables import Source
from tallystar.streaming.extract import extract_batch
from tallystar.streaming.runner import append_new_rows, run_stream, stream_lines

_LAST_LINE = "last_loaded_line_id"
_WAITING_FACTS = reject_log_name(WH_SALES_FACT)
# Maps each dimension to the fact table whose foreign key is validated against it.
_DEPENDENT_FACTS = {DIM_CUSTOMER: FACT_CUSTOMER_ORDER, DIM_PRODUCT: FACT_SALES}


def stream_load_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    date_format: str = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Load new deliveries of order lines into the star tables and all seven warehouse tables.

    Only star table rows not seen in earlier deliveries are loaded. A fact with an unknown order
    stays in the reject log until that order is loaded. Deliveries are expected in line_id order; an
    out-of-order delivery reloads the affected blocks, with the same result. Returns wh_sales_fact.
    """
    _require_separate_target(source, target)
    lines = stream_lines(spark, source, STAR_TABLES, files_per_batch)

    def process_batch(batch: DataFrame, store: Store) -> None:
        load_lines(batch, Source(store.spark, source), store, date_format)

    store = run_stream(
        "stream_load_warehouse", lines, target, process_batch, cache_batches=True
    )
    return store.read(WH_SALES_FACT.name)


def stream_daily_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    date_format: str = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Run the daily refresh on new CSV files only, updating the star tables and the warehouse.

    Each batch of files is published atomically. Returns the same summary as `daily_refresh`.
    """
    _require_separate_target(source, target)
    deliveries = stream_deliveries(Source(spark, source), files_per_batch)

    def process_batch(batch: DataFrame, store: Store) -> None:
        load_lines(
            extract_batch(batch, store), Source(store.spark, source), store, date_format
        )

    return build_run_summary(
        run_stream("stream_daily_refresh", deliveries, target, process_batch)
    )


def load_lines(
    lines: DataFrame, opening: Source, store: Store, date_format: str
) -> None:
    """Load one batch of order lines into the star tables and the warehouse in `store`."""
    min_line_id, max_line_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    high_watermark = store.progress.get(_LAST_LINE)
    batch_tables = {table: table.build(lines, date_format) for table in STAR_TABLES}
    blocks = OrderBlocks.touched_by(store, lines)
    if high_watermark is None or (
        min_line_id is not None and min_line_id > high_watermark
    ):
        _load_new_rows(batch_tables, blocks, opening, store)
        store.note(_LAST_LINE, max_line_id)
    elif min_line_id is not None:
        _reload_affected_blocks(batch_tables, blocks, opening, store)
        store.note(_LAST_LINE, max(max_line_id, high_watermark))


def _require_separate_target(source: str, target: str | None) -> None:
    if target and target.rstrip("/") == source.rstrip("/"):
        raise ValueError(
            "the target must differ from the source, whose warehouse a reload needs"
        )


class _IncrementalLoad(WarehouseLoad):
    """A warehouse load that appends to the reject logs of previous loads.

    Rejected sales facts in the `touched` blocks are revalidated, so `incoming` must include them.
    """

    def __init__(
        self,
        source: Source,
        store: Store,
        incoming: Mapping[StarTable, DataFrame],
        touched: OrderBlocks,
    ):
        super().__init__(source, store, incoming)
        self.touched = touched

    def log_rejects(self, table: Table, checked: DataFrame) -> None:
        if "order_number" not in table.key:
            self.store.append(reject_log_name(table), get_rejected_rows(checked))
        elif self.judges_anew(table):
            self.touched.replace(reject_log_name(table), get_rejected_rows(checked))
        else:
            self.touched.append(reject_log_name(table), get_rejected_rows(checked))

    def judges_anew(self, fact_table: Table) -> bool:
        return fact_table is WH_SALES_FACT


class _InitialLoad(_IncrementalLoad):
    """Loads the first batch. All facts are new, so the incoming blocks equal `touched`."""

    def incoming_blocks(self, fact_table: StarTable) -> OrderBlocks:
        return self.touched


class _BlockReload(_IncrementalLoad):
    """Rebuilds the `touched` blocks from their initial rows; `incoming` holds all their facts."""

    def judges_anew(self, fact_table: Table) -> bool:
        return True

    def blocks(self, table: Table) -> OrderBlocks:
        return self.touched

    def starting_rows(self, table: Table) -> DataFrame:
        if "order_number" in table.key:
            return self.opening(table).filter(self.touched.hold("order_number"))
        return super().starting_rows(table)


def _load_new_rows(
    batch_tables: dict[StarTable, DataFrame],
    blocks: OrderBlocks,
    opening: Source,
    store: Store,
) -> None:
    def append_to_table(table: StarTable) -> DataFrame:
        order_blocks = blocks if "ordernumber" in table.key else None
        return append_new_rows(
            store, table.name, batch_tables[table], table.key, order_blocks
        )

    has_prior_load = store.has(_WAITING_FACTS) or any(
        store.has(table.name) for table in batch_tables
    )
    load_class = _IncrementalLoad if has_prior_load else _InitialLoad
    new_rows = run_concurrently(
        store.spark, (partial(append_to_table, table) for table in batch_tables)
    )
    incoming = dict(zip(batch_tables, new_rows))
    if store.has(_WAITING_FACTS):
        # Only a line from the same order can make a rejected fact valid, so skip other blocks.
        pending_facts = blocks.read(_WAITING_FACTS).drop("reason")
        incoming[FACT_SALES] = incoming[FACT_SALES].unionByName(pending_facts)
    with load_class(opening, store, incoming, blocks) as load:
        load.load_all()


def _reload_affected_blocks(
    batch_tables: dict[StarTable, DataFrame],
    blocks: OrderBlocks,
    opening: Source,
    store: Store,
) -> None:
    """Merge out-of-order lines, then reload their blocks and any dependent blocks."""
    fact_tables = [table for table in batch_tables if "ordernumber" in table.key]
    dim_tables = [table for table in batch_tables if table not in fact_tables]

    def merge_facts(table: StarTable) -> None:
        blocks.replace(
            table.name, table.merge(blocks.read(table.name), batch_tables[table])
        )

    run_concurrently(
        store.spark, (partial(merge_facts, table) for table in fact_tables)
    )
    merge_tasks = (
        partial(_merge_dimension, store, table, batch_tables[table])
        for table in dim_tables
    )
    dim_rows, dependent_blocks = zip(*run_concurrently(store.spark, merge_tasks))
    affected_blocks = reduce(or_, dependent_blocks, blocks)
    incoming = dict(zip(dim_tables, dim_rows))
    incoming |= {table: affected_blocks.read(table.name) for table in fact_tables}
    with _BlockReload(opening, store, incoming, affected_blocks) as load:
        load.load_all()


def _merge_dimension(
    store: Store, table: StarTable, batch: DataFrame
) -> tuple[DataFrame, OrderBlocks]:
    """Merge a batch into a dimension and return the rows to load and the fact blocks to revalidate.

    The dimension is fully reloaded only if the batch has an earlier first line for an existing key.
    Facts are affected only if that changes the result of the key's completeness check.
    """
    existing = store.read(table.name)
    dependent_blocks = OrderBlocks(store, frozenset())
    previous_status = check_complete(existing).selectExpr(
        *table.key, "first_line_id AS line_before", "reason AS reason_before"
    )
    joined = join_on(check_complete(batch), previous_status, table.key, null_safe=True)
    with Workspace(store.spark) as workspace:
        earlier_rows = workspace.materialize(
            joined.filter("first_line_id < line_before")
        )
        if earlier_rows.isEmpty():
            return (
                append_new_rows(store, table.name, batch, table.key),
                dependent_blocks,
            )
        changed_keys = earlier_rows.filter("NOT reason <=> reason_before").select(
            *table.key
        )
        if table in _DEPENDENT_FACTS and not changed_keys.isEmpty():
            facts = store.read(_DEPENDENT_FACTS[table].name).select(
                "ordernumber", *table.key
            )
            dependent_blocks = OrderBlocks.touched_by(
                store, join_dimension(facts, changed_keys, table.key)
            )
    store.replace(table.name, table.merge(existing, batch))
    for wh_table in (
        wh_table
        for wh_table, star_table in SOURCE_STAR_TABLES.items()
        if star_table is table
    ):
        store.start_over(wh_table.name)
        store.start_over(reject_log_name(wh_table))
    return store.read(table.name), dependent_blocks
