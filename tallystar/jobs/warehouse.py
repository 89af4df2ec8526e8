"""Load star tables into the warehouse. Shared by the batch and streaming jobs."""

from collections.abc import Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from tallystar.operators.dedup import upsert
from tallystar.operators.sizing import is_small, create_local_dataframe
from tallystar.plans import admission, stars
from tallystar.plans.stars import StarTable, is_published, read_star, scan_star
from tallystar.schemas import (
    WH_CUSTOMER,
    WH_CUSTOMER_ORDER,
    WH_LOCATION,
    WH_PRODUCT,
    WH_SALES_BY_LOCATION,
    WH_SALES_FACT,
    WH_TIME,
    Table,
)
from tallystar.session import cached, run_concurrently
from tallystar.sources.blocks import OrderBlocks
from tallystar.sources.scratch import Workspace
from tallystar.sources.store import Store
from tallystar.sources.tables import Source

# The source star table for each warehouse table. Columns are matched by position.
SOURCE_STAR_TABLES = {
    WH_CUSTOMER: stars.DIM_CUSTOMER,
    WH_CUSTOMER_ORDER: stars.FACT_CUSTOMER_ORDER,
    WH_PRODUCT: stars.DIM_PRODUCT,
    WH_TIME: stars.DIM_TIME,
    WH_SALES_FACT: stars.FACT_SALES,
    WH_LOCATION: stars.DIM_LOCATION,
    WH_SALES_BY_LOCATION: stars.FACT_SALES_BY_LOCATION,
}


def reject_log_name(table: Table) -> str:
    """Return the name of a warehouse table's reject log."""
    return table.name.replace("wh_", "rejects_", 1)


class WarehouseLoad:
    """Validates incoming star table rows, upserts the valid ones and logs the rejects.

    Each table starts from its published state in `store`. On the first load it starts from
    `source`, or empty if `source` has no warehouse tables. Incoming rows come from the star tables
    of `source`, unless materialized ones are passed as `incoming`. The caller commits the store,
    so readers see the load atomically.

    Use as a context manager: star tables built from a large export are materialized once and
    reused across validations until the context exits.
    """

    def __init__(
        self,
        source: Source,
        store: Store,
        incoming: Mapping[StarTable, DataFrame] | None = None,
    ):
        self.store = store
        self._source = source
        self._incoming = dict(incoming or {})
        self._passed = set(self._incoming)
        self._workspace = Workspace(store.spark)
        self._export_blocks: OrderBlocks | None = None
        self._export_blocks_lock = Lock()
        self._blocks: dict[Table, OrderBlocks] = {}
        self._loaded: set[Table] = set()

    def __enter__(self) -> "WarehouseLoad":
        return self

    def __exit__(self, *_) -> None:
        self._workspace.close()

    def current(self, table: Table) -> DataFrame:
        """Return the full warehouse table as of this point in the load."""
        if self.store.has(table.name):
            return self.store.read(table.name).select(*table.columns)
        return self.opening(table)

    def opening(self, table: Table) -> DataFrame:
        """Return a warehouse table's initial state, before the first load into this store."""
        if any(map(self._source.has, (table, *SOURCE_STAR_TABLES))):
            return self._source.read(table)
        return create_local_dataframe(self.store.spark, [], table.ddl)

    def starting_rows(self, table: Table) -> DataFrame:
        """Return the existing rows that this load uses as the table's merge target."""
        return self._stored(table)

    def load_all(self) -> None:
        """Load all seven tables in dependency order, running independent loads concurrently."""

        def load_sequentially(*tables: Table) -> None:
            for table in tables:
                self.load(table)

        def load_sales() -> None:
            dependency_chains = (
                (WH_CUSTOMER, WH_CUSTOMER_ORDER),
                (WH_PRODUCT,),
                (WH_TIME,),
            )
            run_concurrently(
                self.store.spark,
                (partial(load_sequentially, *tables) for tables in dependency_chains),
            )
            self.load(WH_SALES_FACT)

        load_locations = partial(load_sequentially, WH_LOCATION, WH_SALES_BY_LOCATION)
        run_concurrently(self.store.spark, [load_sales, load_locations])

    def load(self, table: Table) -> None:
        """Upsert valid rows into one table and write its reject log."""
        validated_df = self.checked(table)
        merge = partial(self._merge, table, validated_df.filter("reason IS NULL"))
        log_rejects = partial(self.log_rejects, table, validated_df)
        if table in (WH_CUSTOMER_ORDER, WH_SALES_FACT):
            # Concurrent writes would both miss the cache and each run the validation joins.
            with cached(validated_df):
                log_rejects()
                merge()
        else:
            run_concurrently(self.store.spark, [merge, log_rejects])
        self._loaded.add(table)

    def checked(self, table: Table) -> DataFrame:
        """Validate a table's incoming rows, adding a reject `reason` that is null if valid."""
        star_table = SOURCE_STAR_TABLES[table]
        incoming_df = self._star(star_table)
        if table is WH_CUSTOMER_ORDER:
            customers_df = self._known(WH_CUSTOMER)
            existing_df = self.starting_rows(table)
            return admission.validate_order_facts(
                incoming_df,
                self._claims(),
                customers_df,
                existing_df,
                self._scan(star_table),
            )
        if table is WH_SALES_FACT:
            orders_df = self._known_orders()
            products_df = self._known(WH_PRODUCT)
            return admission.validate_sales_facts(
                incoming_df, orders_df, products_df, self._scan(star_table)
            )
        if table is WH_SALES_BY_LOCATION:
            return admission.check_amounts(incoming_df)
        return admission.check_complete(incoming_df)

    def log_rejects(self, table: Table, validated_df: DataFrame) -> None:
        """Overwrite the table's reject log with this load's rejected rows."""
        self.store.replace(
            reject_log_name(table), admission.get_rejected_rows(validated_df)
        )

    def blocks(self, table: Table) -> OrderBlocks:
        """Return the order blocks (partitions) of a fact table that this load rewrites.

        An unpartitioned table is rewritten in full, so the blocks of its existing rows are only
        needed to determine whether the total block count is small.
        """
        if table not in self._blocks:
            blocks = self.incoming_blocks(SOURCE_STAR_TABLES[table])
            if blocks.are_few and not self.store.is_partitioned(table.name):
                existing_df = self.current(table).selectExpr(
                    "order_number AS ordernumber"
                )
                blocks = blocks.including(existing_df)
            self._blocks[table] = blocks
        return self._blocks[table]

    def incoming_blocks(self, fact_table: StarTable) -> OrderBlocks:
        """Return the order blocks affected by a fact table's incoming rows.

        Every fact table built from the export covers all of its lines, so they share one scan.
        """
        if fact_table in self._passed or is_published(self._source, fact_table):
            return OrderBlocks.touched_by(self.store, self._scan(fact_table))
        with self._export_blocks_lock:
            if self._export_blocks is None:
                self._export_blocks = OrderBlocks.touched_by(
                    self.store, self._scan(fact_table)
                )
        return self._export_blocks

    def _merge(self, table: Table, accepted_df: DataFrame) -> None:
        incoming_df = accepted_df.select(
            *SOURCE_STAR_TABLES[table].columns, "first_line_id"
        )
        renamed_df = incoming_df.toDF(*table.columns, "first_line_id")
        merged_df = upsert(self.starting_rows(table), renamed_df, table.key)
        if "order_number" in table.key:
            self.blocks(table).replace(table.name, merged_df, "order_number")
        elif not (self.store.has(table.name) and accepted_df.isEmpty()):
            self.store.replace(table.name, merged_df)

    def _star(self, star_table: StarTable) -> DataFrame:
        if star_table not in self._incoming:
            df = read_star(self._source, star_table)
            if is_published(self._source, star_table) or self._has_few_lines(
                star_table
            ):
                return df
            self._incoming[star_table] = self._workspace.materialize(df)
        return self._incoming[star_table]

    def _scan(self, star_table: StarTable) -> DataFrame:
        """Return incoming rows without an extra shuffle, for steps that tolerate duplicate keys.

        A star table used only for its keys is read once, so it is not worth materializing.
        """
        return (
            self._incoming[star_table]
            if star_table in self._incoming
            else scan_star(self._source, star_table)
        )

    def _has_few_lines(self, star_table: StarTable) -> bool:
        return is_small(scan_star(self._source, star_table))

    def _stored(self, table: Table, touched_by: Table | None = None) -> DataFrame:
        """Read a table, pruned to the partitions affected by loading it (or `touched_by`)."""
        if "order_number" in table.key and self.store.is_partitioned(table.name):
            return self.blocks(touched_by or table).read(table.name)
        return self.current(table)

    def _known(self, dimension: Table) -> DataFrame:
        """Return the keys a dimension has after loading, whether or not this load writes it."""
        keys_df = self.current(dimension).select(*dimension.key)
        if dimension in self._loaded:
            return keys_df
        accepted_keys_df = admission.get_complete_keys(
            self._scan(SOURCE_STAR_TABLES[dimension]), SOURCE_STAR_TABLES[dimension].key
        )
        keys_df = keys_df.union(accepted_keys_df).distinct()
        return keys_df if is_small(keys_df) else self._workspace.materialize(keys_df)

    def _known_orders(self) -> DataFrame:
        keys_df = self._stored(WH_CUSTOMER_ORDER, touched_by=WH_SALES_FACT).select(
            "order_number"
        )
        if WH_CUSTOMER_ORDER in self._loaded:
            return keys_df
        pairs_df = admission.flag_known_customers(
            self._claims(), self._known(WH_CUSTOMER)
        )
        return keys_df.union(pairs_df.filter("known").select("ordernumber")).distinct()

    def _claims(self) -> DataFrame:
        """Return the incoming order-customer pairs.

        Large results are materialized so that joins detect hot keys without scanning all facts.
        """
        pairs_df = admission.get_order_customer_pairs(
            self._scan(stars.FACT_CUSTOMER_ORDER)
        )
        return pairs_df if is_small(pairs_df) else self._workspace.materialize(pairs_df)
