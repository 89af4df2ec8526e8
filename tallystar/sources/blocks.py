"""Partition large tables so that a load rewrites only the affected partitions.

Every fact key includes the order number, and a day's lines belong to recent orders. Fact tables are
therefore partitioned into blocks of consecutive order numbers. A small warehouse is a single block;
a large one has many, most of which a daily load neither reads nor writes.

A target's block width is read from WIDTH_SETTING on the first write and is fixed from then on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallystar.sources.store import Store

WIDTH_SETTING = "spark.tallystar.ordersPerBlock"
ORDERS_PER_BLOCK = 2**22
MAX_BLOCKS = 2**14

_WIDTH_METADATA_KEY = "orders_per_block"
_SMALL_BLOCK_COUNT = 16
_WRITERS_PER_BLOCK = 8


@dataclass(frozen=True)
class OrderBlocks:
    """The blocks (order number partitions) of a store that one load affects."""

    store: Store
    numbers: frozenset[int]

    @classmethod
    def touched_by(cls, store: Store, rows: DataFrame) -> "OrderBlocks":
        """Return the blocks that contain the `ordernumber` values in `rows`."""
        block_ids = rows.select(_block_id(store, "ordernumber")).distinct().collect()
        return cls(store, frozenset(block_id for (block_id,) in block_ids))

    def __or__(self, other: "OrderBlocks") -> "OrderBlocks":
        return OrderBlocks(self.store, self.numbers | other.numbers)

    @property
    def are_few(self) -> bool:
        """Whether there are few enough blocks for every task to write to each without a shuffle."""
        return len(self.numbers) <= _SMALL_BLOCK_COUNT

    def including(self, rows: DataFrame) -> "OrderBlocks":
        """Return this small set of blocks plus the blocks of the `ordernumber` values in `rows`.

        Rows in a known block are filtered out. The predicate is pushed down, so files that fall
        entirely within a known block are skipped using their footer statistics.
        """
        width = _get_block_width(self.store)
        for block_id in sorted(self.numbers):
            first = block_id * width
            last = (block_id + 1) * width - 1
            rows = rows.filter(
                f"ordernumber IS NULL OR ordernumber NOT BETWEEN {first} AND {last}"
            )
        return self | OrderBlocks.touched_by(self.store, rows)

    def hold(self, order_number: str) -> Column:
        """Return a predicate that is true when the order number falls in one of these blocks."""
        return _block_id(self.store, order_number).isin(sorted(self.numbers))

    def read(self, name: str) -> DataFrame:
        """Read these blocks of a published table, plus any unpartitioned data."""
        return self.store.read(name, self.numbers)

    def replace(
        self, name: str, rows: DataFrame, order_number: str = "ordernumber"
    ) -> None:
        """Overwrite the data that `read` returns with `rows`, leaving other blocks unchanged."""
        block_id = _block_id(self.store, order_number)
        self.store.replace(
            name, self._gathered(rows, block_id), partition=block_id, parts=self.numbers
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to their `ordernumber` blocks and return the written rows."""
        block_id = _block_id(self.store, "ordernumber")
        return self.store.append(
            name, self._gathered(rows, block_id), partition=block_id
        )

    def _gathered(self, rows: DataFrame, block_id: Column) -> DataFrame:
        """Rebalance by salted block ID when there are many blocks, to avoid writing small files."""
        if self.are_few:
            return rows
        salt = pmod(xxhash64(*rows.columns), lit(_WRITERS_PER_BLOCK))
        salted = rows.withColumns({"_block": block_id, "_writer": salt})
        return salted.hint("rebalance", "_block", "_writer").drop("_block", "_writer")


def _block_id(store: Store, order_number: str) -> Column:
    """Compute an order number's block ID, modulo MAX_BLOCKS to bound the partition count."""
    return expr(
        f"coalesce(pmod({order_number} div {_get_block_width(store)}, {MAX_BLOCKS}), 0)"
    )


def _get_block_width(store: Store) -> int:
    if _WIDTH_METADATA_KEY not in store.progress:
        store.note(
            _WIDTH_METADATA_KEY,
            int(store.spark.conf.get(WIDTH_SETTING, str(ORDERS_PER_BLOCK))),
        )
    return store.progress[_WIDTH_METADATA_KEY]
