"""The three star schemas built from the flat export.

Each table keeps the first export line per key and records its ID in `first_line_id`. A fact
table's key covers all its source columns, so only exact duplicates are dropped. Key comparison
is null-safe.

`sales` has two meanings: the customer star carries the amount that the source billed, while the
product and location stars recompute it as quantity times price.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import EXPORT_DATE_FORMAT, parse_date_strict
from tallystar.operators.dedup import first_per_key
from tallystar.operators.joins import colocate
from tallystar.schemas import ORDER_LINES, require_columns
from tallystar.sources.store import Store
from tallystar.sources.tables import Source, get_table_fingerprint


@dataclass(frozen=True, eq=False)
class StarTable:
    """A fact or dimension table definition: key, first-line attributes and computed columns."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    # An attribute at order-line grain, which therefore varies frequently within a key.
    per_line: str | None = None

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (*self.key, *self.attributes)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.source_columns, *self.computed)

    def only(self, *attributes: str) -> "StarTable":
        """Return a copy of this dimension with only `attributes`, which is cheaper to build."""
        return replace(self, attributes=attributes)

    def build(
        self, export_df: DataFrame, date_format: str = EXPORT_DATE_FORMAT
    ) -> DataFrame:
        """Build this table, including `first_line_id`, from raw order lines."""
        require_columns("the export", export_df.columns, get_export_columns([self]))
        lines_df = clean_lines(export_df, date_format)
        if not self.attributes or self.per_line in self.attributes:
            return self._first_rows(lines_df, "line_id")
        # Selecting the first string value per key forces a sort. Stable attributes have few
        # versions per key, so deduplicating with a hash aggregate first leaves few rows to sort.
        return self._first_rows(
            first_per_key(lines_df, self.source_columns), "first_line_id"
        )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        """Build this table from a fact table that contains all its source columns."""
        return self._first_rows(facts_df, "first_line_id")

    def merge(self, *batch_dfs: DataFrame) -> DataFrame:
        """Union the rows built from separate batches, keeping the first row per key."""
        return self._first_rows(
            reduce(DataFrame.unionByName, batch_dfs), "first_line_id"
        )

    def _first_rows(self, df: DataFrame, order_by: str) -> DataFrame:
        computed_exprs = [
            f"{expr} AS {column}" for column, expr in self.computed.items()
        ]
        deduplicated_df = first_per_key(df, self.key, self.attributes, order_by)
        return deduplicated_df.selectExpr(
            *self.source_columns, *computed_exprs, "first_line_id"
        )


_LINE_AMOUNT = {"sales": "quantityordered * priceeach"}
_CALENDAR = {"month": "month(orderdate)", "year": "year(orderdate)"}

FACT_SALES = StarTable(
    "fact_sales",
    key=("ordernumber", "productcode", "orderdate", "quantityordered", "priceeach"),
    computed=_LINE_AMOUNT,
)
DIM_PRODUCT = StarTable(
    "dim_product", key=("productcode",), attributes=("productline", "msrp")
)
DIM_TIME = StarTable("dim_time", key=("orderdate",), computed=_CALENDAR)

FACT_CUSTOMER_ORDER = StarTable(
    "fact_customer_order",
    key=("ordernumber", "customername", "sales", "days_since_lastorder"),
)
DIM_CUSTOMER = StarTable(
    "dim_customer",
    key=("customername",),
    attributes=(
        "contactfirstname",
        "contactlastname",
        "phone",
        "addressline1",
        "city",
        "country",
        "dealsize",
    ),
    per_line="dealsize",
)

FACT_SALES_BY_LOCATION = StarTable(
    "fact_sales_by_location",
    key=("ordernumber", "customername", "orderdate", "quantityordered", "priceeach"),
    computed=_LINE_AMOUNT,
)
DIM_LOCATION = StarTable(
    "dim_location",
    key=("customername",),
    attributes=("productline", "country", "addressline1"),
    per_line="productline",
)
DIM_TIME_LOC = StarTable("dim_time_loc", key=("orderdate",), computed=_CALENDAR)

PRODUCT_LINES = DIM_PRODUCT.only("productline")
CUSTOMER_COUNTRIES = DIM_LOCATION.only("country")

# Each star schema lists its fact table first.
PRODUCT_STAR = (FACT_SALES, DIM_PRODUCT, DIM_TIME)
CUSTOMER_STAR = (FACT_CUSTOMER_ORDER, DIM_CUSTOMER)
LOCATION_STAR = (FACT_SALES_BY_LOCATION, DIM_LOCATION, DIM_TIME_LOC)
STAR_TABLES = (*PRODUCT_STAR, *CUSTOMER_STAR, *LOCATION_STAR)


def get_export_columns(tables: Iterable[StarTable]) -> list[str]:
    """Return the export columns required to build `tables`."""
    source_columns = (column for table in tables for column in table.source_columns)
    return ["line_id", *dict.fromkeys(source_columns)]


def clean_lines(
    export_df: DataFrame, date_format: str = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Parse `orderdate` as a date (null if unparseable) and replace NaN `sales` with null."""
    cleaned_columns = {
        "orderdate": parse_date_strict("orderdate", date_format),
        "sales": F.expr("nanvl(sales, NULL)"),
    }
    return export_df.withColumns(
        {
            name: cleaned_columns[name]
            for name in export_df.columns
            if name in cleaned_columns
        }
    )


def get_complete_lines_by_order(export_df: DataFrame) -> DataFrame:
    """Return lines without nulls or NaNs, partitioned by order unless there is a hot key."""
    # Apply dropna last so that hot key detection scans only one column.
    return colocate(
        export_df.filter("ordernumber IS NOT NULL"), ["ordernumber"]
    ).dropna()


def find_unparseable_dates(
    export_df: DataFrame, date_format: str = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Return lines whose non-null order date is not a valid date in `date_format`."""
    non_null_df = export_df.select("line_id", "ordernumber", "orderdate").filter(
        "orderdate IS NOT NULL"
    )
    return non_null_df.filter(parse_date_strict("orderdate", date_format).isNull())


def record_lineage(store: Store, table: StarTable, date_format: str) -> None:
    """Record a star table's date format and the store's export fingerprint at write time."""
    lineage = {
        "export": get_table_fingerprint(store, ORDER_LINES),
        "date_format": date_format,
    }
    store.note(f"origin of {table.name}", lineage)


def is_published(source: Source, table: StarTable) -> bool:
    """Return whether `table` is published in `source` and not made stale by a newer export."""
    if not source.published.has(table.name):
        return False
    fingerprint = get_table_fingerprint(source.published, ORDER_LINES)
    return (
        fingerprint is None
        or _get_lineage(source, table).get("export", fingerprint) == fingerprint
    )


def read_star(source: Source, table: StarTable) -> DataFrame:
    """Read a published star table, or build it from the export if it is missing or stale."""
    if is_published(source, table):
        published_df = source.published.read(table.name)
        require_columns(table.name, published_df.columns, table.columns)
        return published_df.select(*table.columns, "first_line_id")
    export_df = source.read(ORDER_LINES, *get_export_columns([table]))
    return table.build(export_df, _get_date_format(source, table))


def read_product_star(source: Source) -> tuple[DataFrame, DataFrame]:
    """Return the sales facts and the product line lookup."""
    return read_star(source, FACT_SALES), read_star(source, PRODUCT_LINES)


def read_location_star(source: Source) -> tuple[DataFrame, DataFrame]:
    """Return the location facts and the customer country lookup."""
    return read_star(source, FACT_SALES_BY_LOCATION), read_star(
        source, CUSTOMER_COUNTRIES
    )


def scan_star(source: Source, table: StarTable) -> DataFrame:
    """Read the source columns and `first_line_id` without a shuffle; duplicate keys may remain."""
    if is_published(source, table):
        return read_star(source, table).drop(*table.computed)
    export_df = source.read(ORDER_LINES, *table.source_columns, "line_id")
    lines_df = clean_lines(export_df, _get_date_format(source, table))
    return lines_df.withColumnRenamed("line_id", "first_line_id")


def read_complete_facts(source: Source, table: StarTable) -> DataFrame:
    """Read fact rows without nulls, prepared for downstream aggregation by order."""
    if is_published(source, table):
        return read_star(source, table).dropna()
    export_df = source.read(ORDER_LINES, *get_export_columns([table]))
    return table.build(
        get_complete_lines_by_order(export_df), _get_date_format(source, table)
    ).dropna()


def _get_lineage(source: Source, table: StarTable) -> dict:
    return source.published.progress.get(f"origin of {table.name}", {})


def _get_date_format(source: Source, table: StarTable) -> str:
    return _get_lineage(source, table).get("date_format", EXPORT_DATE_FORMAT)
