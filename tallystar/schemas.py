"""Schema definitions for the raw inputs and the warehouse."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    name: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` if input `name` lacks a required column (case-insensitive)."""
    available_lower = {column.lower() for column in available}
    missing = [column for column in required if column.lower() not in available_lower]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and primary key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


# The columns of a source order line, in export order.
SOURCE_TYPES = {
    "ordernumber": "bigint",
    "productcode": "string",
    "orderdate": "string",
    "quantityordered": "int",
    "priceeach": "decimal(10,2)",
    "sales": "double",
    "days_since_lastorder": "int",
    "productline": "string",
    "msrp": "decimal(10,2)",
    "customername": "string",
    "contactfirstname": "string",
    "contactlastname": "string",
    "phone": "string",
    "addressline1": "string",
    "city": "string",
    "country": "string",
    "dealsize": "string",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

ORDER_LINES = Table(
    "order_lines",
    {"line_id": "bigint", "received_at": "timestamp_ntz", **SOURCE_TYPES},
    key=("line_id",),
)
CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_text": "string",
    },
    key=("line_id",),
)

WH_CUSTOMER = Table(
    "wh_customer",
    {
        "customer_name": "string",
        "contact_first_name": "string",
        "contact_last_name": "string",
        "phone": "string",
        "address": "string",
        "city": "string",
        "country": "string",
        "deal_size": "string",
    },
    key=("customer_name",),
)
WH_CUSTOMER_ORDER = Table(
    "wh_customer_order",
    {
        "order_number": "bigint",
        "customer_name": "string",
        "sales": "double",
        "days_since_last_order": "int",
    },
    key=("order_number",),
)
WH_PRODUCT = Table(
    "wh_product",
    {"product_code": "string", "product_line": "string", "msrp": "decimal(10,2)"},
    key=("product_code",),
)
WH_TIME = Table(
    "wh_time",
    {"order_date": "date", "month": "int", "year": "int"},
    key=("order_date",),
)
WH_SALES_FACT = Table(
    "wh_sales_fact",
    {
        "order_number": "bigint",
        "product_code": "string",
        "order_date": "date",
        "quantity_ordered": "int",
        "price_each": "decimal(10,2)",
        "sales": "decimal(15,2)",
    },
    key=("order_number", "product_code", "order_date"),
)
WH_LOCATION = Table(
    "wh_location",
    {
        "customer_name": "string",
        "product_line": "string",
        "country": "string",
        "address": "string",
    },
    key=("customer_name",),
)
WH_SALES_BY_LOCATION = Table(
    "wh_sales_by_location",
    {
        "order_number": "bigint",
        "customer_name": "string",
        "order_date": "date",
        "quantity_ordered": "int",
        "price_each": "decimal(10,2)",
        "sales": "decimal(15,2)",
    },
    key=("order_number", "customer_name", "order_date"),
)
WAREHOUSE = (
    WH_CUSTOMER,
    WH_CUSTOMER_ORDER,
    WH_PRODUCT,
    WH_TIME,
    WH_SALES_FACT,
    WH_LOCATION,
    WH_SALES_BY_LOCATION,
)
