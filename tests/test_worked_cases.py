"""Small test cases with hand-calculated results, independent of the reference SQL.

All names and malformed records are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from tallystar.cli import COMMANDS
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_rows,
    make_order_line,
    make_csv_record,
    collect_rows,
    write_source,
)

JAN, FEB, MAR = (date(2024, month, 15) for month in (1, 2, 3))
SALES_HEADER = (
    "ORDERNUMBER,PRODUCTCODE,ORDERDATE,QUANTITYORDERED,PRICEEACH,PRODUCTLINE,MSRP"
)
TEXT_LIMITS = {
    **{
        "customername": 255,
        "addressline1": 255,
        "phone": 50,
        "dealsize": 50,
        "productcode": 50,
    },
    **dict.fromkeys(
        ["contactfirstname", "contactlastname", "city", "country", "productline"], 100
    ),
}


def make_customer_row(name, country="Norland"):
    return name, "A", "B", "0", "1 Quay", "Port", country, "Minor"


def make_fact_row(order_number, dimension_key, order_date, sales, quantity=1):
    return (
        order_number,
        dimension_key,
        order_date,
        quantity,
        Decimal(sales) / quantity,
        Decimal(sales),
    )


def make_csv_tables(**files):
    return {"csv_lines": make_csv_rows(files)}


COUNTRY_SALES = {
    "wh_location": [("a", "Boats", "North", "x"), ("b", "Boats", "South", "x")],
    "wh_sales_by_location": [
        *(
            make_fact_row(1, "a", JAN, 10),
            make_fact_row(2, "a", MAR, 30),
            make_fact_row(3, "b", FEB, 0),
        ),
        make_fact_row(4, "unknown", date(2020, 1, 1), 99),
    ],
}

# Maps each query name to its input tables and expected rows.
CASES = {
    "csv_required_columns": (
        make_csv_tables(
            full=[HEADER], misspelt=[HEADER.replace("SIZE", "Size").replace("CITY", "")]
        ),
        [
            ("full", "", True, True, True),
            ("misspelt", "CITY,DEALSIZE", True, False, True),
        ],
    ),
    "csv_column_profile": (
        make_csv_tables(
            f=["A,B,C,D", "1,1,1,NA", "-2,2.5, 2,", "short", "null,3,3,None"]
        ),
        [
            ("f", "A", "integer", 1, 2),
            ("f", "B", "decimal", 0, 3),
            ("f", "C", "text", 0, 3),
            ("f", "D", "empty", 3, 0),
        ],
    ),
    "csv_date_formats": (
        make_csv_tables(
            f=["ORDERDATE", "03/04/2024", "24/02/2024", "NA", "soon"],
            g=["ORDERDATE", "x"],
        ),
        [("f", 3, "MM/dd/yyyy", "dd/MM/yyyy", 2, 1), ("g", 1, None, None, 1, 1)],
    ),
    "csv_lenient_monthly_sales": (
        make_csv_tables(
            f=[
                "SALES,ORDERDATE",
                "2.5,03/04/2024",
                "$4,09/04/2024",
                "NA,09/04/2024",
                "7,x",
            ]
        ),
        [("2024-04", 2, 1, 2.5)],
    ),
    "source_constraint_profile": (
        {
            "order_lines": [
                make_order_line(
                    1, **{column: "é" * limit for column, limit in TEXT_LIMITS.items()}
                ),
                make_order_line(
                    2,
                    **{
                        column: "x" * (limit + 1)
                        for column, limit in TEXT_LIMITS.items()
                    }
                ),
                make_order_line(3, orderdate="30/02/2024", sales=inf, msrp=None),
                make_order_line(4, orderdate=None, sales=nan),
            ]
        },
        [
            *((column, 0, 1, 2) for column in TEXT_LIMITS),
            *(("orderdate", 1, 1, 3), ("sales", 0, 2, 3), ("msrp", 1, 0, 3)),
            *(
                (column, 0, 0, None)
                for column in ("ordernumber", "quantityordered", "priceeach")
            ),
            ("days_since_lastorder", 0, 0, None),
        ],
    ),
    "dimension_conflicts": (
        {
            "order_lines": [
                make_order_line(1),
                make_order_line(2, city="Bay", phone=None),
                make_order_line(3, msrp=Decimal(95)),
            ]
        },
        [
            ("customer", "Acme", "city", 2, "Port", "Port"),
            ("product", "P1", "msrp", 2, "12.00", "95.00"),
        ],
    ),
    "customer_name_variants": (
        {
            "order_lines": [
                make_order_line(line_id, customername=name)
                for line_id, name in enumerate(["A B", " a  b", " a  b", "É", "é"])
            ]
        },
        [("A B", "a b", 1, " a  b"), (" a  b", "a b", 2, " a  b")],
    ),
    "reconcile_fact_totals": (
        {
            "order_lines": [
                make_order_line(1),
                make_order_line(2, quantityordered=3),
                make_order_line(3),
                make_order_line(4, productcode="P2"),
            ]
        },
        [("2024-01", 90, 70, 50, 50, 30)],
    ),
    "order_value_last_vs_sum": (
        {
            "order_lines": [
                make_order_line(1),
                make_order_line(2, sales=5.0),
                make_order_line(3),
                make_order_line(4, ordernumber=2, sales=-1.0),
            ]
        },
        [("Acme", 2, 24.0, 4.0)],
    ),
    "sales_definition_gap": (
        {
            "order_lines": [
                make_order_line(line_id, sales=sales)
                for line_id, sales in enumerate([20.004, 21.0, 19.0, 18.0, nan])
            ]
        },
        [("2024-01", "Boats", 4, 78.004, 80, 1, 2)],
    ),
    "late_delivery_restatement": (
        {
            "order_lines": [
                make_order_line(1, received_at=datetime(2024, 2, 1, 23, 59)),
                make_order_line(2, received_at=datetime(2024, 6, 1)),
                make_order_line(3, received_at=datetime(2024, 2, 2), quantityordered=7),
            ]
        },
        [("2024-01", 20, 90, 1)],
    ),
    "load_change_preview": (
        {
            "order_lines": [
                make_order_line(order, ordernumber=order) for order in (1, 2, 3)
            ],
            "wh_sales_fact": [
                make_fact_row(1, "P1", JAN, 20, 2),
                make_fact_row(2, "P1", JAN, 20),
                make_fact_row(4, "P1", JAN, 7),
            ],
        },
        [
            ("2024-01", "same", 1, 20, 20),
            ("2024-01", "changed", 1, 20, 20),
            ("2024-01", "new", 1, 0, 20),
            ("2024-01", "absent", 1, 7, 0),
        ],
    ),
    "warehouse_integrity_audit": (
        {
            "wh_customer": [make_customer_row("a")],
            "wh_customer_order": [(1, "a", 1.0, 0), (2, "b", 1.0, 0), (3, "a", 1.0, 0)],
            "wh_product": [("P1", "Boats", Decimal(1))],
            "wh_time": [(JAN, 1, 2024)],
            "wh_sales_fact": [
                make_fact_row(1, "P1", FEB, 1),
                make_fact_row(9, "P1", MAR, 1),
            ],
            "wh_location": [
                ("a", "Boats", "Sudland", "1 Quay"),
                ("z", "Boats", "x", "x"),
            ],
            "wh_sales_by_location": [
                make_fact_row(order, name, JAN, 1)
                for order, name in enumerate("aab", 1)
            ],
        },
        [
            ("order_without_customer", 3, 1),
            ("order_without_facts", 3, 2),
            ("fact_without_order", 2, 1),
            ("fact_without_product", 2, 0),
            ("fact_without_time", 2, 2),
            ("location_fact_without_location", 3, 1),
            ("location_fact_without_order", 3, 2),
            ("location_differs_from_customer", 2, 1),
        ],
    ),
    "rejects_dimensions": (
        {
            "order_lines": [
                make_order_line(1, phone=None, country=None),
                make_order_line(2, phone=None),
                make_order_line(3, city=""),
            ]
        },
        [
            ("dim_customer", 1, "Acme", "phone,country", 3),
            ("dim_location", 1, "Acme", "country", 2),
        ],
    ),
    "sales_cube_country_line_year": (
        {
            "wh_customer": [make_customer_row("a")],
            "wh_customer_order": [(1, "a", 1.0, 0)],
            "wh_product": [("P1", "Boats", Decimal(1)), ("P2", "Cars", Decimal(1))],
            "wh_sales_fact": [
                make_fact_row(1, "P1", JAN, 10, 2),
                make_fact_row(1, "P2", JAN, 5),
                make_fact_row(2, "P1", JAN, 9),
            ],
        },
        [
            (country, product_line, year, sales, quantity, 1)
            for country in ("Norland", None)
            for year in (2024, None)
            for product_line, sales, quantity in [
                ("Boats", 10, 2),
                ("Cars", 5, 1),
                (None, 15, 3),
            ]
        ],
    ),
    "segment_migration": (
        {
            "wh_customer_order": [(1, "a", 0.0, 0), (2, "b", 0.0, 0), (3, "c", 0.0, 0)],
            "wh_sales_fact": [
                *(
                    make_fact_row(order, "P1", date(2023, 5, 1), 49 * order - 48)
                    for order in (1, 2, 3)
                ),
                *(make_fact_row(1, "P1", JAN, 80), make_fact_row(2, "P1", JAN, 2)),
                make_fact_row(3, "P1", date(2026, 1, 1), 1),
            ],
        },
        [
            (2023, "Low Value", "High Value", 1),
            (2023, "Medium Value", "Low Value", 1),
            (2023, "High Value", "No Orders", 1),
        ],
    ),
    "segments_per_country": (
        {
            "wh_customer": [
                *map(make_customer_row, "abcd"),
                make_customer_row("e", "Sudland"),
            ],
            "wh_customer_order": list(
                zip(range(6), "abcdez", [0.0, 2, 50, 100, 7, 1e6], [0] * 6)
            ),
        },
        [
            ("Norland", "Low Value", 2, 0.0, 1.0, 2.0),
            ("Norland", "Medium Value", 1, 50.0, 50.0, 50.0),
            ("Norland", "High Value", 1, 100.0, 100.0, 100.0),
            ("Sudland", "Low Value", 1, 7.0, 7.0, 7.0),
        ],
    ),
    "country_month_growth": (
        COUNTRY_SALES,
        [
            ("North", "2024-01", 10, None, None, 10),
            ("North", "2024-02", 0, 10, None, 10),
            ("North", "2024-03", 30, 0, None, 40),
            ("South", "2024-01", 0, None, None, 0),
            ("South", "2024-02", 0, 0, None, 0),
            ("South", "2024-03", 0, 0, None, 0),
        ],
    ),
    "trend_by_country": (
        COUNTRY_SALES,
        [
            ("North", 3, 10.0, 40 / 3 - 10 * (2024 * 12 + 2), 3 / 7),
            ("South", 3, 0.0, 0.0, None),
        ],
    ),
    "customer_location_history": (
        {
            "order_lines": [
                make_order_line(1, orderdate="01/01/2024", city=None),
                *(
                    make_order_line(2),
                    make_order_line(3),
                    make_order_line(
                        4, city="Not the day's first", quantityordered=None
                    ),
                ),
                make_order_line(5, orderdate="15/02/2024", city="Bay", priceeach=None),
                make_order_line(6, orderdate="15/03/2024"),
                make_order_line(7, orderdate="16/03/2024", quantityordered=1),
                make_order_line(8, customername="Nowhere", country=None),
                make_order_line(9, orderdate="x", city="Lost"),
            ]
        },
        [
            ("Acme", 1, "1 Quay", "Port", "Norland", JAN, FEB, 2, 40),
            ("Acme", 2, "1 Quay", "Bay", "Norland", FEB, MAR, 0, 0),
            ("Acme", 3, "1 Quay", "Port", "Norland", MAR, None, 2, 30),
        ],
    ),
    "load_mixed_date_deliveries": (
        make_csv_tables(
            iso=[
                HEADER,
                *(
                    make_csv_record(orderdate="2024-01-15", quantityordered=quantity)
                    for quantity in "23"
                ),
            ],
            repeat=[HEADER, make_csv_record(orderdate="01/15/2024")],
            ambiguous=[
                HEADER,
                make_csv_record(ordernumber="2", orderdate="02/03/2024"),
            ],
            decided_by_a_refused_record=[
                HEADER,
                make_csv_record(ordernumber="3", orderdate="02/03/2024"),
                make_csv_record(ordernumber="x"),
                make_csv_record(ordernumber="4", orderdate="2024-01-15"),
            ],
        ),
        [
            (1, "P1", JAN, 3, 10, 30),
            (2, "P1", date(2024, 2, 3), 2, 10, 20),
            (3, "P1", date(2024, 3, 2), 2, 10, 20),
        ],
    ),
    "etl_stars_from_deliveries": (
        make_csv_tables(
            narrow=[SALES_HEADER, "7,P7,15/02/2024,3,1.50,Cars,2"],
            wide=[HEADER, make_csv_record(priceeach="free")],
        ),
        [
            (
                "etl_sales",
                7,
                "P7",
                None,
                FEB,
                3,
                Decimal("1.5"),
                Decimal("4.5"),
                None,
                None,
            )
            + ("Cars", 2, *[None] * 7, 2, 2024),
            ("etl_customer_order", 1, None, "Acme", *[None] * 4, 20.0, 5, None, None)
            + (
                "Ada",
                "Byte",
                "000-555",
                "1 Quay",
                "Port",
                "Norland",
                "Minor",
                None,
                None,
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently to save time and return their futures by query name."""

    def run_case(name, source_dir):
        return collect_rows(
            COMMANDS[name](spark, write_source(source_dir, **CASES[name][0]))
        )

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
