"""Edge-case test data generators. All names, contact data and malformed lines are synthetic.

Values come from small pools, so duplicates, corrections and conflicts are frequent. Keys are
skewed: one order, customer and product each account for over a third of the lines. Order numbers
span many blocks.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

from tallystar.schemas import SOURCE_COLUMNS
from tallystar.sources.blocks import ORDERS_PER_BLOCK
from tests.support import HEADER, make_csv_rows, make_order_line, make_csv_record

BOM = "\ufeff"
ORDERS = [7, -3, 0, 2**63 - 1, *(n * ORDERS_PER_BLOCK // 8 + n for n in range(1, 45))]
CUSTOMERS = [
    *(
        "Acme",
        "acme",
        " Acme  ",
        "ACME",
        "",
        " ",
        "NA",
        "#1 Toys",
        'The "Best", Inc.',
        "O'Neil\\",
    ),
    *(
        "Café",
        "Cafe\u0301",
        "CAFÉ",
        "two\nlines",
        "\uff5e",
        "\U0001f600",
        "A  b",
        "a B",
    ),
    *(f"Shop {number}" for number in range(22)),
]
PRODUCTS = ["P1", "p1", "P1 ", "", *(f"P{number}" for number in range(2, 14))]
PRODUCT_LINES = ["Boats", "boats", "Racers' Kits", "Vélos", "\uff5e", "\U0001f680"]
COUNTRIES = ["Norland", "norland", "", "Ýsmark", "a/b=c%", "Sudland"]
DAYS = [date(2022, 11, 30) + timedelta(days=17 * step) for step in range(45)]
EDGE_CASE_DATES = [
    *(
        "29/02/2024",
        "29/02/2023",
        "01/01/0001",
        "01/01/0000",
        "10/10/1582",
        "31/12/9999",
        "",
    ),
    *(
        "7/5/2024",
        "2024-03-18",
        " 15/01/2024",
        "15/01/2024\n",
        "15/01/2024 10:00",
        "00/01/2024",
    ),
    *("١٥/01/2024", "15/13/2024", "+5/01/2024"),
]


def order_lines(rng: random.Random, count: int = 700) -> list[dict]:
    lines = []
    for line_id in range(-20, 3 * count - 20, 3):
        if lines and rng.random() < 0.25:
            line = {**rng.choice(lines), "line_id": line_id}
            if rng.random() < 0.5:
                line.update(
                    quantityordered=rng.randint(1, 4), sales=rng.randint(1, 4) * 7.25
                )
        else:
            line = _random_order_line(rng, line_id)
        received_at = datetime(2023, 6, 1) + timedelta(days=30 * rng.randrange(9))
        lines.append(
            {
                **line,
                "received_at": received_at + timedelta(seconds=rng.choice([0, -1, 5])),
            }
        )
    return lines


def generate_csv_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_records(columns, count, quote_all=False):
        lines = order_lines(rng, count)
        return [
            ",".join(_format_csv_field(row.get(name), quote_all) for name in columns)
            for row in lines
        ]

    quoted_header = '"' + HEADER.replace(",", '","') + '"'
    shuffled_columns = ["note", *rng.sample(SOURCE_COLUMNS, len(SOURCE_COLUMNS))]
    edge_case_lines = [
        *(
            "",
            HEADER,
            make_csv_record() + ",",
            make_csv_record()[:20],
            ",,,,,,,,,,,,,,,,",
            '"',
            " ",
            BOM + make_csv_record(),
        ),
        *(
            make_csv_record(city=text)
            for text in ('"open', 'in"side', '"a"b', ' "a"', '"a" ', '"a\\"b"')
        ),
        *(
            make_csv_record(city=text)
            for text in ('""', '""""', '"NA"', " NA", '","', '"a"",""b"')
        ),
        *(make_csv_record(city=text) for text in ("a\\", "a\r")),
        *(
            make_csv_record(ordernumber=text)
            for text in (str(2**63), str(-(2**63)), "0" * 40 + "7", "1.0")
        ),
        *(
            make_csv_record(quantityordered=text)
            for text in (str(2**31), "+1", " 1", "-", "-0", "١", '"3"')
        ),
        *(make_csv_record(priceeach=text) for text in ("99999999.99", "100000000")),
        *(make_csv_record(priceeach=text) for text in ("1.234", "1.", ".5", "1e2")),
        *(make_csv_record(sales=text) for text in ('"12,50"', "$41.10", "inf", "1d")),
        *(make_csv_record(sales=text) for text in ("-0.125", "nan", "1\n")),
        make_csv_record(sales="9" * 400, orderdate="NULL"),
        make_csv_record(days_since_lastorder="x", msrp="y"),
        make_csv_record(addressline1='"' + 'a"",' * 20_000 + '"'),
    ]
    return {
        "plain.csv": [HEADER, *generate_records(SOURCE_COLUMNS, 150)],
        "quoted.csv": [
            BOM + quoted_header,
            *generate_records(SOURCE_COLUMNS, 40, True),
        ],
        "shuffled.csv": [
            ",".join(shuffled_columns).upper(),
            *generate_records(shuffled_columns, 40),
        ],
        "damaged.csv": [HEADER, *edge_case_lines],
        "twice named.csv": [
            HEADER + ',SALES,,"a""b"',
            make_csv_record() + ",oops,,1.5",
        ],
        "misspelt.csv": [
            HEADER.replace("DEALSIZE", "DealSize"),
            make_csv_record(),
            '"',
        ],
        "two columns.csv": [
            "SALES,ORDERDATE",
            "1,NA",
            "2.5,03/04/2024",
            "x,24/02/2024",
            "3",
        ],
        "iso.csv": ["ORDERDATE", "soon", "2024-02-03", "02/03/2024"],
        "undated.csv": ["ORDERDATE", "soon"],
        "header only.csv": [HEADER],
        "empty header.csv": ["", make_csv_record()],
        "broken header.csv": ['"' + HEADER, make_csv_record()],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all nine tables. Warehouse keys are unique, but many have no join match."""
    rng = random.Random(seed)

    def sample_values(pool, fraction):
        return [value for value in pool if rng.random() < fraction]

    def generate_facts(dim_keys, count):
        keys = {
            (
                _skewed_choice(rng, ORDERS),
                _skewed_choice(rng, dim_keys),
                rng.choice(DAYS),
            )
            for _ in range(count)
        }
        line_items = [
            (key, rng.randint(-1, 4), _random_price(rng)) for key in sorted(keys)
        ]
        return [
            (*key, quantity, price, quantity * price)
            for key, quantity, price in line_items
        ]

    sales_amounts = [
        nan,
        inf,
        0.0,
        -15.5,
        *(rng.randrange(10**6) / 100 for _ in range(30)),
    ]
    return {
        "order_lines": order_lines(rng),
        "csv_lines": [
            *make_csv_rows(generate_csv_files(rng)),
            (-1, "no line 1.csv", 2, make_csv_record()),
        ],
        "wh_customer": [
            (
                name,
                "A",
                "B",
                "0",
                "1 Quay",
                "Port",
                _skewed_choice(rng, COUNTRIES),
                rng.choice("SML"),
            )
            for name in sample_values(CUSTOMERS, 0.7)
        ],
        "wh_customer_order": [
            (
                order,
                _skewed_choice(rng, CUSTOMERS),
                rng.choice(sales_amounts),
                rng.randint(-2, 90),
            )
            for order in sample_values(ORDERS, 0.7)
        ],
        "wh_product": [
            (code, _skewed_choice(rng, PRODUCT_LINES), _random_price(rng))
            for code in sample_values(PRODUCTS, 0.7)
        ],
        "wh_time": [
            (day, rng.choice([day.month, 1]), day.year)
            for day in sample_values(DAYS, 0.8)
        ],
        "wh_sales_fact": generate_facts(PRODUCTS, 500),
        "wh_location": [
            (
                name,
                "Boats",
                _skewed_choice(rng, COUNTRIES),
                rng.choice(["1 Quay", "2 Quay"]),
            )
            for name in sample_values(CUSTOMERS, 0.7)
        ],
        "wh_sales_by_location": generate_facts(CUSTOMERS, 60),
    }


def _random_order_line(rng: random.Random, line_id: int) -> dict:
    line = make_order_line(
        line_id,
        ordernumber=(
            _skewed_choice(rng, ORDERS)
            if rng.random() < 0.9
            else rng.randrange(100, 130)
        ),
        productcode=(
            _skewed_choice(rng, PRODUCTS)
            if rng.random() < 0.9
            else f"N{rng.randrange(30)}"
        ),
        orderdate=(
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.15
            else f"{_skewed_choice(rng, DAYS):%d/%m/%Y}"
        ),
        quantityordered=rng.randint(-1, 4),
        priceeach=_random_price(rng),
        sales=rng.choice(
            [nan, 0.0, -0.0, 0.125, *(rng.randrange(10**5) / 100 for _ in range(12))]
        ),
        days_since_lastorder=rng.randint(0, 2),
        productline=rng.choice(PRODUCT_LINES),
        msrp=_random_price(rng),
        customername=_skewed_choice(rng, CUSTOMERS),
        phone=rng.choice(["007", "", "5" * 51, "\U0001f600" * 50]),
        addressline1=rng.choice(
            ["1 Quay", " a, b ", 'say "hi"', "a\r\nb", "c\rd", "x" * 3000]
        ),
        country=rng.choice(COUNTRIES),
        dealsize=rng.choice(["Minor", "Major ", "\t"]),
    )
    if rng.random() < 0.01:
        line.update(
            quantityordered=200_000, priceeach=Decimal("99999999.99"), sales=inf
        )
    return {
        **line,
        **{column: None for column in SOURCE_COLUMNS if rng.random() < 0.06},
    }


def _skewed_choice(rng: random.Random, pool: list):
    return pool[0] if rng.random() < 0.4 else rng.choice(pool)


def _random_price(rng: random.Random) -> Decimal:
    return Decimal(rng.choice(["0.00", "0.05", "9.99", "10.00", "123.47"]))


def _format_csv_field(value: object, quote_all: bool) -> str:
    text = "N/A" if value is None else str(value)
    needs_quotes = quote_all or any(char in text for char in ',"')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text
