import csv
import io
import random
from datetime import date
from decimal import Decimal
from math import inf, isnan, nan

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tallystar.functions.csv_text import split_fields, parse_number_strict
from tallystar.functions.dates import format_period, parse_date_strict, time_index
from tallystar.functions.money import finite_or_zero, stable_sum
from tallystar.operators.sizing import create_local_dataframe
from tests.support import override_spark_conf

CSV_ROWS = st.lists(st.text('a," \\é', max_size=4), min_size=2, max_size=5)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_dates_in_exact_format(spark, ansi):
    cases = {
        "05/03/2024": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date(1, 1, 1),
        "30/12/2011": date(2011, 12, 30),
        **dict.fromkeys(
            ["29/02/2023", "31/04/2024", "01/01/0000", "5/3/2024", "2024-03-05"]
        ),
        **dict.fromkeys(
            [" 05/03/2024", "05/03/2024\n", "05/03/2024 10:00", "05/03/24", "", None]
        ),
    }
    # Samoa's time zone skipped 30 December 2011.
    conf = {
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.ansi.enabled": ansi,
    }
    with override_spark_conf(spark, conf):
        assert evaluate(spark, parse_date_strict("x"), cases) == list(cases.values())


@pytest.mark.parametrize(
    "date_format, text",
    [
        ("yyyy-MM-dd", "2024-03-05"),
        ("MM/dd/yyyy", "03/05/2024"),
        ("yyyyMMdd", "20240305"),
    ],
)
def test_parse_date_supports_custom_formats(spark, date_format, text):
    parsed_dates = evaluate(
        spark, parse_date_strict("x", date_format), [text, "05.03.2024"]
    )
    assert parsed_dates == [date(2024, 3, 5), None]


@pytest.mark.parametrize(
    "date_format", ["d/M/yyyy", "dd/MM", "dd/MM/yyyy/dd", "dd'MM'yyyy", ""]
)
def test_parse_date_rejects_unsupported_formats(date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_date_strict("x", date_format)


def test_converts_dates_to_time_indexes_and_periods(spark):
    dates = [date(2023, 12, 31), date(2024, 1, 1), date(1, 1, 1)]
    indexes = evaluate(spark, time_index("x"), dates, "date")
    assert indexes == [24288, 24289, 13]
    assert evaluate(spark, format_period("x"), indexes, "int") == [
        "2023-12",
        "2024-01",
        "0001-01",
    ]


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    cents = random.Random(1).choices(range(-(10**5), 10**8), k=3000)
    amounts_df = create_local_dataframe(
        spark, [(value / 100,) for value in cents], "x double"
    )
    totals = {
        amounts_df.repartition(partitions).agg(stable_sum("x")).first()[0]
        for partitions in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0.125, 0.0625], 0.1875),
        ([1e307, 1e307], 2e307),
        ([inf, 1.0], inf),
        ([None], 0),
        ([], 0),
    ],
)
def test_stable_sum_handles_fractional_cents_and_edge_cases(spark, values, expected):
    assert evaluate(spark, stable_sum("x"), values, "double") == [
        pytest.approx(expected, 1e-15)
    ]


def test_non_finite_amounts(spark):
    assert isnan(evaluate(spark, stable_sum("x"), [nan, 1.0], "double")[0])
    assert evaluate(spark, finite_or_zero("x"), [nan, inf, -inf, -2.5], "double") == [
        0,
        0,
        0,
        -2.5,
    ]


@given(
    st.lists(CSV_ROWS, min_size=30, max_size=60),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
@examples(max_examples=10, deadline=None, database=None, derandomize=True)
def test_split_fields_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    parsed_rows = evaluate(spark, split_fields("x"), buffer.getvalue().splitlines())
    assert [
        [field.replace('""', '"') for field in fields] for fields in parsed_rows
    ] == rows


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    malformed_lines = [
        '"',
        'a,"b',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ,b',
        '"a\\"b"',
        '"""',
        '"a"\n',
    ]
    assert evaluate(spark, split_fields("x"), malformed_lines) == [None] * len(
        malformed_lines
    )


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '",b', '"a",' * 200_000]
    assert evaluate(spark, size(split_fields("x")), lines) == [2, 200_001]


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "int",
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", "1.0", " 1", "1\n", "١"],
        ),
        (
            "decimal(10,2)",
            {"-99999999.99": Decimal("-99999999.99")},
            ["100000000", "1.234", ".5"],
        ),
        (
            "double",
            {"0.125": 0.125, "1" + "0" * 305: 1e305},
            ["1e3", "inf", "1.", "9" * 400],
        ),
    ],
)
def test_parse_number_validates_format_and_range(
    spark, data_type, readable, unreadable
):
    numbers = evaluate(
        spark, parse_number_strict("x", data_type), [*readable, *unreadable]
    )
    assert numbers == [*readable.values(), *[None] * len(unreadable)]
