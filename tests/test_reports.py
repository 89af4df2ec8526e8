"""Tests for reports and models using small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tallystar import jobs, models, reports
from tallystar.models.forecasts import SEASONAL_MODELS, TREND_MODELS
from tallystar.reports.products import PRODUCT_LINE_OPTIONS
from tallystar.sources.store import Store
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_order_line,
    collect_rows,
    write_source,
)


@pytest.fixture
def three_lines(tmp_path):
    """Write a source with three product lines.

    Racers' Kits has monthly sales of 10, 30 and 20, Airships has no fact with a valid date,
    and Boats has a null sales amount.
    """
    kit_fields = {"productcode": "K", "productline": "Racers' Kits"}
    return write_source(
        tmp_path,
        order_lines=[
            make_order_line(1, **kit_fields, orderdate="01/12/2023", quantityordered=1),
            make_order_line(2, **kit_fields, orderdate="01/01/2024", quantityordered=3),
            make_order_line(
                3, productcode="K", productline="Aardvarks", orderdate="01/02/2024"
            ),
            make_order_line(
                4, productcode="A", productline="Airships", orderdate="soon"
            ),
            make_order_line(5, priceeach=None),
        ],
    )


def write_monthly_facts(source_dir, sales_by_month):
    facts = [
        (1, "P1", date(year, month, 1), 1, Decimal(1), Decimal(sales))
        for (year, month), sales in sales_by_month.items()
    ]
    return write_source(
        source_dir, wh_sales_fact=facts, wh_product=[("P1", "Boats", Decimal(1))]
    )


def test_predicts_selected_product_line_and_publishes_options(
    spark, three_lines, target
):
    predictions_df = models.predict_sales_by_product_line_month(
        spark, three_lines, "Racers' Kits", target
    )
    assert collect_rows(predictions_df, "period", "actual", "predicted") == [
        ("2023-12", 10, 15.0),
        ("2024-01", 30, 20.0),
        ("2024-02", 20, 25.0),
    ]
    assert collect_rows(Store(spark, target).read(PRODUCT_LINE_OPTIONS)) == [
        ("Airships", 1, True),
        ("Boats", 2, False),
        ("Racers' Kits", 3, False),
    ]


@pytest.mark.parametrize(
    "product_line, expected",
    [(None, []), ("Aardvarks", []), ("Boats", [("Boats", "2024-01", 0)])],
)
def test_monthly_sales_for_product_lines_without_dates_or_prices(
    spark, three_lines, product_line, expected
):
    monthly_sales_df = reports.sales_by_product_line_month(
        spark, three_lines, product_line
    )
    assert collect_rows(monthly_sales_df) == expected


def test_chart_json(spark, three_lines):
    assert sorted(collect_rows(jobs.product_line_chart_json(spark, three_lines))) == [
        ("Airships", "[]", "[]"),
        ("Boats", '["2024-01"]', "[0.00]"),
        ("Racers' Kits", '["2023-12","2024-01","2024-02"]', "[10.00,30.00,20.00]"),
    ]


def test_sales_by_country_uses_first_customer_country_and_deduplicates_lines(
    spark, tmp_path
):
    lines = [
        make_order_line(1),
        make_order_line(2, productcode="P2"),
        make_order_line(3, ordernumber=2, country="Sudland"),
    ]
    totals_df = reports.sales_by_country(
        spark, write_source(tmp_path, order_lines=lines)
    )
    assert collect_rows(totals_df) == [("Norland", 40)]


def test_linear_trend_is_forecast_exactly(spark, tmp_path, target):
    source = write_monthly_facts(
        tmp_path, {(2023, month): 100 - 10 * month for month in range(4, 12)}
    )
    forecasts_df = models.forecast_product_lines(spark, source, target, months_ahead=2)
    expected = [("Boats", 1, "2023-12", -20.0), ("Boats", 2, "2024-01", -30.0)]
    assert_same_rows(collect_rows(forecasts_df), expected)
    assert Store(spark, target).read(TREND_MODELS).first().slope == pytest.approx(-10)
    assert_same_rows(
        collect_rows(models.trend_backtest(spark, source)),
        [("Boats", 2, 0.0, 0.0, 10.0)],
    )


def test_seasonal_fit_equals_least_squares_on_indicator_columns(
    spark, tmp_path, target
):
    months = [(2021, 3), (2021, 11), (2022, 3), (2022, 11), (2022, 12), (2023, 3)]
    sales = dict(zip(months, [5, 90, 20, 140, 7, 11]))

    def build_design_row(year, month):
        return [year * 12 + month - 24000, *(month == level for level in (3, 11, 12))]

    design_matrix = np.array([build_design_row(*month) for month in sales])
    weights = np.linalg.lstsq(design_matrix, list(sales.values()))[0]
    expected = [
        ("Boats", f"{year}-{month:02}", float(weights @ build_design_row(year, month)))
        for year, month in [(2023, 11), (2023, 12), (2024, 3)]
    ]
    forecasts_df = models.seasonal_sales_forecast(
        spark, write_monthly_facts(tmp_path, sales), target
    )
    assert_same_rows(collect_rows(forecasts_df), expected)
    assert Store(spark, target).read(SEASONAL_MODELS).count() == 3


def test_report_prunes_unused_columns(spark, sample):
    plan = get_executed_plan(reports.sales_by_product_line(spark, sample))
    assert "productline" in plan and "customername" not in plan and "msrp" not in plan
