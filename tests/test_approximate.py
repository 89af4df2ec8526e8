"""Test that every estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from math import sqrt

import duckdb
import pytest

from tallystar import reports
from tallystar.plans.sql import STAR_CTES, build_query
from tallystar.reports.approximate import PERCENTILES
from tests.support import connect_duckdb, collect_rows, write_source


@pytest.fixture(scope="module")
def many_keys(tmp_path_factory, sample):
    """Replicate the sample 20 times, mostly with new customer names, to exceed sketch capacity."""
    folder = tmp_path_factory.mktemp("many_keys")
    duckdb.sql(
        f"""SELECT * EXCLUDE copy REPLACE (
                line_id * 20 + copy AS line_id, line_id * 20 + copy AS ordernumber,
                if(copy < 6, customername, line_id || '/' || copy) AS customername)
            FROM (SELECT *, unnest(range(20)) AS copy FROM '{sample}/order_lines.parquet')"""
    ).write_parquet(str(folder / "order_lines.parquet"))
    return write_source(folder, order_lines=None)


@pytest.fixture(params=["sample", "awkward", "empty", "many_keys"])
def source(request):
    return request.getfixturevalue(request.param)


def run_exact_query(source, sql):
    with connect_duckdb(source) as connection:
        return connection.sql(sql).fetchall()


def test_active_customers(spark, source):
    counts_sql = build_query(
        STAR_CTES,
        """SELECT country, coalesce(month, 'all'), count(DISTINCT customername),
                  count(DISTINCT ordernumber)
           FROM (SELECT *, strftime(orderdate, '%Y-%m') AS month FROM lines
                 WHERE country IS NOT NULL AND orderdate IS NOT NULL)
           GROUP BY country, ROLLUP (month)""",
    )
    estimates = sorted(collect_rows(reports.approx_active_customers(spark, source)))
    for estimate, exact in zip(
        estimates, sorted(run_exact_query(source, counts_sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_quantiles(spark, source):
    groups = run_exact_query(
        source,
        """SELECT productline, dealsize, list(sales ORDER BY sales) FROM order_lines
           WHERE productline IS NOT NULL AND dealsize IS NOT NULL AND isfinite(sales)
           GROUP BY 1, 2""",
    )
    expected = [
        (*group, percentile) for group in sorted(groups) for percentile in PERCENTILES
    ]
    estimates = sorted(collect_rows(reports.approx_line_sales_quantiles(spark, source)))
    for (*key, sales), (product_line, deal_size, values, percentile) in zip(
        estimates, expected, strict=True
    ):
        assert (
            key == [product_line, deal_size, percentile, len(values)]
            and sales in values
        )
        assert bisect_left(values, sales) <= (percentile + 1) / 100 * len(values) + 1
        assert bisect_right(values, sales) >= (percentile - 1) / 100 * len(values) - 1


def test_heavy_hitters(spark, source):
    exact_counts = run_exact_query(
        source,
        """SELECT dimension, key, count(*), sum(count(*)) OVER (PARTITION BY dimension)
           FROM (SELECT unnest(['customer', 'product']) AS dimension,
                        unnest([customername, productcode]) AS key FROM order_lines)
           WHERE key IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = collect_rows(reports.approx_heavy_customers_products(spark, source))
    estimated_counts = {
        (dimension, key): line_count for dimension, key, line_count in estimates
    }
    for dimension, key, line_count, total_lines in exact_counts:
        if (dimension, key) in estimated_counts:
            assert line_count >= 0.005 * total_lines
            assert (
                abs(estimated_counts.pop((dimension, key)) - line_count)
                <= 0.0025 * total_lines
            )
        else:
            assert line_count < 0.01 * total_lines
    assert not estimated_counts


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"], indirect=True)
def test_sampled_sales(spark, source):
    monthly_totals = run_exact_query(
        source,
        """SELECT strftime(order_date, '%Y-%m'), count(*), sum(sales), sum(sales::DOUBLE ** 2)
           FROM wh_sales_fact GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(collect_rows(reports.approx_monthly_sales_sample(spark, source)))
    assert estimates == sorted(
        collect_rows(reports.approx_monthly_sales_sample(spark, source))
    )
    assert len(estimates) == len(monthly_totals)
    for (period, sample_size, estimate), (
        month,
        fact_count,
        sales,
        sum_of_squares,
    ) in zip(estimates, monthly_totals):
        assert period == month
        assert abs(sample_size - fact_count / 10) <= 1.5 * sqrt(fact_count) + 1
        assert abs(estimate - sales) <= 15 * sqrt(sum_of_squares)
