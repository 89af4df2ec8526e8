"""Test that every query with a SQL equivalent returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallystar.cli import COMMANDS
from tallystar.jobs import sql as jobs
from tallystar.models import sql as models
from tallystar.quality import sql as quality
from tallystar.reports import sql as reports
from tallystar.streaming import sql as streaming
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    capture_write_plans,
    override_spark_conf,
)

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (jobs, models, quality, reports, streaming)
    for name in COMMANDS
    if COMMANDS[name].__module__.startswith(module.__package__)
    and hasattr(module, name.upper())
}

SORTED_RESULTS = {
    "customer_segment_counts",
    "customer_segment_filter",
    "dim_customer",
    "dim_location",
    "dim_product",
    "dim_time",
    "monthly_sales",
    "order_summary",
    "predict_sales_by_product_line_month",
    "predict_sales_month",
    "product_line_options",
    "product_line_ranking",
    "sales_by_country",
    "sales_by_country_month",
    "sales_by_product_line",
    "sales_by_product_line_month",
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_query_matches_sql(spark, name, folder):
    result_df = COMMANDS[name](spark, folder)
    assert_matches_sql(
        result_df, STATEMENTS[name], folder, ordered=name in SORTED_RESULTS
    )
    assert_scalable(result_df._jdf.queryExecution().executedPlan().toString())


def assert_scalable(plan):
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Check all selected queries on one dataset, running them concurrently to save time.

    The `awkward` dataset is skewed, so it runs with the large-data plans. The DataFrame a job
    returns only covers its final read, so the plans of all writes are checked as well.
    """
    folder = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    conf = NO_BROADCAST_CONF if request.param == "awkward" else {}
    with override_spark_conf(
        spark, conf
    ), capture_write_plans() as write_plans, ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(assert_query_matches_sql, spark, name, folder)
            for name in query_names
        }
    for plan in write_plans:
        assert_scalable(plan)
    return futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["load_change_preview", "order_value_last_vs_sum", "reconcile_fact_totals"]
)
def test_large_data_plans_without_order_skew(spark, sample, large_data_plans, name):
    assert_query_matches_sql(spark, name, sample)
