import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tallystar.operators.dedup import first_per_key, upsert
from tallystar.operators.joins import colocate, hot_keys, join_dimension
from tallystar.operators.ordering import top_n_per_group, with_row_number
from tallystar.operators.regression import fit_linear_trends
from tallystar.operators.series import fill_months
from tallystar.operators.sizing import create_local_dataframe
from tallystar.reports.customers import with_previous_order
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    override_spark_conf,
)

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 skewed rows: a third have key 0 and a third have a null key."""
    return spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    )


def test_first_per_key_preserves_nulls(spark):
    rows = [("a", 9, "late"), ("a", 2, None), (None, 5, "x"), (None, 7, "y")]
    lines_df = create_local_dataframe(spark, rows, "k string, line_id bigint, v string")
    deduplicated_df = first_per_key(lines_df, ["k"], ["v"])
    assert_same_rows(collect_rows(deduplicated_df), [("a", None, 2), (None, "x", 5)])


def test_upsert_inserts_updates_and_never_deletes(spark):
    existing_df = create_local_dataframe(
        spark, [("old", 1), ("old", 2), ("old", 4)], "v string, k int"
    )
    incoming_df = create_local_dataframe(
        spark,
        [(2, "last", 8), (2, "first", 3), (3, "new", 1), (4, None, -(2**63))],
        "k int, v string, first_line_id bigint",
    )
    merged_df = upsert(existing_df, incoming_df, ["k"])
    assert_same_rows(
        collect_rows(merged_df), [("old", 1), ("last", 2), ("new", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, large_data_plans, skewed, how, null_safe
):
    dimension_df = spark.range(-1, 2500).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS value"
    )
    renamed_df = dimension_df.withColumnRenamed("key", "other")
    unsalted_df = skewed.join(
        renamed_df, expr("key <=> other" if null_safe else "key = other"), how
    )
    salted_df = join_dimension(skewed, dimension_df, ["key"], how, null_safe=null_safe)
    checksum_exprs = "count(*)", "bit_xor(xxhash64(*))"
    assert (
        salted_df.selectExpr(*checksum_exprs).first()
        == unsalted_df.drop("other").selectExpr(*checksum_exprs).first()
    )


def test_join_dimension_spreads_hot_keys_across_partitions(
    spark, large_data_plans, skewed
):
    dimension_df = spark.range(5000).selectExpr("id AS key", "id AS value")
    with override_spark_conf(spark, FIXED_PARTITIONS):
        assert len(hot_keys(skewed, ["key"])) == 2
        joined_df = join_dimension(skewed, dimension_df, ["key"], "left")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.count("value")
        )
        assert max(row[1] for row in partition_counts_df.collect()) < 60_000 / 6


def test_join_dimension_broadcasts_small_dimension(spark, skewed):
    plan = get_executed_plan(
        join_dimension(skewed, spark.range(1, 3).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_colocate_shuffles_once_and_skips_skewed_input(spark, large_data_plans, skewed):
    uniform_df = colocate(
        spark.range(60_000).selectExpr("id", "id div 6 AS key"), ["key"]
    )
    assert (
        get_executed_plan(uniform_df.distinct().groupBy("key").count()).count(
            "Exchange"
        )
        == 1
    )
    assert colocate(skewed, ["key"]) is skewed


@pytest.mark.parametrize("count", [0, 2_000_000, 4_000_000])
def test_colocate_bounds_partition_size_as_input_grows(spark, large_data_plans, count):
    colocated_df = colocate(spark.range(count).selectExpr("id div 6 AS key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_rows(colocated_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes, default=0) < 300_000


def test_with_row_number_avoids_window_on_large_input(spark, large_data_plans):
    df = spark.range(3000).selectExpr(
        "id * 7919 % 3001 AS value", "nullif(id % 9 div 7, 1) AS g"
    )
    with override_spark_conf(spark, FIXED_PARTITIONS):
        numbered_df = with_row_number(df, [desc("value"), "g"], "position", ["g"])
        assert "Window" not in get_executed_plan(numbered_df)
    for group in (0, None):
        ranked_rows = sorted(
            (row for row in collect_rows(numbered_df) if row[1] == group), reverse=True
        )
        assert [row[2] for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))


def test_top_n_per_group_prunes_rows_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert collect_rows(top_df.filter("key <=> NULL").orderBy("rank"), "id") == [
        (59_999,),
        (59_996,),
    ]


@pytest.mark.parametrize(
    "fill_gaps, months",
    [(False, ["2023-12", "2024-02"]), (True, ["2023-12", "2024-01", "2024-02"])],
)
def test_fill_months_aligns_series_to_same_months(spark, fill_gaps, months):
    monthly_df = create_local_dataframe(
        spark,
        [("a", 24288, Decimal(5)), ("b", 24290, None)],
        "name string, time_index int, sales decimal(38,2)",
    )
    filled_df = fill_months(monthly_df, "name", fill_gaps=fill_gaps)
    nonzero_sales = {("a", "2023-12"): 5}
    expected = [
        (name, month, nonzero_sales.get((name, month), 0))
        for name in "ab"
        for month in months
    ]
    assert sorted(collect_rows(filled_df, "name", "period", "sales")) == expected


def test_linear_trends_match_numpy_and_single_month_has_zero_slope(spark):
    months = [24280, 24281, 24285, 24299]
    sales = [10.0, -4.0, 30.5, 7.25]
    rows = [*(("many", *point) for point in zip(months, sales)), ("one", 24280, 3.5)]
    trends_df = fit_linear_trends(
        create_local_dataframe(
            spark, rows, "name string, time_index int, sales double"
        ),
        ["name"],
    )
    slope, intercept = map(float, np.polyfit(months, sales, 1))
    assert_same_rows(
        collect_rows(trends_df), [("many", 4, slope, intercept), ("one", 1, 0.0, 3.5)]
    )


def test_previous_order_is_found_across_order_number_ranges_and_dates(spark):
    rng = random.Random(3)
    order_numbers = rng.sample(range(-20_000, 20_000), 400)
    orders = sorted(
        (rng.choice("aab"), date(2024, 1, rng.randint(1, 4)), order_number)
        for order_number in order_numbers
    )
    expected = []
    for previous, (customer, order_date, order_number) in zip(
        [(None,), *orders], orders
    ):
        lag_values = (
            (previous[2], (order_date - previous[1]).days)
            if previous[0] == customer
            else (None, None)
        )
        expected.append((customer, order_number, order_date, *lag_values))
    orders_df = create_local_dataframe(
        spark, orders, "customername string, orderdate date, ordernumber bigint"
    )
    assert_same_rows(collect_rows(with_previous_order(orders_df)), expected)
