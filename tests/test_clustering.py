"""Test the clustering models against brute-force references and clustering invariants."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from math import inf, nan

import numpy as np
import pytest

from tallystar import models
from tallystar.models.clustering import SEGMENT_COUNTS
from tallystar.operators import lloyd
from tallystar.operators.histogram import sharpen
from tallystar.operators.lloyd import fit_three_means
from tallystar.operators.sizing import create_local_dataframe
from tallystar.plans.segments import SEGMENT_LABELS
from tallystar.sources.store import Store
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_order_line,
    collect_rows,
    override_spark_conf,
    write_source,
)

_rng = random.Random(7)
DISTRIBUTIONS = {
    "long tail": [round(_rng.lognormvariate(8, 1.5), 2) for _ in range(1500)],
    "one giant": [1e12, *(round(_rng.uniform(0, 1000), 2) for _ in range(600))],
    "giant refund": [-1e12, *(round(_rng.gauss(0, 50), 2) for _ in range(600))],
    "all within one bin": [1e6 + _rng.random() for _ in range(600)],
    "many ties": [float(_rng.choice([0, 0, 0, 1, 2, 3, 4, 8])) for _ in range(300)],
    "on the cuts": [0.0, 1.0, 2.0, 3.0, 4.0],
    "empty middle": [0.0, 1.0, 99.0, 100.0],
}
TOO_FEW_VALUES = {
    "two values": [5.0, 5.0, 7.0],
    "all equal": [0.1] * 7,
    "single": [-3.0],
}


def reference_lloyd(values):
    exact_values = [Fraction(value) for value in values]
    centroids = [
        min(exact_values),
        sum(exact_values) / len(exact_values),
        max(exact_values),
    ]
    assignments = None
    while True:
        nearest = [
            min(range(3), key=lambda index: abs(value - centroids[index]))
            for value in exact_values
        ]
        if nearest == assignments:
            return [float(centroid) for centroid in centroids]
        assignments = nearest
        for index in set(nearest):
            members = [
                value
                for value, cluster in zip(exact_values, nearest)
                if cluster == index
            ]
            centroids[index] = sum(members) / len(members)


def brute_force_kmeans_costs(values, max_k):
    """Return the optimal k-means cost for each k by trying every start of the last cluster."""
    values = np.sort(values)
    min_costs = np.full((max_k + 1, len(values) + 1), np.inf)
    min_costs[0, 0] = 0
    for end in range(1, len(values) + 1):
        reversed_offsets = (values[:end] - values[end - 1])[::-1]
        costs = np.cumsum(reversed_offsets**2) - np.cumsum(
            reversed_offsets
        ) ** 2 / np.arange(1, end + 1)
        min_costs[1:, end] = (min_costs[:-1, :end] + costs[::-1]).min(axis=1)
    return min_costs[:, -1]


def write_orders_with_totals(directory, totals):
    orders = [
        (number, f"customer {number}", total, 1) for number, total in enumerate(totals)
    ]
    return write_source(directory, wh_customer_order=orders)


def make_cohorts_df(spark, distributions):
    rows = [(name, value) for name, values in distributions.items() for value in values]
    return create_local_dataframe(spark, rows, "cohort string, value double")


def assert_assigned_to_nearest_centroid(points, labels, min_fraction):
    points = np.asarray(points, dtype=float).reshape(len(labels), -1)
    labels = np.asarray(labels)
    unique_labels = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    distances = np.linalg.norm(points[:, None, :] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(unique_labels, labels)
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= min_fraction


def test_histogram_kmeans_matches_reference_centroids(spark):
    distributions = DISTRIBUTIONS | TOO_FEW_VALUES
    centroids = dict(
        collect_rows(fit_three_means(make_cohorts_df(spark, distributions)))
    )
    assert centroids == {
        name: pytest.approx(reference_lloyd(distributions[name]), rel=1e-13)
        for name in distributions
    }


def test_fits_thousands_of_cohorts_without_collecting_to_driver(spark, monkeypatch):
    rng = random.Random(3)
    distributions = {
        str(n): [1000 + rng.random() * 40 for _ in range(n % 9 + 1)]
        for n in range(2000)
    }
    values_df = make_cohorts_df(spark, distributions)
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(values_df), action, None)
        centroids_df = fit_three_means(values_df)
    assert_same_rows(
        collect_rows(centroids_df),
        [(name, reference_lloyd(distributions[name])) for name in distributions],
    )


def test_million_values_converge_with_bounded_passes_and_bins(spark, monkeypatch):
    bin_counts = []

    def sharpen_spy(values_df, histograms_df):
        bin_counts.append(len(histograms_df.first().bins))
        return sharpen(values_df, histograms_df)

    monkeypatch.setattr(lloyd, "sharpen", sharpen_spy)
    values_df = spark.range(1, 10**6).selectExpr(
        "0 AS cohort", "-1000 * ln(id / 1e6) AS value"
    )
    centroids = np.array(fit_three_means(values_df).first().centres)
    assert len(bin_counts) <= 8 and bin_counts[-1] < 20_000

    local_values = -1000 * np.log(np.arange(1, 10**6) / 1e6)
    nearest = np.searchsorted((centroids[:-1] + centroids[1:]) / 2, local_values)
    means = [local_values[nearest == index].mean() for index in range(3)]
    assert means == pytest.approx(centroids, rel=1e-12)


def test_reproducible_segments_are_independent_of_partitioning(spark, sample):
    results = []
    for partitions in ("1", "7"):
        conf = {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with override_spark_conf(spark, conf):
            results.append(
                sorted(
                    collect_rows(models.customer_segments_reproducible(spark, sample))
                )
            )
    assert results[0] == results[1]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_three_segments_are_non_empty_ordered_and_converged(
    spark, tmp_path, target, shape
):
    source = write_orders_with_totals(tmp_path, DISTRIBUTIONS[shape])
    rows = collect_rows(
        models.customer_segments(spark, source, target), "total_sales", "segment_label"
    )
    totals, ranks = zip(
        *sorted((total, SEGMENT_LABELS.index(label)) for total, label in rows)
    )
    assert list(totals) == sorted(DISTRIBUTIONS[shape])
    assert set(ranks) == {0, 1, 2} and list(ranks) == sorted(ranks)
    assert len(set(rows)) == len(set(totals))
    assert_assigned_to_nearest_centroid(totals, ranks, 1.0)
    published_counts = collect_rows(Store(spark, target).read(SEGMENT_COUNTS))
    assert published_counts == sorted(Counter(label for _, label in rows).items())


@pytest.mark.parametrize("totals", [[5.0, 5.0, 7.0], [0.0, nan, inf]])
def test_three_segments_require_three_distinct_totals(spark, tmp_path, totals):
    with pytest.raises(ValueError, match="distinct totals"):
        models.customer_segments(spark, write_orders_with_totals(tmp_path, totals))


@pytest.mark.parametrize("shape", DISTRIBUTIONS | TOO_FEW_VALUES)
def test_clustering_cost_is_near_optimal_for_every_k(spark, tmp_path, shape):
    values = np.array((DISTRIBUTIONS | TOO_FEW_VALUES)[shape])
    rows = models.segment_count_selection(
        spark, write_orders_with_totals(tmp_path, values)
    ).collect()
    assert {row.k for row in rows} == set(range(2, min(8, len(set(values))) + 1))
    optimal_costs = brute_force_kmeans_costs(values, 8)
    for k in {row.k for row in rows}:
        clusters = sorted(row for row in rows if row.k == k)
        assert [row.segment_no for row in clusters] == list(range(1, k + 1))
        assert all(
            lower.max_total < upper.min_total for lower, upper in pairwise(clusters)
        )
        assert sum(row.customers for row in clusters) == len(values)
        assert sum(row.cost for row in clusters) <= 1.12 * optimal_costs[k] + 1e-9
        for row in clusters:
            members = values[(row.min_total <= values) & (values <= row.max_total)]
            expected_stats = (
                len(members),
                members.min(),
                members.mean(),
                members.max(),
                members.var() * len(members),
            )
            assert row[2:] == pytest.approx(expected_stats)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_multi_feature_segments_converge_and_are_numbered_by_sales(
    spark, request, tables
):
    result_df = models.customer_segments_multi_feature(
        spark, request.getfixturevalue(tables)
    )
    rows = np.array(
        collect_rows(result_df, "total_sales", "order_count", "mean_days", "segment_no")
    )
    with connect_duckdb(request.getfixturevalue(tables)) as connection:
        expected_features = connection.sql(
            """SELECT customer_name, sum(if(isfinite(sales), sales, 0)), count(*),
                      avg(days_since_last_order) FROM wh_customer_order GROUP BY 1"""
        )
        assert_same_rows(
            collect_rows(result_df.drop("segment_no")), expected_features.fetchall()
        )
    features, segments = rows[:, :3], rows[:, 3]
    log_features = np.sign(features) * np.log1p(np.abs(features))
    assert_assigned_to_nearest_centroid(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0),
        segments,
        0.97,
    )
    assert set(segments) == {1, 2, 3}
    means = [features[segments == segment_no, 0].mean() for segment_no in (1, 2, 3)]
    assert means == sorted(means)


@pytest.mark.parametrize(
    "totals", [[4.0] * 5, [1.0] * 50 + [9.0], [1.0] * 200 + [1.01] * 200 + [1e9]]
)
def test_low_cardinality_input_yields_one_segment_per_distinct_point(
    spark, tmp_path, totals
):
    result_df = models.customer_segments_multi_feature(
        spark, write_orders_with_totals(tmp_path, totals)
    )
    expected = set(enumerate(sorted(set(totals)), start=1))
    assert set(collect_rows(result_df, "segment_no", "total_sales")) == expected


@pytest.mark.parametrize("customers", [1, 2])
def test_fewer_customers_than_segments(spark, tmp_path, customers):
    orders = [(1, "A", 0.1, 1), (2, "B", 50.0, 9), (3, "B", 70.0, 30)][
        : 2 * customers - 1
    ]
    source = write_source(tmp_path, wh_customer_order=orders)
    result_df = models.customer_segments_multi_feature(spark, source)
    assignments = sorted(collect_rows(result_df, "customer_name", "segment_no"))
    assert assignments == [("A", 1), ("B", 2)][:customers]


@pytest.mark.parametrize(
    "query",
    [
        models.customer_segments,
        models.segment_count_selection,
        models.customer_segments_multi_feature,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_segment_filter_accepts_segment_label_or_all(spark, tmp_path):
    source = write_orders_with_totals(tmp_path, [1.0, 2.0, 50.0, 100.0])
    high_value_df = models.customer_segment_filter(spark, source, "High Value")
    assert collect_rows(high_value_df) == [("customer 3", "High Value")]
    assert models.customer_segment_filter(spark, source, "All").count() == 4
    with pytest.raises(ValueError, match="segment must be"):
        models.customer_segment_filter(spark, source, "high")


def test_saved_model_assigns_customers_without_refitting(spark, tmp_path, target):
    training_source = write_orders_with_totals(tmp_path / "then", [0.0, 10.0, 20.0])
    models.segment_new_customers(spark, training_source, target)
    scoring_source = write_source(
        tmp_path / "now",
        wh_customer_order=[(1, "Known", 1e6, 1)],
        order_lines=[
            make_order_line(1, customername="Known"),
            make_order_line(2, customername="On the cut", sales=5.0),
            make_order_line(3, customername="Corrected", sales=1.0),
            make_order_line(4, customername="Corrected", sales=16.0),
        ],
    )
    assert_same_rows(
        collect_rows(models.assign_new_customers(spark, scoring_source, target)),
        [("On the cut", 5.0, "Low Value"), ("Corrected", 16.0, "High Value")],
    )
