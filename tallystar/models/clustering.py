"""Customer clustering models that search for good initial centroids instead of using fixed ones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    expr,
    lit,
    stddev_pop,
)

from tallystar.operators.breaks import find_optimal_splits, bin_mean
from tallystar.operators.histogram import SingleHistogram
from tallystar.operators.lloyd import MAX_ITERATIONS, run_lloyd
from tallystar.operators.sizing import create_local_dataframe
from tallystar.plans.rollups import aggregate_customer_totals
from tallystar.plans.segments import (
    SEGMENT_LABELS,
    count_customers_by_segment,
    materialize_customer_totals,
    with_segments,
)
from tallystar.schemas import WH_CUSTOMER_ORDER
from tallystar.sources.scratch import materialize
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

SEED = 42
SEGMENT_COUNTS = "segment_counts"
FEATURES = ("total_sales", "order_count", "mean_days")

_NUM_SEGMENTS = len(SEGMENT_LABELS)
# k-means|| samples its initial centroids and may miss a rare point, so each retry uses more steps.
_INIT_STEPS = (2, 8, 32)


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster customers by total sales into non-empty Low, Medium and High Value segments.

    k-means is initialised from the optimal split of a histogram of totals, so it is deterministic.
    The number of customers per segment is published as `segment_counts`. Raises ValueError if
    there are only one or two distinct totals.
    """
    totals = materialize_customer_totals(Source(spark, source).read(WH_CUSTOMER_ORDER))
    histogram = SingleHistogram(totals)
    splits = find_optimal_splits(histogram, _NUM_SEGMENTS)
    if splits and _NUM_SEGMENTS not in splits:
        raise ValueError(
            f"{len(splits)} distinct totals cannot form {_NUM_SEGMENTS} segments"
        )
    centroids = None
    if splits:
        initial_centroids = [bin_mean(cluster) for cluster in splits[_NUM_SEGMENTS]]
        centroids = run_lloyd(histogram, initial_centroids)

    segments = with_segments(
        totals.withColumn("centres", lit(centroids).cast("array<double>"))
    )
    # At most three rows; write a single file to preserve the sort order.
    counts = (
        count_customers_by_segment(segments)
        .coalesce(1)
        .sortWithinPartitions("segment_label")
    )
    open_target(spark, target, "segments").publish(SEGMENT_COUNTS, counts)
    return segments.selectExpr("customer_name", "value AS total_sales", "segment_label")


def segment_count_selection(
    spark: SparkSession, source: str, most: int = 8
) -> DataFrame:
    """Cluster customer totals for each k from 2 to `most`, to help choose the number of segments.

    `cost` is the within-cluster sum of squares. For each k, the total cost is at most 12% above
    the optimum.
    """
    totals = materialize_customer_totals(Source(spark, source).read(WH_CUSTOMER_ORDER))
    rows = [
        (
            k,
            segment_no,
            cluster.size,
            cluster.low,
            bin_mean(cluster),
            cluster.high,
            cluster.scatter,
        )
        for k, clusters in find_optimal_splits(SingleHistogram(totals), most).items()
        for segment_no, cluster in enumerate(clusters, start=1)
        if k > 1
    ]
    schema = (
        "k int, segment_no int, customers bigint, "
        "min_total double, centre double, max_total double, cost double"
    )
    return create_local_dataframe(spark, rows, schema)


def customer_segments_multi_feature(spark: SparkSession, source: str) -> DataFrame:
    """Fit three k-means segments on total sales, order count and mean days between orders.

    Features are signed-log transformed and standardised. Segments are numbered from 1 by
    ascending mean total sales.
    """
    customers = materialize(
        aggregate_customer_totals(
            Source(spark, source).read(WH_CUSTOMER_ORDER),
            count("*").alias("order_count"),
            avg("days_since_last_order").alias("mean_days"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment_no", lit(1))

    features_df = _with_scaled_features(customers)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=_NUM_SEGMENTS, seed=SEED, maxIter=MAX_ITERATIONS, solver="row")
    for init_steps in _INIT_STEPS:
        predictions = (
            kmeans.setInitSteps(init_steps).fit(features_df).transform(features_df)
        )
        cluster_means = (
            predictions.groupBy("prediction")
            .agg(avg("total_sales").alias("mean"))
            .collect()
        )
        if (
            len(cluster_means) == _NUM_SEGMENTS
            or len(cluster_means) == features_df.select("point").distinct().count()
        ):
            sorted_cluster_ids = [
                row.prediction
                for row in sorted(cluster_means, key=lambda row: row.mean)
            ]
            segment_no = array_position(
                lit(sorted_cluster_ids), F.col("prediction")
            ).cast("int")
            return predictions.select(
                *customers.columns, segment_no.alias("segment_no")
            )
    raise RuntimeError(f"k-means found fewer than {_NUM_SEGMENTS} clusters")


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add the scaled features as the array `point` and the vector `features`."""
    log_features = [
        expr(f"signum({feature}) * log1p(abs({feature}))") for feature in FEATURES
    ]
    feature_stats = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev if stddev > 0 else lit(0.0)
        for col, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = customers.withColumn("point", array(*scaled_features))
    return features_df.withColumn("features", array_to_vector(F.col("point")))
