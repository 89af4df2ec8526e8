"""Skew-aware join and repartitioning operators."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallystar.operators.sizing import is_small, create_local_dataframe

TASK_SIZE_SETTING = "spark.tallystar.rowsPerTask"
ROWS_PER_TASK = 250_000

_SAMPLE_FRACTION = 0.01
_PIECES_PER_PARTITION = 16
_HOT_ABOVE_PIECES = 4


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on `key`, preserving the left column order. Null keys match if `null_safe`."""
    aliases = {column: f"_right_{column}" for column in key}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{column} {equality_op} {alias}" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join distinct `rows` to a `dimension` that has one row per key, salting hot keys.

    Spark broadcasts a side that is within the broadcast threshold. Otherwise both sides are
    shuffled, and each hot key is salted across several tasks, with its dimension row replicated
    to each. The salt is a hash of the row, so partitioning is deterministic across task retries.

    `keys_from` is a table with the same key distribution that is cheaper to sample than `rows`.
    """
    sample_source = rows if keys_from is None else keys_from
    hot_key_buckets = (
        []
        if is_small(dimension) or is_small(sample_source)
        else hot_keys(sample_source, key)
    )
    if not hot_key_buckets:
        return join_on(rows, dimension, key, how, null_safe=null_safe)

    bucket_lookup = broadcast(
        create_local_dataframe(
            rows.sparkSession, hot_key_buckets, "_key_hash bigint, _pieces bigint"
        )
    )
    is_hot = xxhash64(*key) == col("_key_hash")
    num_buckets = coalesce("_pieces", lit(1))
    salted_rows = rows.join(bucket_lookup, is_hot, "left").select(
        *rows.columns, pmod(xxhash64(*rows.columns), num_buckets).alias("_salt")
    )
    salted_dimension = dimension.join(bucket_lookup, is_hot, "left").select(
        *dimension.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    joined = join_on(
        salted_rows, salted_dimension, [*key, "_salt"], how, null_safe=null_safe
    )
    return joined.drop("_salt")


def colocate(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by `key` so that later aggregations whose keys include it need no shuffle.

    Those aggregations hold their hash tables in the same task, at many times the compressed size
    Spark uses to coalesce partitions. The partition count is therefore set from a sample: enough
    to use every core and to limit each task to roughly TASK_SIZE_SETTING rows.

    If the input has a hot key, or is too small to be worth sampling, it is returned unchanged and
    each aggregation relies on partial aggregation before its shuffle.
    """
    if is_small(rows):
        return rows
    agg_exprs = "coalesce(sum(count), 0)", f"count_if(pieces > {_HOT_ABOVE_PIECES})"
    sample_size, hot_key_count = (
        _sample_key_counts(rows, key).selectExpr(*agg_exprs).first()
    )
    if hot_key_count:
        return rows
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_SIZE_SETTING, str(ROWS_PER_TASK)))
    num_partitions = ceil(sample_size / _SAMPLE_FRACTION / rows_per_task)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def hot_keys(rows: DataFrame, key: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and the number of salt buckets for each hot key.

    A hot key fills more than a quarter of an average shuffle partition, so the number of hot keys
    is always below four times the partition count. Sampling only affects load balancing: a key
    missing from the sample is still joined correctly.
    """
    hot_key_counts = _sample_key_counts(rows, key).filter(
        f"pieces > {_HOT_ABOVE_PIECES}"
    )
    return [tuple(row) for row in hot_key_counts.select("key_hash", "pieces").collect()]


def _sample_key_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the sampled row `count` and required salt buckets (`pieces`) per `key_hash`."""
    total_buckets = (
        _PIECES_PER_PARTITION * rows.sparkSession._jconf.numShufflePartitions()
    )
    sample = rows.select(xxhash64(*key).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("key_hash").count()
    key_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.withColumn("pieces", F.ceil(key_fraction * total_buckets))
