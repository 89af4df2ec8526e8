"""Uniform random permutation of rows into exactly sized shards, using a single exchange.

Under a uniform permutation, the row counts sent from each input partition to each output section
follow a multivariate hypergeometric distribution. Sampling that transfer matrix first, permuting
within each partition, exchanging, and permuting within each section therefore makes every ordering
equally likely (Gustedt, "Efficient sampling of random permutations", 2008).

Sections have bounded size, so no task has to process a whole shard. Each partition derives its own
row of the matrix from the seed, so the full matrix is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallystar.session import add_package_to_worker_path
from tallystar.sources.scratch import new_folder

# monotonically_increasing_id() stores the row position in these low bits, below the partition id.
_POSITION_BITS = 33


@dataclass(frozen=True)
class ShardLayout:
    """Layout that splits `rows` evenly into `shards`, and each shard evenly into `sections`."""

    rows: int
    shards: int
    sections: int

    def section_sizes(self) -> np.ndarray:
        shard_sizes = (self.rows + np.arange(self.shards)[::-1]) // self.shards
        return (
            (shard_sizes[:, None] + np.arange(self.sections)[::-1]) // self.sections
        ).ravel()

    def shard(self, section_column: str) -> Column:
        return expr(f"int({section_column} div {self.sections})")

    def first_slot(self, section_column: str) -> Column:
        shard = f"{section_column} div {self.sections}"
        shard_size = f"(({self.rows + self.shards - 1} - {shard}) div {self.shards})"
        section_index = f"({section_column} % {self.sections})"
        extra_rows = f"least({section_index}, {shard_size} % {self.sections})"
        return expr(
            f"{section_index} * ({shard_size} div {self.sections}) + {extra_rows}"
        )


def shuffle_into_shards(
    rows: DataFrame, shards: int, *, seed: int = 0, section_rows: int = 20_000
) -> DataFrame:
    """Add `shard` and `slot` (zero-based, contiguous); shard sizes differ by at most one row.

    Assignment is independent of row values, so nulls, duplicates and hot keys cause no skew. All
    columns are preserved, except existing `shard` and `slot` columns. With fewer rows than shards,
    the last shards are empty. The result is deterministic for a given seed and input partitions.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    add_package_to_worker_path(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_folder(spark, "checkpoints"))
    # The transfer matrix depends on these exact partitions, so they must survive executor loss.
    snapshot = rows.drop("shard", "slot").select(struct("*").alias("row")).checkpoint()
    counts = dict(snapshot.groupBy(spark_partition_id()).count().collect())
    sizes = np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )
    total_rows = int(sizes.sum())
    layout = ShardLayout(
        total_rows, shards, max(1, -(-total_rows // (shards * section_rows)))
    )

    @arrow_udf("long")
    def lookup_section(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_sections = lru_cache(1)(
            lambda index: _assign_sections(index, sizes, layout, seed)
        )
        for row_ids in filter(len, batches):
            partitions, positions = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
            yield pa.array(get_sections(int(partitions[0]))[positions])

    routed = snapshot.withColumn("origin", monotonically_increasing_id())
    routed = routed.withColumn("section", lookup_section("origin"))
    window = Window.partitionBy("section").orderBy(
        xxhash64(lit(seed), "origin"), "origin"
    )
    slot = layout.first_slot("section") + row_number().over(window) - 1
    sharded = routed.select(
        "row", layout.shard("section").alias("shard"), slot.alias("slot")
    )
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_transfer_counts(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source partition sends to each target.

    Repeatedly bisect the source range and split the target capacities between the halves. Each
    draw depends only on the seed and the range, so all sources compute consistent splits.
    """
    low = 0
    high = len(source_sizes)
    capacities = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = sample_hypergeometric(
            rng, capacities, int(source_sizes[low:middle].sum())
        )
        if source < middle:
            high, capacities = middle, left_counts
        else:
            low, capacities = middle, capacities - left_counts
    return capacities


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one adds or removes items with equal
    probability until the sample size is exact, so by symmetry all subsets are equally likely.
    """
    counts = np.zeros_like(population)
    while deficit := sample_size - int(counts.sum()):
        pool = population - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _assign_sections(
    partition: int, sizes: np.ndarray, layout: ShardLayout, seed: int
) -> np.ndarray:
    """Randomly assign a partition's rows to sections according to its transfer counts."""
    counts = sample_transfer_counts(partition, sizes, layout.section_sizes(), seed)
    rng = np.random.default_rng([seed, partition, partition + 1])
    return rng.permutation(np.repeat(np.arange(len(counts)), counts))
