"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

DOCUMENT_KEY = ["doc", "version"]
TILE_KEY = ["probe_slice", "target_slice"]
NUM_SALTS = 1024


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often array lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key_columns(row_id: Column, *content: Column) -> list[Column]:
    """Return `doc` (the id) and `version` (a content hash that distinguishes rows sharing an id)."""
    return [row_id.cast("long").alias("doc"), xxhash64(*content).alias("version")]


def text_key_columns(id_column: str, text_column: str) -> list[Column]:
    return document_key_columns(
        quoted_col(id_column), coalesce(quoted_col(text_column), lit(""))
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc`, `version` and `text` for rows with a non-null id; null text becomes empty."""
    text = coalesce(quoted_col(text_column), lit("")).alias("text")
    return docs.select(*text_key_columns(id_column, text_column), text).filter(
        "doc IS NOT NULL"
    )


def pack_rows(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with working columns."""
    return df.select(*working_columns, struct("*").alias("row"))


def join_results(
    df: DataFrame, keys: Sequence[Column], results: DataFrame
) -> DataFrame:
    """Pack the rows with `pack_rows` and left-join `results` on the document key.

    Results grow with the corpus and expand to many times their stored size, so they are never
    broadcast. They are the smaller side, and a shuffle hash join avoids sorting the texts.
    """
    return pack_rows(df, *keys).join(results.hint("shuffle_hash"), DOCUMENT_KEY, "left")


def unpack_rows(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the `row` struct and add `results`, overwriting any columns of the same name."""
    result_names = {name.lower() for name in results}
    names = df.schema["row"].dataType.names
    input_columns = {
        n: col("row")[n] for n in names if n in results or n.lower() not in result_names
    }
    return df.select(
        *(value.alias(name) for name, value in {**input_columns, **results}.items())
    )


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to `limit` rows with the lowest key hashes, independent of partitioning."""
    unit_hash = pmod(xxhash64(lit("sample"), *keys), lit(2**52)) / 2**52
    # Pre-filter so that tasks do not each send `limit` rows to the final top-k task.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash, *keys).limit(limit)


def with_salt(df: DataFrame, *keys: str) -> DataFrame:
    """Add `salt`, a hash of the key columns, so partitioning is deterministic across task retries."""
    return df.withColumn("salt", pmod(F.hash(*keys), lit(NUM_SALTS)))


def group_aggregates_per_salt(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each whole group of salted rows and replicate the result for each of its salts.

    Joining back on the keys and `salt` spreads a hot key over up to NUM_SALTS tasks, while a
    small group is never replicated more times than it has rows.
    """
    aggregated = df.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    return aggregated.withColumn("salt", explode("salt"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to salted rows, as a skew-resistant alternative to a window function."""
    return df.join(group_aggregates_per_salt(df, keys, *aggregates), [*keys, "salt"])


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by key for CPU-heavy work; the explicit count stops AQE coalescing by size."""
    return df.repartition(max(get_shuffle_partitions(df), at_least), *keys)


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to `count` - 1; `count` must be positive."""
    return explode(sequence(lit(0), count.cast("int") - 1))


def hash_bucket(num_buckets: Column, *keys: Column | str) -> Column:
    """Hash the key columns to a bucket number from 0 to `num_buckets` - 1."""
    return pmod(xxhash64(*keys), num_buckets).cast("int")


def assign_tiles(
    df: DataFrame, cell_keys: Sequence[str], max_side_size: int
) -> DataFrame:
    """Split each cell into tiles so that every probe-target pair falls in exactly one tile.

    Input rows have `node`, `size` and `probe`, which is false for targets. Each row is replicated
    once per assigned tile, with the TILE_KEY columns added. The total `size` of either side of a
    tile is at most about `max_side_size`. Cells with no probes or no targets are dropped.
    """
    is_probe = col("probe")

    def count_slices(side_filter: Column) -> Column:
        return least(
            ceil(F.sum(when(side_filter, col("size"))) / max_side_size),
            count_if(side_filter),
        )

    slice_counts = [
        count_slices(is_probe).alias("probe_slices"),
        count_slices(~is_probe).alias("target_slices"),
    ]
    with_counts = with_group_aggregates(with_salt(df, "node"), cell_keys, *slice_counts)
    own_slice = hash_bucket(expr("if(probe, probe_slices, target_slices)"), "node")
    return (
        with_counts.filter("probe_slices > 0 AND target_slices > 0")
        .withColumn(
            "other", explode_range(expr("if(probe, target_slices, probe_slices)"))
        )
        .select(
            *df.columns,
            when(is_probe, own_slice).otherwise(col("other")).alias("probe_slice"),
            when(is_probe, col("other")).otherwise(own_slice).alias("target_slice"),
        )
    )
