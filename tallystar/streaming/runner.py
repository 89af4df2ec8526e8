"""Run streaming queries that keep their state in published tables.

Late data is always accepted and duplicates may arrive years apart, so no watermark could bound
Spark's state store. State is kept in published tables instead, and each batch reads only the blocks
it affects. A batch's writes and its batch ID are committed in a single release, so a batch that
Spark replays after a restart is applied exactly once.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession

from tallystar.operators.joins import join_on
from tallystar.operators.sizing import create_local_dataframe
from tallystar.plans.stars import StarTable, get_export_columns
from tallystar.schemas import ORDER_LINES, MissingColumnsError
from tallystar.session import cached
from tallystar.sources.blocks import OrderBlocks
from tallystar.sources.columns import SUSPECT_FILE, validate_batch_columns
from tallystar.sources.scratch import new_folder
from tallystar.sources.store import Store
from tallystar.sources.tables import Source

ApplyBatch = Callable[[DataFrame, Store], None]


def stream_lines(
    spark: SparkSession,
    source: str,
    tables: Sequence[StarTable],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream only the order line columns `tables` need, as Spark cannot prune a batch later."""
    columns = get_export_columns(tables)
    return Source(spark, source).stream(
        ORDER_LINES, *columns, files_per_batch=files_per_batch
    )


def run_stream(
    job_name: str,
    stream_df: DataFrame,
    target: str | None,
    apply_batch: ApplyBatch,
    *,
    cache_batches: bool = False,
) -> Store:
    """Process all data added since the last run with this target, then return the target store.

    A file with a missing column fails the stream before its batch publishes anything. With
    `cache_batches`, column validation also populates the cache, so each batch is read only once.
    """
    spark = stream_df.sparkSession
    target = target or new_folder(spark, job_name)
    schema_errors: list[MissingColumnsError] = []

    def apply_once(batch: DataFrame, batch_id: int | None) -> None:
        store = Store(batch.sparkSession, target)
        progress_marker = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if store.progress.get(job_name) != progress_marker:
            apply_batch(batch, store)
            store.note(job_name, progress_marker)
            store.commit()

    def validate_and_apply(batch: DataFrame, batch_id: int) -> None:
        try:
            with cached(batch) if cache_batches else nullcontext():
                apply_once(validate_batch_columns(batch), batch_id)
        except MissingColumnsError as error:
            schema_errors.append(error)
            raise

    query = (
        stream_df.writeStream.foreachBatch(validate_and_apply)
        .option("checkpointLocation", f"{target}/_checkpoints/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if schema_errors:
            raise schema_errors[0] from None
        raise
    finally:
        query.stop()
    store = Store(spark, target)
    if job_name in store.progress:
        return store
    # No data has arrived yet. Publish empty tables so that downstream readers can find them.
    schema_ddl = ", ".join(map(" ".join, stream_df.drop(SUSPECT_FILE).dtypes))
    apply_once(create_local_dataframe(spark, [], schema_ddl), None)
    return Store(spark, target)


def append_new_rows(
    store: Store,
    name: str,
    df: DataFrame,
    key: Sequence[str],
    blocks: OrderBlocks | None = None,
) -> DataFrame:
    """Append and return the rows of a deduplicated batch whose key is not yet in the table.

    With `blocks`, the table is partitioned by order number and only those blocks are scanned.
    """
    if store.has(name):
        existing = blocks.read(name) if blocks else store.read(name)
        df = join_on(df, existing.select(*key), key, "left_anti", null_safe=True)
    return blocks.append(name, df) if blocks else store.append(name, df)


def append_new_facts(
    store: Store, name: str, table: StarTable, batch: DataFrame
) -> DataFrame:
    """Append the facts not seen in earlier batches to table `name` and return them."""
    facts = table.build(batch).drop("first_line_id")
    return append_new_rows(
        store, name, facts, table.key, OrderBlocks.touched_by(store, batch)
    )


def add_to_totals(
    store: Store, name: str, deltas: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> None:
    """Update a totals table by aggregating its existing rows together with `deltas`."""
    if store.has(name):
        deltas = deltas.union(store.read(name).select(*deltas.columns))
    store.replace(name, deltas.groupBy(*key).agg(*agg_exprs))
