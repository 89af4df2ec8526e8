"""Ranking and numbering rows without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallystar.operators.joins import join_on
from tallystar.operators.sizing import is_small, materialize_if_large
from tallystar.sources.scratch import materialize

_PAGE_ROWS = 10_000


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `output_col`.

    Spark applies the limit in every task, so large groups are pruned before the shuffle.
    """
    window = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(output_col, row_number().over(window)).filter(
        col(output_col) <= limit
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. `order_by` must have no ties.

    Only small inputs are numbered with a window function. Larger ones are range partitioned and
    numbered per partition, then offset by the row counts of the preceding partitions.
    """
    df = materialize_if_large(df)
    if is_small(df):
        window = Window.partitionBy(*group).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window).cast("bigint"))

    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group).orderBy("_range")
    offsets = (
        partitioned.groupBy(*group, "_range")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group,
            "_range",
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    with_offsets = join_on(
        partitioned, materialize_if_large(offsets), [*group, "_range"], null_safe=True
    )
    return with_offsets.selectExpr(*df.columns, f"_serial + _shift AS {output_col}")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of `value_col` as `output_col`. `order_by` must have no ties.

    Rows are summed within fixed-size pages, so only the page totals go through a single task.
    """
    paged = with_row_number(df, order_by, "_position")
    paged = paged.withColumn("_page", expr(f"_position div {_PAGE_ROWS}"))
    page_totals = paged.groupBy("_page").agg(F.sum(value_col).alias("_own"))
    page_offset = F.sum("_own").over(Window.orderBy("_page")) - col("_own")
    page_running_total = F.sum(value_col).over(
        Window.partitionBy("_page").orderBy("_position")
    )
    with_offsets = paged.join(
        page_totals.select("_page", page_offset.alias("_before")), "_page"
    )
    return with_offsets.select(
        *df.columns, (col("_before") + page_running_total).alias(output_col)
    )
