"""Deduplication and upserts by key, using an ordering column to select the row to keep.

These use aggregations rather than window functions to handle skew: with partial aggregation, even
a hot key shuffles only one row per task. Values in the ordering column must be unique.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str] = (),
    order_col: str = "line_id",
) -> DataFrame:
    """Return the first row's `value_cols` and `first_line_id` for each key, including null keys."""
    agg_exprs = [expr(f"min_by({col}, {order_col}) AS {col}") for col in value_cols]
    return df.groupBy(*key_cols).agg(
        *agg_exprs, expr(f"min({order_col}) AS first_line_id")
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = "first_line_id",
) -> DataFrame:
    """Return the last row's `value_cols` for each key, including null keys."""
    agg_exprs = [expr(f"max_by({col}, {order_col}) AS {col}") for col in value_cols]
    return df.groupBy(*key_cols).agg(*agg_exprs)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    order_col: str = "first_line_id",
) -> DataFrame:
    """Upsert `incoming` rows into `existing`, ordered by `order_col`.

    The last write per key wins, and existing rows with no incoming match are preserved. A single
    shuffle both deduplicates the incoming rows and merges them.
    """
    combined = incoming.select(*existing.columns, order_col).unionByName(
        existing, allowMissingColumns=True
    )
    agg_exprs = [
        expr(
            f"if(count({order_col}) > 0, max_by({col}, {order_col}), first({col})) AS {col}"
        )
        for col in existing.columns
        if col not in key_cols
    ]
    return combined.groupBy(*key_cols).agg(*agg_exprs).select(*existing.columns)
