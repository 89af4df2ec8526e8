"""Row filtering that prevents predicate pushdown."""

from pyspark.sql import DataFrame


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter rows by a SQL `condition` on expensive derived columns without recomputing them.

    Spark pushes a regular filter down to the scan by inlining its column expressions, so a filter
    on parsed text re-parses every row for each column reference. Wrapping the condition in a
    generator prevents this pushdown.
    """
    return rows.selectExpr(f"inline(CASE WHEN {condition} THEN array(struct(*)) END)")
