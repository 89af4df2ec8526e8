"""Helpers for validating vector columns, sizing blocks and converting vectors to NumPy."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, count, forall, lit

from tallystar.llm.batches import flatten_lists

BLOCK_COMPONENTS = 1 << 21


def is_finite(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite components."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return vector.isNotNull() & all_finite


def squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def matrix_shape(df: DataFrame, vector: Column) -> tuple[int, int]:
    """Return the row count and the maximum vector length."""
    row_count, width = df.agg(count("*"), F.max(array_size(vector))).first()
    return row_count, width or 0


def choose_block_rows(rows_per_task: float, width: int, min_rows: int) -> int:
    """Return vectors per block: the larger of `rows_per_task` and `min_rows`, capped by memory.

    Each vector is replicated to every block on the other side, so larger blocks mean fewer copies.
    """
    return max(
        1, min(max(ceil(rows_per_task), min_rows), BLOCK_COMPONENTS // max(width, 1))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector or `min_width` if that is larger."""
    values, bounds = flatten_lists(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
