"""Exact top-k inner product search, using a pivot table to prune candidates.

For any pivot p the triangle inequality gives |q - x| >= | |q - p| - |x - p| |. The largest of
these lower bounds gives an upper bound on the score, since 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
Candidates are scored in descending bound order until none can enter the top k (Micó, Oncina
and Vidal, 1994). The more clustered the vectors are, the more candidates are pruned.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    transform,
    xxhash64,
)

from tallystar.llm.frames import (
    quoted_col,
    repartition_for_compute,
    explode_range,
    hash_bucket,
    get_shuffle_partitions,
)
from tallystar.llm.vectors import (
    choose_block_rows,
    matrix_shape,
    is_finite,
    to_matrix,
    squared_norm,
)
from tallystar.session import add_package_to_worker_path

_TILE_KEY = ["query_block", "candidate_block"]
_MATCH_SCHEMA = "query_id long, version long, vec_id long, score long"
_LEAST_QUERY_ROWS = 1024
_LEAST_CANDIDATE_ROWS = 4096
_MAX_SQUARED_NORM = 9e18
_ROUNDING_MARGIN = 1e-9


class PivotTable:
    """Index of integer vectors and their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self.ids, self.vectors = ids, vectors
        self.scored = 0
        points = vectors.astype(np.float64)
        self._squared_norms = np.square(points).sum(axis=1)
        pivot_indices, distances = [], []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(pivots, len(points))):
            pivot_indices.append(min_distances.argmax())
            distances.append(np.linalg.norm(points - points[pivot_indices[-1]], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices]
        self._distances = np.array(distances)

    def score_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with the query."""
        point = query.astype(np.float64)
        pivot_distances = np.linalg.norm(self._pivots - point, axis=1)
        distance_bounds = np.abs(self._distances - pivot_distances[:, None]).max(axis=0)
        squared_norm_sums = self._squared_norms + point @ point
        return (
            squared_norm_sums - np.square(distance_bounds)
        ) / 2 + _ROUNDING_MARGIN * squared_norm_sums.max()

    def top(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores, excluding `query_id`. Ties go to the smaller id."""
        upper_bounds = self.score_bounds(query)
        pending = np.argsort(-upper_bounds)
        pending = pending[self.ids[pending] != query_id]
        ids = scores = np.empty(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            self.scored += len(batch)
            batch_scores = self.vectors[batch] @ query
            eligible = batch_scores >= scores[-1] if len(scores) == k else slice(None)
            ids = np.append(ids, self.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
            batch_size *= 2
        return ids, scores


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: int = 1024,
    pivots: int = 32,
    query_block_rows: int | None = None,
    candidate_block_rows: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top-k candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Each component x is quantized to floor(scale * x), so scores are exact integers. Ties go to the
    smaller id, and a query never matches its own id. Both sides are hash-partitioned into blocks
    and each task searches one candidate block for one query block, so neither side is broadcast.
    Unless specified, block sizes scale with the input as far as memory allows.

    Rows are skipped if their id or vector is null, a component is null or non-finite, or the norm
    is large enough for scores to overflow 64 bits. Vectors with fewer dimensions are zero-padded.
    Duplicate candidates take one rank per row. Duplicate queries are deduplicated, and different
    vectors with the same id are ranked separately. Other columns are ignored.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be at least 1")
    add_package_to_worker_path(queries.sparkSession)
    query_vectors_df = _quantize_vectors(
        queries, quoted_col(id_column), quoted_col(vector_column), scale
    )
    candidate_vectors_df = _quantize_vectors(
        candidates, quoted_col(id_column), quoted_col(vector_column), scale
    )
    query_count, query_width = matrix_shape(queries, quoted_col(vector_column))
    candidate_count, candidate_width = matrix_shape(
        candidates, quoted_col(vector_column)
    )
    query_rows, candidate_rows = tile_shape(
        query_count * candidate_count,
        max(query_width, candidate_width),
        get_shuffle_partitions(query_vectors_df),
    )
    query_blocks = max(1, ceil(query_count / (query_block_rows or query_rows)))
    candidate_blocks = max(
        1, ceil(candidate_count / (candidate_block_rows or candidate_rows))
    )
    query_vectors_df = query_vectors_df.withColumns(
        {
            "is_query": lit(True),
            "query_block": hash_bucket(lit(query_blocks), "id", "version"),
        }
    ).withColumn("candidate_block", explode_range(lit(candidate_blocks)))
    candidate_vectors_df = candidate_vectors_df.withColumns(
        {
            "is_query": lit(False),
            "candidate_block": hash_bucket(lit(candidate_blocks), "id", "version"),
        }
    ).withColumn("query_block", explode_range(lit(query_blocks)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, pivots)

    tiles_df = repartition_for_compute(
        query_vectors_df.unionByName(candidate_vectors_df),
        *_TILE_KEY,
        at_least=candidate_blocks,
    )
    matches_df = tiles_df.groupBy(*_TILE_KEY).applyInArrow(search, _MATCH_SCHEMA)
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = matches_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def tile_shape(pairs: int, width: int, tasks: int) -> tuple[int, int]:
    """Return the query and candidate row counts per tile. Square tiles minimize row replication."""
    side_length = sqrt(pairs / tasks)
    return (
        choose_block_rows(side_length, width, _LEAST_QUERY_ROWS),
        choose_block_rows(side_length, width, _LEAST_CANDIDATE_ROWS),
    )


def _quantize_vectors(
    df: DataFrame, row_id: Column, vector: Column, scale: int
) -> DataFrame:
    """Quantize and deduplicate valid rows into `id`, `vector`, `copies` and `version` (vector hash)."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = (
        row_id.isNotNull()
        & is_finite(vector)
        & (squared_norm(scaled) < _MAX_SQUARED_NORM)
    )
    quantized = transform(scaled, lambda x: floor(x))
    return (
        df.filter(is_valid)
        .select(row_id.cast("long").alias("id"), quantized.alias("vector"))
        .groupBy("id", "vector")
        .agg(count("*").alias("copies"))
        .withColumn("version", xxhash64("vector"))
    )


def _search_tile(tile: pa.Table, k: int, pivots: int) -> pa.Table:
    vectors = to_matrix(tile["vector"])
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    candidate_indices = np.flatnonzero(~is_query)
    candidate_indices = np.repeat(
        candidate_indices, np.minimum(tile["copies"].to_numpy()[candidate_indices], k)
    )
    matches = [np.empty((3, 0), np.int64)]
    if len(candidate_indices):
        pivot_table = PivotTable(
            ids[candidate_indices], vectors[candidate_indices], pivots
        )
        for query_index in np.flatnonzero(is_query):
            top_ids, scores = pivot_table.top(vectors[query_index], k, ids[query_index])
            matches.append(
                np.array([np.full(len(top_ids), query_index), top_ids, scores])
            )
    query_indices, top_ids, scores = np.concatenate(matches, axis=1)
    versions = tile["version"].take(query_indices)
    return pa.table(
        {
            "query_id": ids[query_indices],
            "version": versions,
            "vec_id": top_ids,
            "score": scores,
        }
    )
