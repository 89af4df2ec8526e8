"""Near-duplicate embeddings: candidates from product quantisation, verified by exact cosine."""

from collections.abc import Iterator
from itertools import product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    bool_or,
    coalesce,
    count,
    expr,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tallystar.llm.batches import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
)
from tallystar.llm.components import (
    NODE_TYPE,
    connected_components,
    spanning_edges,
    join_representative_results,
)
from tallystar.llm.frames import (
    TILE_KEY,
    bounded_sample,
    quoted_col,
    repartition_for_compute,
    document_key_columns,
    with_salt,
    get_shuffle_partitions,
    assign_tiles,
    unpack_rows,
    join_results,
    with_group_aggregates,
)
from tallystar.llm.quantizer import ProductQuantizer
from tallystar.llm.vectors import (
    choose_block_rows,
    matrix_shape,
    is_finite,
    to_matrix,
    squared_norm,
)
from tallystar.session import add_package_to_worker_path
from tallystar.sources.scratch import Workspace, materialize

TILE_ROWS = 1024

_CELL = ["label", "width", "list"]
_ORDER = ["node.doc", "node.version"]
_INDEXED = "struct<list: long, code: binary, error: float, probes: array<long>>"
_FINDINGS = f"node {NODE_TYPE}, other {NODE_TYPE}, links long"
_SAMPLED_ROWS_PER_LIST = 8
_ROUNDING_MARGIN = 1e-2


def near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    probe_sigmas: float = 4.0,
    max_training_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link same-label vectors with cosine similarity >= `threshold`; flag one per component to keep.

    Adds `n_links` (the number of other rows matched directly), `component_id` (the smallest id in
    the connected component) and `kept` (whether that is the row's own id). Existing columns with
    these names are overwritten and all others are preserved.

    The index is trained on at most `max_training_rows` vectors and then populated with all vectors.
    There are no false positives, and pruning by quantised codes never drops a true match. A match
    is missed only if its inverted list is not probed: a near-duplicate differs along any one
    direction by about radius / sqrt(dimensions), and all lists within `probe_sigmas` times that
    are probed. The search is exact when `probe_sigmas` >= sqrt(dimensions).

    A row has no matches if its id, label or vector is null, or the vector is zero or contains a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows match
    each other, and different vectors that share an id are evaluated separately.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    add_package_to_worker_path(embeddings.sparkSession)
    label = quoted_col(label_column)
    vector = quoted_col(vector_column)
    keys = document_key_columns(quoted_col(id_column), label, vector)
    is_valid = label.isNotNull() & is_finite(vector) & (squared_norm(vector) > 0)
    vectors = embeddings.filter(is_valid & quoted_col(id_column).isNotNull()).select(
        struct(*keys).alias("node"), label.alias("label"), vector.alias("vector")
    )
    with Workspace(embeddings.sparkSession) as workspace:
        members = workspace.materialize(_map_to_representatives(vectors))
        representatives = workspace.materialize(_deduplicate_vectors(vectors))
        num_vectors, dimensions = matrix_shape(representatives, F.col("vector"))
        index = _fit_index(representatives, num_vectors, max_training_rows)
        entries = workspace.materialize(
            _assign_index_entries(representatives, index, threshold, probe_sigmas)
        )
        side = choose_block_rows(
            num_vectors / get_shuffle_partitions(entries), dimensions, TILE_ROWS
        )
        matches = workspace.materialize(
            _find_similar_pairs(representatives, entries, index, threshold, side)
        )
        edges = matches.filter("other IS NOT NULL").select("node", "other")
        results = materialize(
            _propagate_to_duplicates(
                members, matches, connected_components(edges, workspace)
            )
        )
    component = coalesce("component", "doc")
    return unpack_rows(
        join_results(embeddings, keys, results),
        {
            "n_links": coalesce("links", lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(F.col("doc")),
        },
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors per label, keeping the smallest `node` and the number of `copies`."""
    aggregates = [F.min("node").alias("node"), count("*").alias("copies")]
    return vectors.groupBy("label", "vector").agg(*aggregates)


def _map_to_representatives(vectors: DataFrame) -> DataFrame:
    """Map each node to its representative (`original`) and number of `copies`.

    Rows are grouped by a 128-bit fingerprint instead of the full vector.
    """
    fingerprint = struct(
        "node.version", xxhash64(lit("second half"), "vector", "label")
    )
    nodes = with_salt(vectors.select("node", fingerprint.alias("fingerprint")), "node")
    aggregates = [F.min("node").alias("original"), count("*").alias("copies")]
    return (
        with_group_aggregates(nodes, ["fingerprint"], *aggregates)
        .distinct()
        .drop("fingerprint")
    )


def _fit_index(
    representatives: DataFrame, num_vectors: int, max_training_rows: int
) -> Broadcast:
    """Fit and broadcast a quantiser with about sqrt(n) / 2 lists for the median sample dimension."""
    sample = bounded_sample(representatives, max_training_rows, "node").toArrow()[
        "vector"
    ]
    points = np.ones((1, 1))
    if len(sample):
        lengths = pc.list_value_length(sample).to_numpy()
        points = _normalize_rows(
            sample.filter(lengths == np.sort(lengths)[len(lengths) // 2])
        )
    num_lists = ceil(min(sqrt(num_vectors) / 2, len(points) / _SAMPLED_ROWS_PER_LIST))
    quantizer = ProductQuantizer.fit(points, max(num_lists, 1))
    return representatives.sparkSession.sparkContext.broadcast(quantizer)


def _cosine_to_distance(threshold: float) -> float:
    """Return an upper bound on the distance between unit vectors that meet the cosine threshold."""
    return sqrt(2 - 2 * threshold) + _ROUNDING_MARGIN


def _assign_index_entries(
    representatives: DataFrame, index: Broadcast, threshold: float, probe_sigmas: float
) -> DataFrame:
    """Compute each node's index `entry`, including the inverted lists that it probes."""

    @arrow_udf(_INDEXED)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probe_radius = _cosine_to_distance(threshold) * min(
            1, probe_sigmas / sqrt(index.value.centroids.shape[1])
        )
        for vectors in batches:
            for start in range(0, len(vectors), TILE_ROWS):
                yield _encode_index_entries(
                    index.value,
                    _normalize_rows(vectors[start : start + TILE_ROWS]),
                    probe_radius,
                )

    width = size("vector").alias("width")
    entry = encode_batches("vector").alias("entry")
    return representatives.select("node", "label", width, entry)


def _find_similar_pairs(
    representatives: DataFrame,
    entries: DataFrame,
    index: Broadcast,
    threshold: float,
    side: int,
) -> DataFrame:
    """Return, per tile, each node's match count (`links`) and spanning edges (`node`, `other`).

    Tiles are assigned before the vectors are joined in, so replicated vectors are shuffled only
    once, and a vector that is both a probe and a target of a tile is sent to it only once.
    """
    step = TILE_ROWS

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, index.value, threshold, step)

    entry = F.col("entry")
    exploded_lists = posexplode(array_prepend(entry["probes"], entry["list"])).alias(
        "visit", "list"
    )
    cell_members = entries.select("*", exploded_lists).selectExpr(
        "node", *_CELL, "visit > 0 AS probe", "1 AS size"
    )
    role_flags = [
        bool_or("probe").alias("probe"),
        bool_or(~F.col("probe")).alias("target"),
    ]
    assignments = (
        assign_tiles(cell_members, _CELL, side)
        .repartition("node")
        .groupBy("node", *_CELL, *TILE_KEY)
    )
    tiles = (
        assignments.agg(*role_flags)
        .join(entries.select("node", "entry").hint("merge"), "node")
        .join(representatives.select("node", "vector", "copies").hint("merge"), "node")
        .selectExpr("*", "list != entry.list AS guest", "entry.code", "entry.error")
        .drop("entry")
    )
    return (
        repartition_for_compute(tiles, *_CELL, *TILE_KEY)
        .groupBy(*_CELL, *TILE_KEY)
        .applyInArrow(search, _FINDINGS)
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode_index_entries(
    index: ProductQuantizer, unit_vectors: np.ndarray, probe_radius: float
) -> pa.Array:
    """Encode unit vectors as index entries.

    A pair spanning two lists only needs to be found from one side, so no vector probes a
    lower-numbered list than its own.
    """
    list_ids, codes, errors = index.encode(unit_vectors)
    probe_mask = index.probes(unit_vectors, probe_radius) & (
        np.arange(len(index.centroids)) >= list_ids[:, None]
    )
    fields = {
        "list": list_ids,
        "code": binary_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]),
        "error": errors,
        "probes": list_array(
            np.nonzero(probe_mask)[1], lengths_to_bounds(probe_mask.sum(axis=1))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_match_blocks(
    tile: pa.Table, index: ProductQuantizer, threshold: float, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of up to `step` probes and `step` targets, with a mask of the matching pairs.

    Each pair is compared once: by the probe from the lower-numbered list (`guest`), or by the
    earlier row if both are in the same list.
    """
    all_probes, all_targets = (
        np.flatnonzero(tile[role]) for role in ("probe", "target")
    )
    is_cross_list = tile["guest"].to_numpy()
    errors = tile["error"].to_numpy()
    unit_vectors = _normalize_rows(tile["vector"])
    codes = flatten_bytes(tile["code"])[0].reshape(len(tile), -1)
    for row, col in product(
        range(0, len(all_probes), step), range(0, len(all_targets), step)
    ):
        probes = all_probes[row : row + step]
        targets = all_targets[col : col + step]
        candidates = (probes[:, None] < targets) | is_cross_list[probes, None]
        if candidates.any():
            approx_distances = index.distances(
                unit_vectors[probes], tile["list"][0].as_py(), codes[targets]
            )
            # By the triangle inequality, a distance is off by at most the quantisation error.
            candidates &= (
                approx_distances <= _cosine_to_distance(threshold) + errors[targets]
            )
            row_mask = candidates.any(axis=1)
            col_mask = candidates.any(axis=0)
            probes = probes[row_mask]
            targets = targets[col_mask]
            candidates = candidates[row_mask][:, col_mask]
            yield probes, targets, candidates & (
                unit_vectors[probes] @ unit_vectors[targets].T >= threshold
            )


def _search_tile(
    tile: pa.Table, index: ProductQuantizer, threshold: float, step: int
) -> pa.Table:
    tile = tile.take(
        pc.sort_indices(tile.flatten(), [(name, "ascending") for name in _ORDER])
    )
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)

    def count_and_yield_matches() -> Iterator[tuple[int, np.ndarray]]:
        for probes, targets, match_mask in _iter_match_blocks(
            tile, index, threshold, step
        ):
            match_counts[probes] += match_mask @ copies[targets]
            match_counts[targets] += copies[probes] @ match_mask
            yield from (
                (probe, targets[row])
                for probe, row in zip(probes, match_mask)
                if row.any()
            )

    nodes, neighbours = spanning_edges(np.arange(len(tile)), count_and_yield_matches())
    matched_rows = np.flatnonzero(match_counts)
    return pa.table(
        {
            "node": tile["node"].take(np.r_[nodes, matched_rows]),
            "other": tile["node"].take(
                pa.array([*neighbours, *[None] * len(matched_rows)], pa.int64())
            ),
            "links": np.r_[np.zeros_like(nodes), match_counts[matched_rows]],
        }
    )


def _propagate_to_duplicates(
    members: DataFrame, matches: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each representative's match count and component to all its exact duplicates."""
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    return join_representative_results(
        members, match_counts.join(components, "node", "left")
    ).select(
        "node.*",
        expr("coalesce(links, 0) + copies - 1").alias("links"),
        coalesce("other.doc", "original.doc").alias("component"),
    )
