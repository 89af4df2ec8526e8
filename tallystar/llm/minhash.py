"""Detect near-duplicate documents using weighted MinHash over TF-IDF word shingles.

LSH buckets are never expanded into all candidate pairs. Each document is first verified against
its bucket's centre (the most typical document), which resolves a duplicate cluster of any size in
linear time. Only unmatched documents are then verified against the rest, in tiles of bounded size,
so no connection is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.batches import (
    binary_array,
    lengths_to_bounds,
    count_distinct_pairs,
    flatten_bytes,
    list_array,
    combine_chunks,
)
from tallystar.llm.census import (
    GlobalKeyCounts,
    DistributedKeyCounter,
    BlockKeyCounts,
    partition_into_blocks,
)
from tallystar.llm.components import (
    NODE_TYPE,
    connected_components,
    spanning_edges,
    join_representative_results,
)
from tallystar.llm.frames import (
    DOCUMENT_KEY,
    TILE_KEY,
    select_keyed_texts,
    with_salt,
    text_key_columns,
    assign_tiles,
    unpack_rows,
    join_results,
    with_group_aggregates,
)
from tallystar.llm.shingles import WeightedSampler, shingle_hashes
from tallystar.sources.scratch import Workspace, materialize

TILE_SHINGLES = 400_000

_VECTORS = (
    f"node {NODE_TYPE}, fingerprint binary, bands array<long>, size long, total double, unshared double,"
    " shingles binary, weights binary"
)
_ROW_COST_IN_SHINGLES = 256
_BYTES_PER_WORD = 6
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss 1 in 20,000 pairs at the threshold.

    A shingle's weight is (1 + ln tf) * idf ** idf_power, where idf = 1 + ln((1 + N) / (1 + df)).
    A large duplicate cluster inflates the document frequency of its own shingles. With the full
    idf, the few words that differ in each copy would outweigh them and the cluster would go
    undetected. Using the square root prevents this.
    """

    threshold: float = 0.8
    words: int = 5
    idf_power: float = 0.5
    sampler: WeightedSampler = WeightedSampler(bands=25, rows=5)

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and words must be at least 1"
            )

    @property
    def least(self) -> float:
        """The minimum accepted similarity: the threshold minus a floating-point tolerance."""
        return self.threshold - _ROUNDING_MARGIN


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into classes, adding `class_id` and `kept`.

    `class_id` is the smallest id in the connected component, and `kept` is true for that document.
    Two documents are connected if the weighted Jaccard similarity of their shingles meets the
    threshold. Document frequencies are computed over all documents, without truncation.

    Rows with a null id, a null text or no words match nothing and are kept. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are
    separate documents. Existing output columns are overwritten and all others are preserved.
    """
    joined_df = _with_class_representative(docs, similarity, id_column, text_column)
    output_columns = {
        "class_id": coalesce("first", "doc"),
        "kept": col("first").isNull(),
    }
    return unpack_rows(joined_df, output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per class from `near_duplicate_classes`, even if that row is duplicated."""
    representatives_df = _with_class_representative(
        docs, similarity, id_column, text_column
    ).filter("first IS NULL")
    return representatives_df.dropDuplicates(DOCUMENT_KEY).select("row.*")


def _with_class_representative(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return packed rows with `first`, the class representative's id (null for representatives)."""
    texts_df = select_keyed_texts(docs, id_column, text_column)
    with Workspace(docs.sparkSession) as workspace:
        vectors_df = workspace.materialize(
            _build_weighted_vectors(texts_df, similarity)
        )
        edges_df = _link_to_representatives(vectors_df, similarity, workspace)
        duplicates_df = materialize(
            edges_df.select("node.*", col("other.doc").alias("first"))
        )
    return join_results(docs, text_key_columns(id_column, text_column), duplicates_df)


def _build_weighted_vectors(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute shingles, weights and band keys for documents that could have a near-duplicate.

    A document's similarity to any other is at most the fraction of its weight that comes from
    shared shingles, so documents whose fraction is below the threshold can be safely pruned.
    """
    sizes_df = texts_df.select(
        *DOCUMENT_KEY, octet_length("text").alias("bytes")
    ).distinct()
    doc_count, total_bytes = sizes_df.agg(
        count("*"), coalesce(F.sum("bytes"), lit(0))
    ).first()
    counter = DistributedKeyCounter(total_bytes // _BYTES_PER_WORD, key_bytes=6)

    def count_terms(block: pa.Table) -> tuple[np.ndarray, ...]:
        hashes, rows = shingle_hashes(block["text"], similarity.words)
        keys, terms = np.unique(counter.keys(hashes), return_inverse=True)
        return keys, *count_distinct_pairs(rows, terms)

    def count_doc_freqs(block: pa.Table) -> BlockKeyCounts:
        keys, _, terms, _ = count_terms(block)
        return BlockKeyCounts(keys, np.bincount(terms))

    def compute_tf_idf(block: pa.Table, global_counts: GlobalKeyCounts) -> pa.Table:
        keys, rows, terms, term_freqs = count_terms(block)
        doc_freqs = global_counts.totals[terms]
        idf = 1 + np.log((1 + doc_count) / (1 + doc_freqs))
        weights = (1 + np.log(term_freqs)) * idf**similarity.idf_power
        return _build_vector_table(
            block,
            rows,
            keys[terms],
            weights.astype(np.float32),
            doc_freqs == 1,
            similarity,
        )

    sanitized_df = texts_df.withColumn("text", make_valid_utf8("text"))
    return counter.run(
        partition_into_blocks(sanitized_df, total_bytes, *DOCUMENT_KEY),
        count_doc_freqs,
        compute_tf_idf,
        _VECTORS,
    )


def _build_vector_table(
    block: pa.Table,
    rows: np.ndarray,
    shingles: np.ndarray,
    weights: np.ndarray,
    is_unshared: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Table:
    total_weight = np.bincount(rows, weights, len(block)).astype(float)
    unshared_weight = np.bincount(rows, weights * is_unshared, len(block)).astype(float)
    is_candidate = (total_weight > 0) & (
        total_weight - unshared_weight >= similarity.least * total_weight
    )
    shingles, weights = shingles[is_candidate[rows]], weights[is_candidate[rows]]
    sizes = np.bincount(rows, minlength=len(block))[is_candidate]
    bounds = lengths_to_bounds(sizes)
    vectors = [
        (shingles[start:end], weights[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    digests = [blake2b(b"".join(vector), digest_size=16).digest() for vector in vectors]
    vectors_by_digest = dict(zip(digests, vectors))
    band_keys = {
        digest: similarity.sampler.band_keys(*vector)
        for digest, vector in vectors_by_digest.items()
    }
    bands = np.array([band_keys[digest] for digest in digests], np.int64).ravel()
    nodes = pa.StructArray.from_arrays(
        [combine_chunks(block[name]) for name in DOCUMENT_KEY], DOCUMENT_KEY
    )
    return pa.table(
        {
            "node": nodes.filter(is_candidate),
            "fingerprint": pa.array(digests, pa.binary()),
            "bands": list_array(
                bands, np.arange(len(bounds)) * similarity.sampler.bands
            ),
            "size": sizes + _ROW_COST_IN_SHINGLES,
            "total": total_weight[is_candidate],
            "unshared": unshared_weight[is_candidate],
            "shingles": binary_array(shingles, bounds),
            "weights": binary_array(weights, bounds),
        }
    )


def _link_to_representatives(
    vectors_df: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return an edge from each document to its class representative, excluding self-loops."""
    summaries_df = with_salt(vectors_df.drop("shingles", "weights"), "node")
    with_original_df = with_group_aggregates(
        summaries_df, ["fingerprint"], F.min("node").alias("original")
    )
    with_original_df = workspace.materialize(with_original_df)
    cells_df = workspace.materialize(
        _assign_cells(with_original_df.filter("node = original"))
    )
    centre_edges_df = _verified(
        _centre_member_candidates(cells_df), vectors_df, similarity
    )
    classes_df = connected_components(centre_edges_df, workspace)
    unmatched_df = _unmatched_member_candidates(cells_df, classes_df, similarity)
    classes_df = connected_components(
        classes_df.union(_verified(unmatched_df, vectors_df, similarity)), workspace
    )
    joined_df = join_representative_results(with_original_df, classes_df)
    return joined_df.selectExpr("node", "coalesce(other, original) AS other").filter(
        "node != other"
    )


def _assign_cells(originals_df: DataFrame) -> DataFrame:
    """Pair each document with the centres of its LSH buckets.

    A centre is the bucket's document with the smallest fraction of unshared weight, and a cell is
    the set of documents with the same centre. Most bands of a large cluster share a centre, so
    they collapse into one cell and are verified only once.
    """
    summary_columns = ["node", "size", "total", "unshared"]
    bands_df = with_salt(
        originals_df.select(*summary_columns, explode("bands").alias("band")), "node"
    )
    centre = F.min(struct(col("unshared") / col("total"), "node"))["node"]
    with_centre_df = with_group_aggregates(bands_df, ["band"], centre.alias("centre"))
    return (
        with_centre_df.filter("node != centre")
        .select("centre", *summary_columns)
        .distinct()
    )


def _centre_member_candidates(cells_df: DataFrame) -> DataFrame:
    members_df = cells_df.selectExpr("centre", "node", "size", "false AS probe")
    centres_df = cells_df.selectExpr(
        "centre", "centre AS node", "1L AS size", "true AS probe"
    ).distinct()
    return members_df.union(centres_df).withColumn("class", xxhash64("node"))


def _unmatched_member_candidates(
    cells_df: DataFrame, classes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members outside their centre's class as probes, and all members as targets.

    The other document in a pair always adds its own unshared weight to the union. A member is
    pruned if it misses the threshold even with the smallest unshared weight in the cell.
    """
    nodes_df = cells_df.unionByName(
        cells_df.selectExpr("centre", "centre AS node").distinct(),
        allowMissingColumns=True,
    )
    with_class_df = nodes_df.join(classes_df, "node", "left")
    with_class_df = with_class_df.withColumn(
        "class", xxhash64(coalesce("other", "node"))
    )
    member_class = when(col("node") != col("centre"), col("class"))
    with_stats_df = with_group_aggregates(
        with_salt(with_class_df, "node"),
        ["centre"],
        F.max(when(col("node") == col("centre"), col("class"))).alias("centre_class"),
        (F.min(member_class) != F.max(member_class)).alias("divided"),
        F.min("unshared").alias("least_unshared"),
    )
    upper_bound = expr("(total - unshared) / (total + least_unshared)")
    probe_flags = expr(
        "explode(if(class = centre_class, array(false), array(false, true)))"
    )
    candidates_df = with_stats_df.filter(
        col("divided") & (upper_bound >= similarity.least)
    )
    return candidates_df.select(
        "centre", "node", "size", "class", probe_flags.alias("probe")
    )


def _verified(
    candidates_df: DataFrame, vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning edges that connect all similar probes and targets within each cell."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("probe")
        src, dst = spanning_edges(
            tile["class"].to_numpy(), _iter_similar_targets(tile, similarity.least)
        )
        return pa.table(
            {"node": tile["node"].take(src), "other": tile["node"].take(dst)}
        )

    tiles_df = assign_tiles(candidates_df, ["centre"], TILE_SHINGLES)
    joined_df = tiles_df.join(vectors_df.select("node", "shingles", "weights"), "node")
    return joined_df.groupBy("centre", *TILE_KEY).applyInArrow(
        verify_tile, f"node {NODE_TYPE}, other {NODE_TYPE}"
    )


def _iter_similar_targets(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets whose weighted Jaccard similarity meets `threshold`.

    Both are given as row indices. Target rows must precede probe rows in the tile.
    """
    packed_shingles, byte_bounds = flatten_bytes(tile["shingles"])
    vocabulary, terms = np.unique(packed_shingles.view(np.uint64), return_inverse=True)
    weights = flatten_bytes(tile["weights"])[0].view(np.float32)
    bounds = byte_bounds // 8
    totals = np.add.reduceat(weights, bounds[:-1], dtype=np.float64)
    target_count = len(tile) - int(tile["probe"].to_numpy().sum())
    target_terms = terms[: bounds[target_count]]
    target_weights = weights[: bounds[target_count]]
    probe_weights = np.zeros(len(vocabulary), np.float32)
    for probe in range(target_count, len(tile)):
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        probe_weights[terms[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(probe_weights[target_terms], target_weights)
        overlap = np.add.reduceat(min_weights, bounds[:target_count], dtype=np.float64)
        probe_weights[terms[probe_slice]] = 0
        yield probe, np.flatnonzero(
            overlap >= threshold * (totals[probe] + totals[:target_count] - overlap)
        )
