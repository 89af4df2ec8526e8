"""Pack documents into fixed-capacity training sequences, splitting only oversized documents."""

from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tallystar.llm.batches import (
    binary_array,
    lengths_to_bounds,
    parent_indices,
    run_bounds,
    text_batch_slices,
)
from tallystar.llm.bin_search import pack_lengths
from tallystar.llm.frames import quoted_col, hash_bucket, get_shuffle_partitions
from tallystar.llm.tokens import BATCH_BYTES, get_word_encoder
from tallystar.session import add_package_to_worker_path
from tallystar.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split it every `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian 32-bit). A null
    or empty text produces one piece containing only `end_id`. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], BATCH_BYTES):
                token_ids, bounds = get_word_encoder(tokenizer_broadcast.value).encode(
                    batch["text"][row_slice]
                )
                ids_with_eos = np.insert(token_ids, bounds[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(bounds) + 1,
                    capacity,
                )

    texts_df = docs.select(
        quoted_col(id_column).cast("long"), quoted_col(text_column).cast("string")
    )
    return texts_df.toDF("doc_id", "text").mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, *, group_size: int = 16_384
) -> DataFrame:
    """Bin-pack rows into sequences by `length`, adding `sequence_id` and `offset`.

    Rows are distributed evenly into groups of about `group_size`, regardless of their keys, and
    each group is packed using best fit and swaps. All groups have the same length distribution, so
    packing them independently costs about one partially filled sequence per group. Offsets start
    at 0 and leave no gaps.

    Preserves all rows and columns, but overwrites existing `sequence_id` and `offset` columns. A
    null length is treated as 0; a negative length or one above `capacity` raises an error.
    """
    add_package_to_worker_path(pieces_df.sparkSession)
    input_df = pieces_df.drop("sequence_id", "offset")
    # Materialize the nondeterministic row ids before use so a task retry cannot change them.
    indexed_df = materialize(
        input_df.select(
            monotonically_increasing_id().alias("number"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            struct("*").alias("row"),
        )
    )
    group_count = max(1, ceil(indexed_df.count() / group_size))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        id_order = np.argsort(group["number"].to_numpy())
        lengths = group["length"].to_numpy()[id_order]
        if lengths.min() < 0 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        bins = pack_lengths(lengths, capacity)
        bin_order = np.argsort(bins, kind="stable")
        bin_bounds = run_bounds(bins[bin_order])
        offsets = lengths_to_bounds(lengths[bin_order])
        # Restore the assignments to input order; reordering the rows would copy all their token ids.
        input_order = np.argsort(id_order[bin_order])
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": (bins[bin_order] * group_count + key[0].as_py())[
                    input_order
                ],
                "offset": (
                    offsets[:-1] - offsets[bin_bounds[parent_indices(bin_bounds)]]
                )[input_order],
            }
        )

    grouped_df = indexed_df.withColumn("group", hash_bucket(lit(group_count), "number"))
    # Assign groups round-robin: hash partitioning so few keys would skew the load across tasks.
    grouped_df = grouped_df.repartitionById(
        min(group_count, get_shuffle_partitions(grouped_df)), "group"
    )
    schema = (
        StructType([indexed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = grouped_df.groupBy("group").applyInArrow(pack_group, schema)
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
    doc_indices = parent_indices(piece_bounds)
    piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": binary_array(token_ids, lengths_to_bounds(piece_lengths)),
        }
    )
