"""Deduplicate multi-line chunks of text using only built-in Spark functions.

Chunk boundaries are the local minima of a rolling hash over the line hashes. Each boundary depends
only on nearby lines, so a passage is chunked the same way wherever it appears. Boundaries are never
adjacent, so chunks span multiple lines (Bjørner, Blass and Gurevich, "Content-dependent
chunking for differential compression, the local maximum approach", 2010).

Ties between minima go to the first. A run of equal hashes, as produced by identical lines, has no
interior minimum, so it is split at fixed intervals from the start of the run.
"""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallystar.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    let,
    with_salt,
    text_key_columns,
    group_aggregates_per_salt,
    unpack_rows,
    join_results,
    with_group_aggregates,
)
from tallystar.sources.scratch import Workspace, materialize

_MODULUS = 2**31 - 1
_BASE = 1_103_515_245


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    window: int = 2,
    radius: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove line chunks that are byte-for-byte duplicates of an earlier chunk in the corpus.

    The rolling hash covers `window` lines, and a boundary is the minimum within `radius` hashes on
    either side. Chunks therefore average 2 * radius + 1 lines, or radius + 1 within a run of
    identical lines. Chunks are ordered by document id, then by position in the text. Single-line
    texts, blank chunks and duplicate lines that share a chunk with new lines are never removed.

    Returns every row with its deduplicated text, `n_chunks_removed` and `n_lines_removed`. Existing
    columns with these names are overwritten and all others are preserved. Null or empty texts and
    rows with a null id are unchanged. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash. Texts are never truncated.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be at least 1")
    texts_df = select_keyed_texts(docs, id_column, text_column)
    indexed_chunks = posexplode(split_line_chunks(col("text"), window, radius)).alias(
        "number", "body"
    )
    chunks_df = texts_df.select(*DOCUMENT_KEY, indexed_chunks)
    chunks_df = chunks_df.filter(col("body").contains("\n") & col("body").rlike(r"\S"))
    with Workspace(docs.sparkSession) as workspace:
        duplicates_df = materialize(
            _find_duplicate_chunks(
                workspace.materialize(_find_duplicate_candidates(chunks_df))
            )
        )
    joined_df = join_results(
        docs, text_key_columns(id_column, text_column), duplicates_df
    )
    text = col("row")[text_column]
    removed_indices = col("removed")
    deduped_text = let(
        split_line_chunks(text, window, radius),
        lambda chunks: _join_remaining_chunks(chunks, removed_indices),
    )
    return unpack_rows(
        joined_df,
        {
            text_column: when(removed_indices.isNull(), text).otherwise(deduped_text),
            "n_chunks_removed": coalesce(array_size(removed_indices), lit(0)).cast(
                "long"
            ),
            "n_lines_removed": coalesce("lines", lit(0)),
        },
    )


def split_line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split a text into an array of chunks. Joining them with newlines restores the text."""

    def slice_chunks(lines: Column, ends: Column) -> Column:
        def build_chunk(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return array_join(F.slice(lines, start + 1, end - start), "\n")

        return transform(ends, build_chunk)

    def chunk_lines(lines: Column) -> Column:
        line_hashes = transform(lines, lambda line: pmod(xxhash64(line), lit(_MODULUS)))
        rolling_hashes = let(
            line_hashes, lambda values: _rolling_hashes(values, window)
        )
        ends = let(rolling_hashes, lambda values: _chunk_ends(values, radius))
        return let(ends, lambda values: slice_chunks(lines, values))

    return let(split(text, "\n"), chunk_lines)


def chunk_hash(body: Column) -> Column:
    return xxhash64(body)


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute a polynomial rolling hash over the `window` lines ending at each line."""

    def compute_term(index: Column, lag: int) -> Column:
        value = coalesce(get(line_hashes, index - lag), lit(0))
        return value * pow(_BASE, lag, _MODULUS) % _MODULUS

    return transform(
        line_hashes,
        lambda _, index: reduce(
            add, (compute_term(index, lag) for lag in range(window))
        )
        % _MODULUS,
    )


def _chunk_ends(hashes: Column, radius: int) -> Column:
    """Return the exclusive end line index of each chunk."""
    line_count = size(hashes)
    boundaries = sort_array(
        concat(_local_minima(hashes, radius), _boundaries_in_equal_runs(hashes, radius))
    )
    ends = F.filter(
        transform(boundaries, lambda index: index + 1),
        lambda end: end + radius < line_count,
    )
    return array_append(ends, line_count)


def _local_minima(hashes: Column, radius: int) -> Column:
    """Return indices whose hash is < the previous `radius` hashes and <= the next `radius`."""

    def index_if_minimum(value: Column, index: Column) -> Column:
        comparisons = (
            (value < get(hashes, index - offset))
            & (value <= get(hashes, index + offset))
            for offset in range(1, radius + 1)
        )
        return when(reduce(and_, comparisons), index)

    return array_compact(transform(hashes, index_if_minimum))


def _boundaries_in_equal_runs(hashes: Column, radius: int) -> Column:
    """Return boundaries every radius + 1 lines within each run of equal hashes.

    Each boundary is also at least radius + 1 lines from any local minimum.
    """

    def find_run_edges(direction: int) -> Column:
        def index_if_edge(value: Column, index: Column) -> Column:
            inner = get(hashes, index - direction)
            outer = get(hashes, index + direction)
            return when((value == inner) & ~value.eqNullSafe(outer), index)

        return array_compact(transform(hashes, index_if_edge))

    def split_run(first: Column, last: Column) -> Column:
        indices = sequence(first, last, lit(radius + 1))
        return F.filter(
            indices, lambda index: (index > first) & (index + radius <= last)
        )

    return flatten(zip_with(find_run_edges(-1), find_run_edges(1), split_run))


def _find_duplicate_candidates(chunks_df: DataFrame) -> DataFrame:
    """Return chunks whose hash occurs more than once. The count shuffles only the hashes."""
    hashed_df = with_salt(
        chunks_df.withColumn("hash", chunk_hash(col("body"))), *DOCUMENT_KEY, "number"
    )
    counts_df = group_aggregates_per_salt(
        hashed_df, ["hash"], count("*").alias("occurrences")
    )
    return hashed_df.join(
        counts_df.filter("occurrences > 1"), ["hash", "salt"], "left_semi"
    )


def _find_duplicate_chunks(candidates_df: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier chunks; return their indices and line count per document."""
    position = struct(*DOCUMENT_KEY, "number")
    with_first_df = with_group_aggregates(
        candidates_df, ["hash", "body"], F.min(position).alias("first")
    )
    line_count = (regexp_count("body", lit("\n")) + 1).alias("lines")
    duplicates_df = with_first_df.filter(position != col("first")).select(
        *DOCUMENT_KEY, "number", line_count
    )
    return (
        duplicates_df.distinct()
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("number").alias("removed"), F.sum("lines").alias("lines"))
    )


def _join_remaining_chunks(chunks: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(
        sequence(lit(0), size(chunks) - 1), removed_indices
    )
    return array_join(
        transform(remaining_indices, lambda index: get(chunks, index)), "\n"
    )
