"""Exact substring deduplication across documents using suffix arrays.

`anchors` routes equal suffixes to the same task, where `suffix_sort` sorts them. Within a run of
equal suffixes, every occurrence outside the document with the smallest id is a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallystar.llm.anchors import SEGMENT_SCHEMA, cut_segments, build_routed_segments
from tallystar.llm.batches import (
    count_distinct_pairs,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    run_bounds,
    text_batch_slices,
)
from tallystar.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    let,
    text_key_columns,
    unpack_rows,
    join_results,
)
from tallystar.llm.hashing import PrefixHashes
from tallystar.llm.suffix_sort import BASES, sort_suffixes
from tallystar.sources.scratch import Workspace, materialize

SORT_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs under a smaller id.

    Matching is exact, uses the original input and never crosses document boundaries. Every row is
    returned with `spans`, the maximal removed byte ranges as (start, end), and `kept_bytes`, the
    remaining bytes. The text becomes those remaining bytes, minus any characters partially removed
    by a span. Existing columns with these names are replaced and all others are preserved.

    Null texts are treated as empty and stay null. Rows with a null id are excluded from matching.
    Repeats within a text, or between rows with the same id, do not count as duplicates. Texts of
    any length are processed without truncation.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    segments = build_routed_segments(
        select_keyed_texts(docs, id_column, text_column), min_bytes
    )
    with Workspace(docs.sparkSession) as workspace:
        first_pass = workspace.materialize(_find_repeats(segments, min_bytes))
        second_pass = _find_repeats(first_pass.filter("route IS NOT NULL"), min_bytes)
        spans = materialize(
            _merge_spans(first_pass.filter("route IS NULL").unionByName(second_pass))
        )
    joined = join_results(docs, text_key_columns(id_column, text_column), spans)
    text, spans = col("row")[text_column], col("spans")
    text_bytes = coalesce(text, lit("")).cast("binary")
    kept_bytes = let(text_bytes, lambda data: _remove_spans(data, spans)).cast("binary")
    kept_text = let(
        text_bytes,
        lambda data: _remove_spans(data, _expand_to_char_boundaries(data, spans)),
    )
    return unpack_rows(
        joined,
        {
            text_column: when(spans.isNull(), text).otherwise(kept_text),
            "spans": coalesce(spans, array()),
            "kept_bytes": when(spans.isNull(), text_bytes).otherwise(kept_bytes),
        },
    )


def _find_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Return confirmed duplicates (null `route`) and unresolved windows (non-null `route`)."""
    sort_bytes = SORT_BYTES

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            for batch_slice in text_batch_slices(batch["data"], sort_bytes):
                table = pa.Table.from_batches(
                    [*carryover, batch[batch_slice]]
                ).combine_chunks()
                results, retained = _resolve_segment_batch(
                    table, sum(map(len, carryover)), length
                )
                carryover = retained.to_batches()
                yield from results.to_batches()

    partitioned = segments.repartition("route").sortWithinPartitions("route", "doc")
    return partitioned.mapInArrow(resolve_partition, SEGMENT_SCHEMA)


def _resolve_segment_batch(
    segments: pa.Table, n_processed: int, length: int
) -> tuple[pa.Table, pa.Table]:
    """Return results for all but the first `n_processed` segments, and the segments to carry over.

    The last route may continue in the next batch with equal or larger ids, so its segments that
    contain the first occurrence of a window are carried over.
    """
    data, bounds = flatten_bytes(segments["data"])
    byte_to_row = parent_indices(bounds)
    order, runs = sort_suffixes(
        data, concat_ranges(bounds[:-1], np.diff(bounds) - length + 1), length
    )
    doc_ids = segments["doc"].to_numpy()[byte_to_row[order]]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
    )
    starts = np.sort(order[is_duplicate & (order >= bounds[n_processed])])
    rows = byte_to_row[starts]
    results = [
        cut_segments(segments, rows, starts - bounds[rows], np.ones_like(rows), length)
    ]
    is_skewed = segments["crowded"].to_numpy()
    routes = segments["route"].to_numpy()
    if is_skewed.any():
        unresolved = ~is_duplicate & is_skewed[byte_to_row[order]]
        run_ids, starts, _ = count_distinct_pairs(
            parent_indices(runs)[unresolved], order[unresolved]
        )
        results.append(_reroute_unresolved_windows(segments, run_ids, starts, length))
    has_first_occurrence = np.zeros(len(segments), bool)
    has_first_occurrence[byte_to_row[np.minimum.reduceat(order, runs[:-1])]] = True
    carryover = segments.filter(
        has_first_occurrence & ~is_skewed & (routes == routes[-1])
    )
    return pa.concat_tables(results), carryover


def _reroute_unresolved_windows(
    segments: pa.Table, run_ids: np.ndarray, starts: np.ndarray, length: int
) -> pa.Table:
    """Reroute by content hash the windows that may occur with a smaller id under another salt.

    Overlapping identical windows (equal `run_ids`) always resolve the same way, so they are merged
    and periodic text shuffles only a few windows.
    """
    data, bounds = flatten_bytes(segments["data"])
    rows = np.searchsorted(bounds, starts, side="right") - 1
    groups = run_bounds(run_ids, rows, np.cumsum(np.diff(starts, prepend=0) > length))
    first = starts[groups[:-1]]
    last = starts[groups[1:] - 1]
    rows = rows[groups[:-1]]
    routes = PrefixHashes(data, BASES[0]).spans(first, first + length)
    windows = cut_segments(
        segments, rows, first - bounds[rows], np.ones_like(rows), length, routes
    )
    ends = pa.array(windows["end"].to_numpy() + last - first)
    return windows.set_column(windows.column_names.index("end"), "end", ends)


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate spans within each document."""

    def merge_intervals(intervals: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = get(intervals, index)["start"] > get(intervals, index - 1)["end"]
            return coalesce(has_gap, lit(True))

        opening = F.filter(intervals, lambda _, index: has_gap_before(index))
        closing = F.filter(intervals, lambda _, index: has_gap_before(index + 1))
        return zip_with(
            opening, closing, lambda first, last: _span(first["start"], last["end"])
        )

    starts, ends = (sort_array(collect_list(column)) for column in ("start", "end"))
    spans = let(zip_with(starts, ends, _span), merge_intervals)
    return duplicates.groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may be invalid UTF-8."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(data).cast("long"))
    return concat_ws("", zip_with(starts, ends, slice_bytes))


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span outward to the nearest UTF-8 character boundaries."""

    def align(offset: Column, direction: int) -> Column:
        candidates = transform(
            array(*map(lit, range(4))), lambda i: offset + direction * i
        )
        bounds = F.filter(
            candidates, lambda pos: ~is_continuation_byte(pos) & (pos >= 0)
        )
        return coalesce(get(bounds, 0), offset)

    def is_continuation_byte(offset: Column) -> Column:
        byte = substring(data, (offset + 1).cast("int"), 1)
        return byte.between(lit(b"\x80"), lit(b"\xbf"))

    return transform(
        spans, lambda span: _span(align(span["start"], -1), align(span["end"], 1))
    )
