"""Partition corpus suffixes so that matches are co-located, without shuffling most of them.

A window is the first `window_size` bytes of a suffix. Its anchor is the smallest hash among its
half-length substrings (a minimizer), so equal windows have equal anchors, and adjacent windows
usually share one. Windows whose anchor occurs only once cannot be duplicates and are not shuffled.
The rest are shuffled in segments of consecutive windows, with a partition key (`route`) based on
the anchor:

- A rare anchor uses the minimum hash of the text spans that contain it. Anchors from the same
  passage share that minimum, so the passage is shuffled as one segment.
- A frequent anchor gets its own partition key.
- A hot anchor (`crowded`) is salted across several keys, and so requires a second sort.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from tallystar.llm.batches import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    batch_slices,
    concat_ranges,
    run_bounds,
)
from tallystar.llm.census import (
    GlobalKeyCounts,
    DistributedKeyCounter,
    BlockKeyCounts,
    partition_into_blocks,
)
from tallystar.llm.frames import DOCUMENT_KEY
from tallystar.llm.hashing import PrefixHashes, mix64, odd_base

# `data` begins at byte `start` of a text. It either extends to `end` or holds a single window
# whose overlapping repeats extend to `end`.
SEGMENT_SCHEMA = "doc long, version long, start long, end long, route long, crowded boolean, data binary"

SLICE_BYTES = 1 << 16
FREQUENT_ANCHOR_THRESHOLD = 256
HOT_ANCHOR_THRESHOLD = 4096

_SPAN_BYTES = 2048
_WINDOWS_PER_COUNT = 64
_BASE = odd_base(0)


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows that share an anchor in a block. `anchors` indexes `keys`."""

    rows: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def build_routed_segments(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Build segments that cover, exactly once, every window that also occurs in another text."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    counter = DistributedKeyCounter(4 * total_bytes // (window_size + 4), key_bytes=4)
    blocks = partition_into_blocks(
        _slice_texts(texts_df, window_size), total_bytes, *DOCUMENT_KEY, "start"
    )
    return counter.run(
        blocks,
        lambda block: _count_anchors(
            block, _find_anchor_runs(block, window_size, counter)
        ),
        lambda block, global_counts: _build_shared_segments(
            block,
            _find_anchor_runs(block, window_size, counter),
            global_counts,
            window_size,
        ),
        SEGMENT_SCHEMA,
    )


def cut_segments(
    source: pa.Table,
    rows: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
    window_size: int,
    routes: np.ndarray | None = None,
    is_hot: np.ndarray | None = None,
) -> pa.Table:
    """Build SEGMENT_SCHEMA rows from sorted runs of windows in `source`, merging adjacent runs.

    Without `routes`, the segments record positions only: `route` and `data` are null.
    """
    window_bounds = lengths_to_bounds(window_counts)
    is_hot = np.zeros(len(rows), bool) if is_hot is None else is_hot
    segment_bounds = run_bounds(
        rows, offsets - window_bounds[:-1], is_hot, rows if routes is None else routes
    )
    first_runs = segment_bounds[:-1]
    sizes = np.diff(window_bounds[segment_bounds]) + window_size - 1
    rows = rows[first_runs]
    offsets = offsets[first_runs]
    data, bounds = flatten_bytes(source["data"])
    segment_routes = pa.nulls(len(rows), pa.int64())
    segment_data = pa.nulls(len(rows), pa.binary())
    if routes is not None:
        segment_routes = routes[first_runs].view(np.int64)
        segment_data = binary_array(
            data[concat_ranges(bounds[rows] + offsets, sizes)], lengths_to_bounds(sizes)
        )
    trailing_bytes = np.diff(bounds)[rows] - offsets - sizes
    return pa.table(
        {
            "doc": source["doc"].take(rows),
            "version": source["version"].take(rows),
            "start": source["start"].to_numpy()[rows] + offsets,
            "end": source["end"].to_numpy()[rows] - trailing_bytes,
            "route": segment_routes,
            "crowded": is_hot[first_runs],
            "data": segment_data,
        }
    )


def _slice_texts(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Split texts into bounded byte slices that overlap so each window is in exactly one."""
    bytes_df = texts_df.select(*DOCUMENT_KEY, col("text").cast("binary").alias("bytes"))
    last_window_start = length("bytes") - window_size
    starts = when(
        last_window_start >= 0, sequence(lit(0), last_window_start, lit(SLICE_BYTES))
    )
    data = substring("bytes", col("start") + 1, SLICE_BYTES + window_size - 1)
    slices_df = bytes_df.withColumn("start", explode(starts))
    slices_df = slices_df.select(
        *DOCUMENT_KEY, col("start").cast("long"), data.alias("data")
    )
    return slices_df.withColumn("end", col("start") + length("data"))


def _find_anchor_runs(
    block: pa.Table, window_size: int, counter: DistributedKeyCounter
) -> _AnchorRuns:
    data, bounds = flatten_bytes(block["data"])
    batch_runs = []
    for batch_slice in batch_slices(np.diff(bounds), SLICE_BYTES):
        row_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
        minima = _window_minima(data[row_bounds[0] : row_bounds[-1]], window_size)
        row_bounds = row_bounds - row_bounds[0]
        stops = row_bounds[1:] - window_size + 1
        split_points = np.sort(
            np.concatenate([run_bounds(minima), row_bounds[:-1], stops])
        )
        starts = split_points[:-1]
        window_counts = np.diff(split_points)
        rows = np.searchsorted(row_bounds[:-1], starts, side="right") - 1
        is_valid = (window_counts > 0) & (starts < stops[rows])
        starts, rows = starts[is_valid], rows[is_valid]
        batch_runs.append(
            (
                rows + batch_slice.start,
                starts - row_bounds[rows],
                window_counts[is_valid],
                minima[starts],
            )
        )
    rows, offsets, window_counts, minima = map(np.concatenate, zip(*batch_runs))
    keys, anchors = np.unique(counter.keys(mix64(minima)), return_inverse=True)
    return _AnchorRuns(rows, offsets, window_counts, anchors, keys)


def _window_minima(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor of every window. Each pass doubles the number of substrings covered."""
    covered = (window_size + 1) // 2
    minima = PrefixHashes(data, _BASE).windows(covered)
    step = 1
    while covered < window_size:
        step = min(step, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered, step = covered + step, 2 * step
    return minima


def _slice_hashes(block: pa.Table) -> np.ndarray:
    doc, version, start = (
        mix64(block[name].to_numpy()) for name in (*DOCUMENT_KEY, "start")
    )
    return mix64(mix64(doc) + start) + version


def _count_anchors(block: pa.Table, runs: _AnchorRuns) -> BlockKeyCounts:
    """Count each anchor once per slice, with extra weight where it covers many windows."""
    pairs, pair_indices = np.unique(
        runs.anchors * len(block) + runs.rows, return_inverse=True
    )
    weights = np.ceil(np.bincount(pair_indices, runs.windows) / _WINDOWS_PER_COUNT)
    span_ids = _slice_hashes(block)[runs.rows] + (runs.offsets // _SPAN_BYTES).view(
        np.uint64
    )
    min_span_hashes = np.full(len(runs.keys), np.iinfo(np.uint16).max, np.uint16)
    np.minimum.at(min_span_hashes, runs.anchors, mix64(span_ids).astype(np.uint16))
    return BlockKeyCounts(
        runs.keys, np.bincount(pairs // len(block), weights), min_span_hashes
    )


def _build_shared_segments(
    block: pa.Table, runs: _AnchorRuns, global_counts: GlobalKeyCounts, window_size: int
) -> pa.Table:
    shared_runs = np.flatnonzero(global_counts.totals[runs.anchors] > 1)
    rows = runs.rows[shared_runs]
    anchors = runs.anchors[shared_runs]
    totals = global_counts.totals[anchors]
    is_hot = totals > HOT_ANCHOR_THRESHOLD
    # With sqrt(n) salt buckets, both sort stages see about sqrt(n) copies of a window.
    num_salts = np.where(is_hot, np.sqrt(totals), 1).astype(np.uint64)
    anchor_routes = mix64(runs.keys[anchors]) + _slice_hashes(block)[rows] % num_salts
    routes = np.where(
        totals > FREQUENT_ANCHOR_THRESHOLD,
        anchor_routes.view(np.int64),
        global_counts.winners[anchors],
    )
    return cut_segments(
        block,
        rows,
        runs.offsets[shared_runs],
        runs.windows[shared_runs],
        window_size,
        routes,
        is_hot,
    )
