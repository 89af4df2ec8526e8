"""Incrementally extract CSV files as they arrive, whole or in parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit

from tallystar.jobs.extract import QUARANTINE, stage_records
from tallystar.operators.joins import join_on, join_dimension
from tallystar.plans.deliveries import (
    QUARANTINE_COLUMNS,
    validate_records,
    parse_file_headers,
)
from tallystar.schemas import CSV_LINES
from tallystar.session import cached
from tallystar.sources.csv_files import number_lines, stream_deliveries
from tallystar.sources.store import Store
from tallystar.sources.tables import Source
from tallystar.streaming.runner import add_to_totals, run_stream

LEDGER = "extracted_files"

_HEADERS = "seen_headers"
# Per-file bitmap of the line numbers already seen, stored as 64-bit words.
_SEEN_LINES = "seen_lines"
_BITMAP_WORD_EXPR = "shiftright(line_no, 6) AS word"
_BIT_MASK_EXPR = "shiftleft(1L, int(line_no & 63))"
# Quarantine partition for records whose file header has not arrived yet.
_PENDING_PARTITION = "waiting"


def stream_extract_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Extract each input line exactly once, appending to `order_lines` and `csv_quarantine`.

    A file's lines may arrive out of order and across batches. A record that arrives before its
    header is quarantined as bad_header and revalidated once the header arrives. Returns the
    `extracted_files` ledger: accepted and rejected record counts and accepted quantity per file.
    """
    lines = stream_deliveries(Source(spark, source), files_per_batch)
    store = run_stream("stream_extract_csv", lines, target, extract_batch)
    return store.read(LEDGER).drop("last_line_id")


def extract_batch(batch: DataFrame, store: Store) -> DataFrame:
    """Extract the batch's new lines, update the ledger, and return the staged order lines."""
    lines = (
        batch
        if "line_id" in batch.columns
        else number_lines(batch, _get_last_line_id(store))
    )
    with cached(_deduplicate_lines(lines, store)) as lines:
        bitmap = lines.groupBy("file_name", expr(_BITMAP_WORD_EXPR)).agg(
            expr(f"bit_or({_BIT_MASK_EXPR}) AS seen")
        )
        store.append(_SEEN_LINES, bitmap)
        store.append(_HEADERS, lines.filter("line_no = 1"))
        headers = store.read(_HEADERS)

        retried = (
            store.read(QUARANTINE, [_PENDING_PARTITION])
            if store.has(QUARANTINE)
            else lines.limit(0)
        )
        retried = retried.select(*CSV_LINES.columns)
        header_times = headers.selectExpr(
            "file_name", "received_at AS header_received_at"
        )
        candidates = lines.unionByName(retried, allowMissingColumns=True)
        candidates = join_dimension(candidates, header_times, ["file_name"], "left")
        lines_with_header = candidates.filter(
            "header_received_at IS NOT NULL"
        ).selectExpr(
            *CSV_LINES.columns,
            "greatest(received_at, header_received_at) AS received_at",
        )
        validated = validate_records(
            lines_with_header, headers=parse_file_headers(headers)
        )
        staged, rejected = stage_records(store, validated, append=True)
        pending = _quarantine_headerless_lines(
            candidates.filter("header_received_at IS NULL"), store
        )
        _update_ledger(store, lines, staged, rejected.unionByName(pending), retried)
    return staged


def _deduplicate_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Deduplicate on file name and line number, within the batch and against earlier batches."""
    lines = lines.dropDuplicates(["file_name", "line_no"])
    if not store.has(_SEEN_LINES):
        return lines
    bitmap = (
        store.read(_SEEN_LINES)
        .groupBy("file_name", "word")
        .agg(bit_or("seen").alias("seen"))
    )
    joined = join_on(
        lines.selectExpr("*", _BITMAP_WORD_EXPR), bitmap, ["file_name", "word"], "left"
    )
    return joined.filter(f"coalesce(seen, 0) & {_BIT_MASK_EXPR} = 0").select(
        *lines.columns
    )


def _quarantine_headerless_lines(
    headerless_lines: DataFrame, store: Store
) -> DataFrame:
    records = headerless_lines.filter("raw_text != ''").withColumns(
        {"reason": lit("bad_header"), "bad_column": expr("string(NULL)")}
    )
    store.replace(
        QUARANTINE,
        records.select(*QUARANTINE_COLUMNS),
        partition=lit(_PENDING_PARTITION),
        parts=[_PENDING_PARTITION],
    )
    return store.read(QUARANTINE, [_PENDING_PARTITION])


def _update_ledger(
    store: Store,
    lines: DataFrame,
    staged: DataFrame,
    rejected: DataFrame,
    retried: DataFrame,
) -> None:
    """Apply the batch's count deltas. Every file gets a ledger row, even if it has no records."""
    metric_columns = ("accepted_records", "refused_records", "quantity")
    deltas = (
        lines.selectExpr("file_name", "line_id", "0L", "0L", "0L")
        .union(
            staged.selectExpr(
                "file_name", "line_id", "1", "0", "coalesce(quantityordered, 0)"
            )
        )
        .union(rejected.selectExpr("file_name", "line_id", "0", "1", "0"))
        .union(retried.selectExpr("file_name", "line_id", "0", "-1", "0"))
        .toDF("file_name", "last_line_id", *metric_columns)
    )
    sums = [F.sum(column).alias(column) for column in metric_columns]
    max_line_id = F.max("last_line_id").alias("last_line_id")
    add_to_totals(store, LEDGER, deltas, ["file_name"], *sums, max_line_id)


def _get_last_line_id(store: Store) -> int:
    if not store.has(LEDGER):
        return 0
    return store.read(LEDGER).agg(F.max("last_line_id")).first()[0] or 0
