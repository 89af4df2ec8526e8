"""Backfill a backlog of daily exports in a single pass."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from tallystar.operators.dedup import first_per_key, upsert
from tallystar.operators.joins import join_dimension
from tallystar.plans.admission import check_complete, get_rejected_rows
from tallystar.plans.stars import DIM_CUSTOMER
from tallystar.schemas import ORDER_LINES, WH_CUSTOMER
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.store import open_target
from tallystar.sources.tables import Source

log = logging.getLogger(__name__)

LOADED_EXPORTS = "loaded_exports"
REJECTED_OFFERS = "rejected_customer_offers"

_LOADED_LINE_COUNTS = "lines_per_loaded_export"


def load_successive_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill wh_customer as if each daily export were loaded in order.

    Each `received_at` date is one export, and a customer's first line in it is a candidate update.
    The latest candidate without nulls is upserted, with its date stored in `last_loaded`.
    `loaded_exports` tracks loaded dates; later runs skip them and warn about late-arriving lines.
    A late-arriving older export never overwrites a newer one. Candidates with nulls are written to
    `rejected_customer_offers`.
    """
    tables = Source(spark, source)
    store = open_target(spark, target, "successive_exports")
    lines = tables.read(ORDER_LINES, "line_id", "received_at", *DIM_CUSTOMER.columns)
    lines = lines.withColumn("export_day", to_date("received_at"))
    source_counts = {
        str(day): count for day, count in lines.groupBy("export_day").count().collect()
    }
    loaded_counts = store.progress.get(_LOADED_LINE_COUNTS, {})
    for day in sorted(loaded_counts):
        if (late_count := source_counts.get(day, 0) - loaded_counts[day]) > 0:
            log.warning(
                "%d lines came for the export of %s after it was loaded",
                late_count,
                day,
            )
    if store.has(LOADED_EXPORTS):
        if source_counts.keys() <= loaded_counts.keys():
            return _with_last_loaded(store.read(WH_CUSTOMER.name))
        loaded_days = store.read(LOADED_EXPORTS).select("export_day")
        lines = join_dimension(lines, loaded_days, ["export_day"], "left_anti")

    is_first_run = not store.has(WH_CUSTOMER.name)
    existing = (
        tables.read(WH_CUSTOMER) if is_first_run else store.read(WH_CUSTOMER.name)
    )
    first_lines = first_per_key(
        lines, ["export_day", *DIM_CUSTOMER.key], DIM_CUSTOMER.attributes
    )
    candidates = materialize(check_complete(first_lines))
    customers = _apply_offers(
        _with_last_loaded(existing), candidates.filter("reason IS NULL")
    )
    load_audit = candidates.groupBy("export_day").agg(
        expr("count_if(reason IS NULL) AS accepted_offers"),
        expr("count(reason) AS rejected_offers"),
    )
    writes = [
        partial(store.replace, WH_CUSTOMER.name, customers),
        partial(store.append, LOADED_EXPORTS, load_audit),
        partial(store.append, REJECTED_OFFERS, get_rejected_rows(candidates)),
    ]
    run_concurrently(spark, writes)
    store.note(_LOADED_LINE_COUNTS, source_counts | loaded_counts)
    store.commit()
    return store.read(WH_CUSTOMER.name)


def _with_last_loaded(customers: DataFrame) -> DataFrame:
    if "last_loaded" in customers.columns:
        return customers
    return customers.withColumn("last_loaded", expr("date(NULL)"))


def _apply_offers(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted updates, keeping any existing row that came from a newer export."""
    updates = accepted.select(*DIM_CUSTOMER.columns, "export_day").toDF(
        *existing.columns
    )
    dated = updates.union(existing.filter("last_loaded IS NOT NULL"))
    undated = existing.filter("last_loaded IS NULL")
    return upsert(
        undated, dated.selectExpr("*", "last_loaded AS day"), WH_CUSTOMER.key, "day"
    )
