"""Data quality checks and reconciliations for CSV deliveries, the export and the warehouse."""

from tallystar.quality.deliveries import (
    csv_column_profile,
    csv_date_formats,
    csv_lenient_monthly_sales,
    csv_required_columns,
)
from tallystar.quality.export import (
    customer_name_variants,
    dimension_conflicts,
    source_constraint_profile,
)
from tallystar.quality.reconciliation import (
    late_delivery_restatement,
    order_value_last_vs_sum,
    reconcile_fact_totals,
    sales_definition_gap,
)
from tallystar.quality.warehouse import load_change_preview, warehouse_integrity_audit

__all__ = [
    "csv_column_profile",
    "csv_date_formats",
    "csv_lenient_monthly_sales",
    "csv_required_columns",
    "customer_name_variants",
    "dimension_conflicts",
    "late_delivery_restatement",
    "load_change_preview",
    "order_value_last_vs_sum",
    "reconcile_fact_totals",
    "sales_definition_gap",
    "source_constraint_profile",
    "warehouse_integrity_audit",
]
