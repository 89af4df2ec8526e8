"""Customer segments, sales trends and forecasts."""

from tallystar.models.clustering import (
    customer_segments,
    customer_segments_multi_feature,
    segment_count_selection,
)
from tallystar.models.forecasts import (
    forecast_product_lines,
    seasonal_sales_forecast,
    trend_backtest,
)
from tallystar.models.segments import (
    assign_new_customers,
    customer_segment_counts,
    customer_segment_filter,
    customer_segments_reproducible,
    segment_migration,
    segment_new_customers,
    segment_product_line_mix,
    segments_per_country,
)
from tallystar.models.trends import (
    predict_sales_by_product_line_month,
    predict_sales_month,
    trend_all_product_lines,
    trend_by_country,
    trend_per_product,
)

__all__ = [
    "assign_new_customers",
    "customer_segment_counts",
    "customer_segment_filter",
    "customer_segments",
    "customer_segments_multi_feature",
    "customer_segments_reproducible",
    "forecast_product_lines",
    "predict_sales_by_product_line_month",
    "predict_sales_month",
    "seasonal_sales_forecast",
    "segment_count_selection",
    "segment_migration",
    "segment_new_customers",
    "segment_product_line_mix",
    "segments_per_country",
    "trend_all_product_lines",
    "trend_backtest",
    "trend_by_country",
    "trend_per_product",
]
