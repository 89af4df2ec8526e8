"""Business reports on the star schemas and the warehouse."""

from tallystar.reports.approximate import (
    approx_active_customers,
    approx_heavy_customers_products,
    approx_line_sales_quantiles,
    approx_monthly_sales_sample,
)
from tallystar.reports.countries import (
    country_month_growth,
    country_month_series,
    sales_by_country,
    sales_by_country_month,
)
from tallystar.reports.customers import (
    days_since_last_order,
    order_summary,
    sales_by_deal_size,
    top_customers_per_country,
)
from tallystar.reports.dimensions import (
    dim_customer,
    dim_location,
    dim_product,
    dim_time,
)
from tallystar.reports.products import (
    product_line_options,
    sales_by_product_line,
    sales_by_product_line_month,
)
from tallystar.reports.sales import (
    monthly_sales,
    price_against_msrp,
    product_line_ranking,
    sales_cube_country_line_year,
    top_products_per_line_month,
    total_sales,
    warehouse_sales_detail,
)

__all__ = [
    "approx_active_customers",
    "approx_heavy_customers_products",
    "approx_line_sales_quantiles",
    "approx_monthly_sales_sample",
    "country_month_growth",
    "country_month_series",
    "days_since_last_order",
    "dim_customer",
    "dim_location",
    "dim_product",
    "dim_time",
    "monthly_sales",
    "order_summary",
    "price_against_msrp",
    "product_line_options",
    "product_line_ranking",
    "sales_by_country",
    "sales_by_country_month",
    "sales_by_deal_size",
    "sales_by_product_line",
    "sales_by_product_line_month",
    "sales_cube_country_line_year",
    "top_customers_per_country",
    "top_products_per_line_month",
    "total_sales",
    "warehouse_sales_detail",
]
