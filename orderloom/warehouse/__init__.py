"""Jobs that build the star schema and load it into a warehouse."""

from orderloom.warehouse.erasure import buyer_erasure
from orderloom.warehouse.layout import partitioned_layout
from orderloom.warehouse.tables import (
    conformed_lookups,
    dim_customer,
    dim_date,
    dim_geolocation,
    dim_product,
    dim_seller,
    fact_order_items,
    fact_orders,
    fact_payments,
    fact_reviews,
    monthly_kpis,
    top_products_monthly,
    top_sellers_monthly,
)

__all__ = [
    "buyer_erasure",
    "conformed_lookups",
    "dim_customer",
    "dim_date",
    "dim_geolocation",
    "dim_product",
    "dim_seller",
    "fact_order_items",
    "fact_orders",
    "fact_payments",
    "fact_reviews",
    "monthly_kpis",
    "partitioned_layout",
    "top_products_monthly",
    "top_sellers_monthly",
]
