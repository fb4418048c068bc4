"""Analytics for revenue, orders, buyers, sellers, products, delivery, geography and reviews."""

from orderloom.analytics.customers import (
    cohort_retention,
    customer_rfm,
    repeat_purchases,
    rolling_active_customers,
)
from orderloom.analytics.delivery import (
    delivery_curves,
    delivery_stage_percentiles,
    shipping_lanes,
)
from orderloom.analytics.geography import (
    delivery_hub_placement,
    seller_coverage,
    zip_directory,
    zip_robust_centres,
)
from orderloom.analytics.orders import (
    open_order_backlog,
    order_funnel,
    order_report_base,
)
from orderloom.analytics.products import (
    basket_pairs,
    copurchase_groups,
    product_abc_classes,
)
from orderloom.analytics.revenue import (
    installment_schedule,
    revenue_bridge,
    revenue_growth,
    revenue_reconciliation,
    sales_drilldown,
)
from orderloom.analytics.reviews import lateness_review_impact, review_complaint_terms
from orderloom.analytics.sellers import (
    seller_rank_moves,
    seller_scorecard,
    seller_settlement,
)
from orderloom.analytics.sketches import (
    approx_category_overlap,
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_unique_customers,
)

__all__ = [
    "approx_category_overlap",
    "approx_heavy_hitters",
    "approx_order_value_quantiles",
    "approx_unique_customers",
    "basket_pairs",
    "cohort_retention",
    "copurchase_groups",
    "customer_rfm",
    "delivery_curves",
    "delivery_hub_placement",
    "delivery_stage_percentiles",
    "installment_schedule",
    "lateness_review_impact",
    "open_order_backlog",
    "order_funnel",
    "order_report_base",
    "product_abc_classes",
    "repeat_purchases",
    "revenue_bridge",
    "revenue_growth",
    "revenue_reconciliation",
    "review_complaint_terms",
    "rolling_active_customers",
    "sales_drilldown",
    "seller_coverage",
    "seller_rank_moves",
    "seller_scorecard",
    "seller_settlement",
    "shipping_lanes",
    "zip_directory",
    "zip_robust_centres",
]
