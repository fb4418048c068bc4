"""Predictions, forecasts, segments and recommendations."""

from orderloom.models.categories import product_category_imputation
from orderloom.models.delivery import delivery_days_prediction, late_delivery_risk
from orderloom.models.forecast import daily_order_forecast
from orderloom.models.freight import freight_outliers
from orderloom.models.recommendations import product_recommendations
from orderloom.models.review_text import review_text_classifier, review_topics
from orderloom.models.segments import customer_segments

__all__ = [
    "customer_segments",
    "daily_order_forecast",
    "delivery_days_prediction",
    "freight_outliers",
    "late_delivery_risk",
    "product_category_imputation",
    "product_recommendations",
    "review_text_classifier",
    "review_topics",
]
