"""Business measure definitions shared by all tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
    when,
)

from orderloom.functions.dates import to_date, floor_days, to_year_month
from orderloom.functions.money import round2, sum_money_rounded
from orderloom.schemas import DELIVERED_AT, ESTIMATED_AT, MONTH, PURCHASED_AT, UNKNOWN

CANCELED_STATUSES = ("canceled", "unavailable")


def coalesce_unknown(column: str) -> Column:
    return expr(f"coalesce(`{column}`, '{UNKNOWN}')")


def order_timeline_columns() -> dict[str, Column]:
    """Return the columns for an order's purchase period and delivery metrics.

    An order is late when it is delivered 24 hours or more after its estimated delivery time.
    Undelivered orders are never flagged as late.
    """
    days_late = floor_days(ESTIMATED_AT, DELIVERED_AT)
    return {
        "purchase_date": to_date(PURCHASED_AT),
        MONTH: to_year_month(PURCHASED_AT),
        "delivery_days": floor_days(PURCHASED_AT, DELIVERED_AT),
        "late_delivery_days": days_late,
        "is_late_delivery": when(days_late > 0, 1).otherwise(0),
    }


def is_canceled() -> Column:
    """Return whether an order is canceled or unavailable; false for a null status."""
    return coalesce(col("order_status").isin(*CANCELED_STATUSES), lit(False))


def has_valid_score() -> Column:
    """Return whether the review score is an integer from 1 to 5."""
    return expr("review_score IN (1, 2, 3, 4, 5)")


def is_low_score() -> Column:
    return expr("review_score IN (1, 2)")


def sales_measures() -> list[Column]:
    """Return aggregates over item rows: revenue, distinct orders and units sold."""
    return [
        sum_money_rounded("item_revenue").alias("revenue"),
        count_distinct("order_id").alias("orders"),
        count("order_item_id").alias("units_sold"),
    ]


def delivery_measures() -> list[Column]:
    """Return order aggregates. A delivery timestamp counts as delivered, regardless of status."""
    delivered_count = count(DELIVERED_AT)
    late_count = F.sum("is_late_delivery")
    late_pct = coalesce(try_divide(late_count, delivered_count) * 100, lit(0.0))
    return [
        delivered_count.alias("delivered_orders"),
        late_count.alias("late_deliveries"),
        round2(late_pct).alias("late_delivery_pct"),
        round2(avg("delivery_days")).alias("avg_delivery_days"),
    ]
