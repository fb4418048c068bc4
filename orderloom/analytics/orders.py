"""Order-level reporting, fulfillment funnel and backlog analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    when,
)

from orderloom.functions.dates import to_date
from orderloom.functions.measures import is_canceled, has_valid_score
from orderloom.functions.money import round2, sum_money_rounded
from orderloom.operators.calendar import count_daily_active_intervals
from orderloom.operators.ordering import first_per_group
from orderloom.plans.links import (
    BUYER_ID,
    dated_orders,
    with_customer,
    with_payment_total,
)
from orderloom.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    CARRIER_HANDOVER_AT,
    MONTH,
)
from orderloom.sources.inputs import Source, open_inputs


def order_report_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return one wide row per order: its buyer, payments, items, sellers and latest review score.

    Uses the most recently answered review scored 1 to 5, breaking ties by lowest score.
    """
    inputs = open_inputs(spark, source)
    item_totals = inputs.items.groupBy("order_id").agg(
        sum_money_rounded("item_revenue").alias("item_revenue"),
        count("order_item_id").alias("units_sold"),
        count_distinct("seller_id").alias("sellers"),
    )
    latest_first = [desc_nulls_last("review_answer_timestamp"), "review_score"]
    latest_reviews = first_per_group(
        inputs.reviews.filter(has_valid_score()), ["order_id"], latest_first
    )
    orders = with_payment_total(with_customer(inputs.orders, inputs, BUYER_ID), inputs)
    return (
        orders.select(
            "order_id", MONTH, BUYER_ID, round2(col("paid")).alias("total_revenue")
        )
        .join(item_totals, "order_id", "left")
        .fillna(0, ["item_revenue", "units_sold", "sellers"])
        .join(latest_reviews.select("order_id", "review_score"), "order_id", "left")
    )


def order_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count each month's placed, approved, handed-over, delivered, reviewed and canceled orders.

    A later stage implies the earlier ones, even if their timestamps are missing.
    """
    inputs = open_inputs(spark, source)
    reviewed_orders = inputs.reviews.selectExpr(
        "order_id", "true AS is_reviewed"
    ).distinct()
    return (
        dated_orders(inputs)
        .join(reviewed_orders, "order_id", "left")
        .groupBy(MONTH)
        .agg(
            count("*").alias("placed"),
            count(coalesce(DELIVERED_AT, CARRIER_HANDOVER_AT, APPROVED_AT)).alias(
                "approved"
            ),
            count(coalesce(DELIVERED_AT, CARRIER_HANDOVER_AT)).alias("handed_over"),
            count(DELIVERED_AT).alias("delivered"),
            count(when(col("is_reviewed"), col(DELIVERED_AT))).alias("reviewed"),
            count_if(is_canceled()).alias("canceled"),
        )
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count open orders, and those past their estimated delivery date, at the end of each day.

    An order is open from its purchase date until its delivery date. Canceled orders are excluded.
    """
    orders = dated_orders(open_inputs(spark, source)).filter(~is_canceled())
    interval_counts = orders.groupBy(
        "purchase_date",
        to_date(ESTIMATED_AT).alias("due"),
        to_date(DELIVERED_AT).alias("delivered"),
    ).count()
    return count_daily_active_intervals(
        interval_counts,
        "purchase_date",
        {
            "open_orders": ("purchase_date", "delivered"),
            "overdue_orders": (
                "nvl2(due, greatest(due, purchase_date), NULL)",
                "delivered",
            ),
        },
    )
