"""Seller performance, settlement and revenue rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, desc, expr, lag, when

from orderloom.functions.dates import month_index
from orderloom.functions.measures import has_valid_score
from orderloom.functions.money import to_cents, sum_money_rounded, sum_money
from orderloom.operators.ordering import with_running_totals
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import (
    dated_orders,
    aggregate_shipments,
    with_purchase_month,
    with_payment_total,
)
from orderloom.schemas import DELIVERED_AT, CARRIER_HANDOVER_AT, MONTH
from orderloom.scratch import materialize
from orderloom.sources.inputs import Source, open_inputs


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's missed handover deadlines, late deliveries and mean review score.

    An order counts once per seller, using the earliest deadline among that seller's items.
    The order's score is the mean of its review scores.
    """
    inputs = open_inputs(spark, source)
    scores = (
        inputs.reviews.filter(has_valid_score())
        .groupBy("order_id")
        .agg(avg("review_score").alias("score"))
    )
    orders = inputs.orders.join(scores, "order_id", "left")
    shipments = aggregate_shipments(
        inputs, F.min("shipping_limit_date").alias("deadline")
    )
    return (
        lookup_join(shipments, orders, "order_id", keys_from=inputs.items)
        .groupBy("seller_id")
        .agg(
            count("*").alias("orders"),
            count_if(expr(f"{CARRIER_HANDOVER_AT} > deadline")).alias(
                "missed_deadlines"
            ),
            count(DELIVERED_AT).alias("delivered_orders"),
            F.sum("is_late_delivery").alias("late_deliveries"),
            count("score").alias("reviewed_orders"),
            avg("score").alias("avg_review_score"),
        )
    )


def seller_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's monthly billed amount and share of actual customer payments.

    An order's payments, including interest and discounts, are allocated to its sellers pro rata by
    item revenue. Sellers without positive revenue on an order receive no allocation from it.
    The share for items without a seller is reported as unattributed, under a null `seller_id`.
    """
    inputs = open_inputs(spark, source)
    grouped_items = inputs.items.filter("order_id IS NOT NULL").groupBy(
        "order_id", "seller_id"
    )
    shipments = grouped_items.agg(sum_money("item_revenue").alias("billed"))
    billed_shipments = materialize(shipments.filter("billed > 0"))
    order_totals = billed_shipments.groupBy("order_id").agg(
        sum_money("billed").alias("order_billed")
    )
    orders = with_payment_total(dated_orders(inputs), inputs).join(
        order_totals, "order_id"
    )
    return (
        lookup_join(billed_shipments, orders, "order_id")
        .groupBy(MONTH, "seller_id")
        .agg(
            count("*").alias("orders"),
            count_if(expr("paid < order_billed")).alias("underpaid_orders"),
            sum_money_rounded("billed").alias("billed"),
            F.sum(expr("paid * (billed / order_billed)")).alias("paid"),
        )
    )


def seller_rank_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's monthly revenue rank, market share and previous month's rank.

    Ties share a rank, so ranks are computed once per distinct revenue value, using running totals
    that distribute even the largest month across all tasks.
    """
    inputs = open_inputs(spark, source)
    sales = materialize(
        with_purchase_month(inputs.items.filter("seller_id IS NOT NULL"), inputs)
        .groupBy(MONTH, "seller_id")
        .agg(sum_money_rounded("item_revenue").alias("revenue"))
    )
    revenue_groups = sales.groupBy(MONTH, "revenue").agg(
        count("*").alias("sellers"), F.sum(to_cents("revenue")).alias("cents")
    )
    ranks = with_running_totals(
        revenue_groups, [MONTH], [desc("revenue")], ["sellers", "cents"]
    ).selectExpr(
        MONTH,
        "revenue",
        "running_sellers - sellers + 1 AS revenue_rank",
        "try_divide(100 * revenue, total_cents / 100) AS share_pct",
    )
    seller_window = Window.partitionBy("seller_id").orderBy(MONTH)
    sold_last_month = (
        month_index(MONTH) - lag(month_index(MONTH)).over(seller_window) == 1
    )
    return lookup_join(sales, ranks, [MONTH, "revenue"]).select(
        MONTH,
        "seller_id",
        "revenue",
        "revenue_rank",
        when(sold_last_month, lag("revenue_rank").over(seller_window)).alias(
            "previous_rank"
        ),
        "share_pct",
    )
