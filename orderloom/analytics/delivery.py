"""Delivery time and shipping distance analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, product, unix_date

from orderloom.functions.dates import seconds_between
from orderloom.functions.geo import great_circle_km
from orderloom.functions.measures import is_canceled, coalesce_unknown
from orderloom.functions.money import sum_money_rounded, sum_money
from orderloom.operators.ordering import with_running_totals
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import (
    dated_orders,
    aggregate_shipments,
    with_zip_centroid,
    compute_zip_centroids,
)
from orderloom.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    CARRIER_HANDOVER_AT,
    MONTH,
    PURCHASED_AT,
)
from orderloom.scratch import materialize_with_metrics
from orderloom.sources.inputs import Source, open_inputs

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, CARRIER_HANDOVER_AT),
    "transit": (CARRIER_HANDOVER_AT, DELIVERED_AT),
    "total": (PURCHASED_AT, DELIVERED_AT),
}
PERCENTILES = (50, 90, 99)


def delivery_stage_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact duration percentiles, in seconds, by delivery stage and purchase month.

    Uses the nearest-rank method and excludes negative durations. Running counts are used because
    Spark's exact percentile collects an entire group in a single task.
    """
    orders = dated_orders(open_inputs(spark, source))
    durations = (
        orders.select(
            MONTH, *(seconds_between(*STAGES[stage]).alias(stage) for stage in STAGES)
        )
        .unpivot(MONTH, list(STAGES), "stage", "seconds")
        .filter("seconds >= 0")
    )
    counts = durations.groupBy(MONTH, "stage", "seconds").count()

    def percentile(p: int) -> Column:
        return expr(f"min(if(running_count * 100 >= total_count * {p}, seconds, NULL))")

    return (
        with_running_totals(counts, [MONTH, "stage"], ["seconds"], ["count"])
        .groupBy(MONTH, "stage")
        .agg(
            F.sum("count").alias("orders"),
            *(percentile(p).alias(f"p{p}_seconds") for p in PERCENTILES),
        )
    )


def delivery_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of orders delivered within N days for each purchase month.

    Averaging only delivered orders understates delivery times for recent months, whose slow orders
    are still open. This Kaplan-Meier estimate treats open orders as right-censored at the latest
    purchase date. Canceled orders, negative delivery times and orders marked as delivered without
    a valid timestamp are excluded.
    """
    missing_delivery_time = expr(
        "order_status <=> 'delivered' AND delivery_days IS NULL"
    )
    orders = dated_orders(open_inputs(spark, source)).filter(
        ~is_canceled() & ~missing_delivery_time
    )
    order_counts, metrics = materialize_with_metrics(
        orders.groupBy(MONTH, "purchase_date", "delivery_days").count(),
        today=F.max(unix_date("purchase_date")),
    )
    cutoff_day = metrics["today"] or 0
    elapsed_days = expr(
        f"coalesce(int(delivery_days), {cutoff_day} - unix_date(purchase_date))"
    )
    duration_counts = order_counts.groupBy(MONTH, elapsed_days.alias("days")).agg(
        F.sum("count").alias("orders"),
        expr("sum(nvl2(delivery_days, count, 0)) AS delivered"),
    )
    month_window = Window.partitionBy(MONTH)
    survival_prob = product(expr("1 - delivered / waiting")).over(
        month_window.orderBy("days")
    )
    return (
        duration_counts.filter("days >= 0")
        .withColumn("waiting", F.sum("orders").over(month_window.orderBy(desc("days"))))
        .filter("delivered > 0")
        .withColumn("delivered_pct", (1 - survival_prob) * 100)
        .select(MONTH, "days", "waiting", "delivered", "delivered_pct")
    )


def shipping_lanes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shipments, distance, freight and late deliveries by seller and customer state.

    A shipment is one seller's part of an order. Distances are measured between zip centroids.
    """
    inputs = open_inputs(spark, source)
    centroids = compute_zip_centroids(inputs)
    orders = lookup_join(
        inputs.orders,
        with_zip_centroid(inputs.customers, centroids, "customer"),
        "customer_id",
    )
    sellers = with_zip_centroid(inputs.sellers, centroids, "seller")
    shipments = aggregate_shipments(inputs, sum_money("freight_value").alias("freight"))
    shipments = lookup_join(shipments, sellers, "seller_id", keys_from=inputs.items)
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return (
        lookup_join(shipments, orders, "order_id", keys_from=inputs.items)
        .withColumn("km", distance)
        .groupBy(
            *(
                coalesce_unknown(state).alias(state)
                for state in ("seller_state", "customer_state")
            )
        )
        .agg(
            count("*").alias("shipments"),
            count("km").alias("located"),
            avg("km").alias("avg_km"),
            sum_money_rounded("freight").alias("freight"),
            F.sum("is_late_delivery").alias("late_shipments"),
        )
    )
