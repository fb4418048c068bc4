"""Customer retention and value analytics.

These jobs include all orders with both a purchase timestamp and a buyer, regardless of status.
Orders are pre-aggregated by buyer and month or day, so each buyer's window partition has at most
one row per calendar period, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    isnull,
    lag,
    lead,
    least,
    lit,
    try_divide,
    unix_date,
    when,
)

from orderloom.functions.dates import SECONDS_PER_DAY, month_index, seconds_between
from orderloom.functions.money import sum_money_rounded, sum_money
from orderloom.operators.calendar import count_daily_active_intervals
from orderloom.operators.ordering import with_running_totals
from orderloom.plans.links import (
    BUYER_ID,
    buyer_orders,
    dated_orders,
    with_buyer,
    with_payment_total,
)
from orderloom.schemas import MONTH, PURCHASED_AT
from orderloom.scratch import materialize_with_metrics
from orderloom.sources.inputs import Inputs, Source, open_inputs

ACTIVITY_WINDOW_DAYS = (7, 30, 90)


def _get_orders_with_payments(inputs: Inputs) -> DataFrame:
    return with_buyer(with_payment_total(dated_orders(inputs), inputs), inputs)


def compute_buyer_rfm(inputs: Inputs) -> DataFrame:
    """Return `recency_days`, `orders` and `revenue` per buyer as of the latest purchase overall."""
    orders_by_buyer = _get_orders_with_payments(inputs).groupBy(BUYER_ID)
    buyer_totals, metrics = materialize_with_metrics(
        orders_by_buyer.agg(
            unix_date(F.max("purchase_date")).alias("last_day"),
            count("*").alias("orders"),
            sum_money_rounded("paid").alias("revenue"),
        ),
        latest=F.max("last_day"),
    )
    recency_expr = f"{metrics['latest'] or 0} - last_day AS recency_days"
    return buyer_totals.selectExpr(BUYER_ID, recency_expr, "orders", "revenue")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention, orders and revenue for cohorts defined by first purchase month."""
    activity = (
        _get_orders_with_payments(open_inputs(spark, source))
        .groupBy(BUYER_ID, MONTH)
        .agg(count("*").alias("orders"), sum_money("paid").alias("paid"))
        .withColumn("cohort_month", F.min(MONTH).over(Window.partitionBy(BUYER_ID)))
    )
    months_since = (month_index(MONTH) - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("buyers"),
        F.sum("orders").alias("orders"),
        sum_money_rounded("paid").alias("revenue"),
    )
    cohort_size = first("buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("retention_pct", col("buyers") * 100 / cohort_size)


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the number of buyers with strictly worse values, so ties get the
    same score. Exact thresholds are derived from running counts over the distinct values; buyers
    are then compared against the thresholds, which avoids sorting them.
    """
    buyers = compute_buyer_rfm(open_inputs(spark, source))
    metric_exprs = {
        "recency_score": "double(-recency_days)",
        "frequency_score": "double(orders)",
        "monetary_score": "revenue",
    }
    stack_args = ", ".join(
        f"'{score_name}', {expr}" for score_name, expr in metric_exprs.items()
    )
    values = buyers.selectExpr(
        f"stack({len(metric_exprs)}, {stack_args}) AS (score, merit)"
    )
    ranked = with_running_totals(
        values.groupBy("score", "merit").count(), ["score"], ["merit"], ["count"]
    )
    quintile = F.expr("int(1 + 5 * (running_count - count) DIV total_count)").alias(
        "points"
    )
    thresholds = sorted(ranked.groupBy("score", quintile).min("merit").collect())

    def build_score_column(score_name: str) -> Column:
        result = lit(1)
        for _, quintile, lower_bound in (
            row for row in thresholds if row.score == score_name
        ):
            result = when(
                F.expr(metric_exprs[score_name]) >= lower_bound, quintile
            ).otherwise(result)
        return result

    return buyers.withColumns(
        {score_name: build_score_column(score_name) for score_name in metric_exprs}
    )


def repeat_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly new and returning buyers, repeat orders and mean days between orders.

    The gaps between orders that end in a month sum to the time from the buyer's last order before
    that month to their last order within it, so individual orders do not need to be sorted.
    """
    activity = (
        buyer_orders(open_inputs(spark, source))
        .groupBy(BUYER_ID, MONTH)
        .agg(
            count("*").alias("orders"),
            F.min(PURCHASED_AT).alias("first_at"),
            F.max(PURCHASED_AT).alias("last_at"),
        )
        .withColumn(
            "before", lag("last_at").over(Window.partitionBy(BUYER_ID).orderBy(MONTH))
        )
        .withColumn("since", coalesce("before", "first_at"))
    )
    new_buyers = count_if(isnull("before"))
    repeat_orders = F.sum("orders") - new_buyers
    total_gap_days = (
        F.sum(seconds_between("since", "last_at").cast("double")) / SECONDS_PER_DAY
    )
    return activity.groupBy(MONTH).agg(
        new_buyers.alias("new_buyers"),
        count("before").alias("returning_buyers"),
        repeat_orders.alias("repeat_orders"),
        try_divide(total_gap_days, repeat_orders).alias("avg_days_between"),
    )


def rolling_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily counts of active buyers over rolling 7, 30 and 90-day windows.

    Each purchase date starts an active interval that lasts until the window expires or the buyer's
    next purchase date. A buyer's intervals never overlap, so no distinct count is needed.
    """
    purchase_dates = (
        buyer_orders(open_inputs(spark, source))
        .select(BUYER_ID, "purchase_date")
        .distinct()
    )
    next_date = lead("purchase_date").over(
        Window.partitionBy(BUYER_ID).orderBy("purchase_date")
    )
    gap_days = least(
        datediff(next_date, "purchase_date"), lit(max(ACTIVITY_WINDOW_DAYS))
    )
    interval_counts = (
        purchase_dates.withColumn("gap", gap_days)
        .groupBy("purchase_date", "gap")
        .count()
    )
    interval_bounds = {
        f"active_{window_days}d": (
            "purchase_date",
            f"date_add(purchase_date, least(gap, {window_days}))",
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    }
    return count_daily_active_intervals(
        interval_counts, "purchase_date", interval_bounds
    )
