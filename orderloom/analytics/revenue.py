"""Revenue reconciliation, growth, breakdowns and installment schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    map_from_entries,
    rint,
    struct,
    substring,
    try_divide,
    when,
)

from orderloom.functions.dates import to_year_month, month_start
from orderloom.functions.measures import coalesce_unknown
from orderloom.functions.money import to_cents, round2, sum_money_rounded, sum_money
from orderloom.plans.links import (
    BUYER_ID,
    dated_orders,
    with_category,
    with_purchase_month,
    with_customer_state,
)
from orderloom.schemas import MONTH
from orderloom.sources.inputs import Source, open_inputs

ALL = "ALL"
MAX_INSTALLMENTS = 120


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile payments against billed item totals by month and outcome.

    Every order ID in orders, items or payments is assigned exactly one outcome.
    """
    inputs = open_inputs(spark, source)
    items = inputs.items.selectExpr("order_id", "true AS is_item", "item_revenue")
    payments = inputs.payments.selectExpr(
        "order_id", "false AS is_item", "payment_value"
    )
    balances = (
        items.unionByName(payments, allowMissingColumns=True)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr("any(is_item) AS has_items"),
            expr("any(NOT is_item) AS has_payments"),
            sum_money_rounded("payment_value").alias("paid"),
            sum_money_rounded("item_revenue").alias("billed"),
        )
    )
    orders = inputs.orders.selectExpr("order_id", MONTH, "true AS is_known")
    outcome = expr("""CASE WHEN is_known IS NULL THEN 'unknown_order'
                WHEN has_items IS NOT TRUE THEN 'no_items'
                WHEN has_payments IS NOT TRUE THEN 'no_payments'
                WHEN paid = billed THEN 'matched'
                WHEN paid > billed THEN 'overpaid'
                ELSE 'underpaid' END""")
    return (
        orders.join(balances, "order_id", "full")
        .groupBy(coalesce_unknown(MONTH).alias(MONTH), outcome.alias("outcome"))
        .agg(
            count("*").alias("orders"),
            sum_money_rounded("paid").alias("paid"),
            sum_money_rounded("billed").alias("billed"),
        )
        .withColumn("difference", round2(expr("paid - billed")))
    )


def revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute item revenue, growth and year-to-date revenue per category for every calendar month.

    Month-over-month and year-over-year growth are percentages, and are null if the comparison month
    had no revenue or precedes the start of the data.
    """
    inputs = open_inputs(spark, source)
    items = with_category(with_purchase_month(inputs.items, inputs), inputs)
    monthly_sales = items.groupBy("category", MONTH).agg(
        sum_money_rounded("item_revenue").alias("revenue")
    )

    # Collapse to one row per category, each with at most one map entry per calendar month.
    series = monthly_sales.groupBy("category").agg(
        map_from_entries(collect_list(struct(MONTH, "revenue"))).alias("by_month"),
        F.min(month_start(MONTH)).alias("first"),
        F.max(month_start(MONTH)).alias("last"),
    )
    months = expr("sequence(min(first) OVER (), max(last) OVER (), INTERVAL 1 MONTH)")
    dense_series = (
        series.withColumn("months", months)
        .withColumn("start", explode("months"))
        .withColumn(MONTH, to_year_month("start"))
        .selectExpr("category", MONTH, f"coalesce(by_month[{MONTH}], 0) AS revenue")
    )

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(
            Window.partitionBy("category").orderBy(MONTH)
        )
        return try_divide((col("revenue") - prior_revenue) * 100, prior_revenue)

    ytd_window = Window.partitionBy("category", substring(MONTH, 1, 4)).orderBy(MONTH)
    return dense_series.withColumns(
        {
            "ytd_revenue": rint(F.sum(to_cents("revenue")).over(ytd_window)) / 100,
            "mom_pct": compute_growth_pct(1),
            "yoy_pct": compute_growth_pct(12),
        }
    )


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split each month's change in item revenue into new products, lost products, volume and price.

    For a product sold in both months, the volume effect is the change in units times the previous
    revenue per unit, and the price effect is the remainder. The four unrounded effects bridge
    `previous_revenue` to `revenue`. Items with a null product ID or revenue are excluded.
    """
    inputs = open_inputs(spark, source)
    monthly_sales = (
        with_purchase_month(inputs.items.filter("product_id IS NOT NULL"), inputs)
        .groupBy("product_id", month_start(MONTH).alias("start"))
        .agg(
            count("item_revenue").alias("units"),
            sum_money("item_revenue").alias("amount"),
        )
        .filter("units > 0")
    )
    measure_cols = ("units", "amount", "units_before", "amount_before")
    month_over_month = (
        monthly_sales.selectExpr(
            "product_id",
            "stack(2, start, units, amount, 0L, 0D, add_months(start, 1), 0L, 0D, units, amount) "
            f"AS (start, {', '.join(measure_cols)})",
        )
        .groupBy("product_id", "start")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in measure_cols))
    )
    sold_in_both_months = "units > 0 AND units_before > 0"
    revenue_at_prior_price = "units * amount_before / units_before"
    effects = {
        "new_products": "if(units_before = 0, amount, 0)",
        "lost_products": "if(units = 0, -amount_before, 0)",
        "volume_effect": f"if({sold_in_both_months}, {revenue_at_prior_price} - amount_before, 0)",
        "price_effect": f"if({sold_in_both_months}, amount - {revenue_at_prior_price}, 0)",
    }
    bridge = month_over_month.groupBy(to_year_month("start").alias(MONTH)).agg(
        sum_money_rounded("amount_before").alias("previous_revenue"),
        *(expr(f"sum({effect}) AS {name}") for name, effect in effects.items()),
        sum_money_rounded("amount").alias("revenue"),
    )
    # Drop the last row, which is the month after the data ends.
    is_in_range = expr(f"{MONTH} < max({MONTH}) OVER ()")
    return (
        bridge.withColumn("has_begun", is_in_range)
        .filter("has_begun")
        .drop("has_begun")
    )


def sales_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Build a month/state/category cube of revenue, item rows, and exact order and buyer counts.

    A rolled-up dimension is labeled "ALL" and sets a bit in `level`: 4 for month, 2 for state and
    1 for category.

    A naive cube with two distinct counts would expand every item row 24 times, so items are
    pre-aggregated per order. Each order has one month and one state, so order counts are additive
    across those dimensions and only buyers still need to be deduplicated.
    """
    inputs = open_inputs(spark, source)
    per_order = (
        with_category(inputs.items.filter("order_id IS NOT NULL"), inputs)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(sum_money("item_revenue").alias("revenue"), count("*").alias("item_rows"))
    )
    orders = with_customer_state(dated_orders(inputs), inputs, BUYER_ID)
    base_keys = [BUYER_ID, "category"]
    grouping_sets = [
        [*base_keys, MONTH, "state"],
        [*base_keys, MONTH],
        [*base_keys, "state"],
        base_keys,
    ]
    per_buyer = (
        per_order.join(orders, "order_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("item_rows").alias("item_rows"),
            count("*").alias("orders"),
        )
    )
    dimensions = [MONTH, "state", "category"]
    return (
        per_buyer.groupBy(*dimensions)
        .agg(
            sum_money_rounded("revenue").alias("revenue"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("orders").alias("orders"),
            count(BUYER_ID).alias("unique_customers"),
        )
        .selectExpr(
            f"nvl2({MONTH}, 0, 4) + nvl2(state, 0, 2) + nvl2(category, 0, 1) AS level",
            *(
                f"coalesce({dimension}, '{ALL}') AS {dimension}"
                for dimension in dimensions
            ),
            "revenue",
            "item_rows",
            "orders",
            "unique_customers",
        )
    )


def installment_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each purchase month's payments to the months in which their installments are due.

    Installments are equal and start in the purchase month; a null or out-of-range count defaults
    to one. Payments are pre-aggregated by plan length, so only the aggregated rows are exploded.
    """
    inputs = open_inputs(spark, source)
    installment_count = col("payment_installments")
    plan_length = when(
        installment_count.between(1, MAX_INSTALLMENTS), installment_count
    ).otherwise(1)
    plans = (
        with_purchase_month(inputs.payments.filter("payment_value IS NOT NULL"), inputs)
        .groupBy(MONTH, plan_length.alias("length"))
        .agg(count("*").alias("payments"), sum_money("payment_value").alias("amount"))
    )
    due_month = to_year_month(add_months(month_start(MONTH), "delay"))
    return (
        plans.withColumn("delay", explode(expr("sequence(0, length - 1)")))
        .groupBy(MONTH, due_month.alias("due_year_month"))
        .agg(
            F.sum("payments").alias("installments"),
            F.sum(expr("amount / length")).alias("amount_due"),
        )
    )
