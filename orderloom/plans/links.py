"""Common joins between input tables, shared across jobs.

Child rows are aggregated per order before joining to orders to avoid fan-out, and every
many-to-one join uses `lookup_join` to handle skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from orderloom.functions.measures import coalesce_unknown
from orderloom.functions.money import sum_money
from orderloom.operators.skew import lookup_join
from orderloom.schemas import (
    CUSTOMERS,
    ITEMS,
    MONTH,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    Input,
)
from orderloom.scratch import materialize
from orderloom.sources.inputs import Inputs

BUYER_ID = "customer_unique_id"
ZIP = "zip_code_prefix"


def dated_orders(inputs: Inputs) -> DataFrame:
    """Return orders with a valid purchase timestamp, regardless of status."""
    return inputs.orders.filter(f"{PURCHASED_AT} IS NOT NULL")


def filter_inputs_by_months(inputs: Inputs, months: Sequence[str]) -> Inputs:
    """Filter orders and their items, payments and customers to the given purchase months.

    The filtered orders are materialized first so Spark plans the joins using their actual size.
    """
    orders = materialize(
        inputs.orders.filter(col(MONTH).isin(*months)).select(*ORDERS.columns)
    )
    join_keys = {ITEMS: "order_id", PAYMENTS: "order_id", CUSTOMERS: "customer_id"}

    def read_filtered(table: Input) -> DataFrame:
        if table not in join_keys:
            return orders if table == ORDERS else inputs.as_found(table)
        selected_keys = orders.select(join_keys[table]).distinct()
        return lookup_join(
            inputs.raw(table), selected_keys, join_keys[table], "left_semi"
        )

    return Inputs(inputs.spark, read_filtered)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum the payments for each order id as `paid`."""
    valid_payments = payments.filter("order_id IS NOT NULL")
    return valid_payments.groupBy("order_id").agg(
        sum_money("payment_value").alias("paid")
    )


def with_payment_total(orders: DataFrame, inputs: Inputs) -> DataFrame:
    """Add each order's payment total as `paid`, defaulting to 0 if it has no payments."""
    return orders.join(payment_totals(inputs.payments), "order_id", "left").fillna(
        {"paid": 0.0}
    )


def with_customer(orders: DataFrame, inputs: Inputs, *columns: str) -> DataFrame:
    """Left join the given customer columns onto orders; they are null if no customer matches."""
    customers = inputs.customers.selectExpr("customer_id", *columns)
    return lookup_join(
        orders, customers, "customer_id", "left", keys_from=inputs.orders
    )


def with_customer_state(orders: DataFrame, inputs: Inputs, *columns: str) -> DataFrame:
    """Add the customer's raw `state`, defaulting to "unknown", and any extra customer columns."""
    joined = with_customer(orders, inputs, "customer_state", *columns)
    return joined.withColumn("state", coalesce_unknown("customer_state"))


def with_buyer(orders: DataFrame, inputs: Inputs, *columns: str) -> DataFrame:
    """Add the buyer id (one per person across customer records) and drop orders without one."""
    return with_customer(orders, inputs, BUYER_ID, *columns).filter(
        f"{BUYER_ID} IS NOT NULL"
    )


def buyer_orders(inputs: Inputs, *columns: str) -> DataFrame:
    """Return orders that have both a purchase timestamp and a buyer id."""
    return with_buyer(dated_orders(inputs), inputs, *columns)


def with_purchase_month(df: DataFrame, inputs: Inputs, *columns: str) -> DataFrame:
    """Inner join to dated orders, adding the purchase month and any extra order columns."""
    orders = dated_orders(inputs).selectExpr("order_id", MONTH, *columns)
    return lookup_join(df, orders, "order_id")


def aggregate_shipments(inputs: Inputs, *measures: Column) -> DataFrame:
    """Aggregate items to one row per order and seller, excluding null keys."""
    items = inputs.items.filter("order_id IS NOT NULL AND seller_id IS NOT NULL")
    return items.groupBy("order_id", "seller_id").agg(*measures)


def translated_products(inputs: Inputs) -> DataFrame:
    """Return products with their English `category`, null if missing or untranslated."""
    translation = inputs.translation.toDF("product_category_name", "category")
    return lookup_join(inputs.products, translation, "product_category_name", "left")


def with_category(df: DataFrame, inputs: Inputs, how: str = "left") -> DataFrame:
    """Add the product's English `category`, or "unknown"; an inner join drops unmatched rows."""
    categories = translated_products(inputs).select("product_id", "category")
    joined = lookup_join(df, categories, "product_id", how, keys_from=inputs.items)
    return joined.withColumn("category", coalesce_unknown("category"))


def geolocation_points(inputs: Inputs) -> DataFrame:
    """Return zip prefix, `lat` and `lng`; the coordinates are null unless all three are valid.

    Invalid coordinates are set to null rather than filtered out, because Spark would re-parse
    the strings for each filter predicate.
    """
    is_valid = "abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"
    is_valid += f" AND geolocation_{ZIP} IS NOT NULL"
    return inputs.geolocation.selectExpr(
        f"geolocation_{ZIP} AS {ZIP}",
        *(
            f"if({is_valid}, geolocation_{axis}, NULL) AS {axis}"
            for axis in ("lat", "lng")
        ),
    )


def compute_zip_centroids(inputs: Inputs) -> DataFrame:
    """Average `lat` and `lng` per zip prefix, materialized so joins are planned by actual size."""
    means = avg("lat").alias("lat"), avg("lng").alias("lng")
    return materialize(
        geolocation_points(inputs).groupBy(ZIP).agg(*means).filter("lat IS NOT NULL")
    )


def with_zip_centroid(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` to customers or sellers; null if no centroid matches."""
    join_key = f"{role}_{ZIP}"
    return lookup_join(
        df, centroids.toDF(join_key, f"{role}_lat", f"{role}_lng"), join_key, "left"
    )
