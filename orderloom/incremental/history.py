"""SCD Type 2 history tables with validity periods, for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct

from orderloom.operators.ordering import first_per_group
from orderloom.operators.runs import collapse_runs
from orderloom.plans.links import BUYER_ID, ZIP, buyer_orders, with_purchase_month
from orderloom.schemas import PURCHASED_AT, Table
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.parquet_tables import write_and_read_table

_VALIDITY_DDL = "valid_from timestamp_ntz, valid_to timestamp_ntz"

STATUS_HISTORY = Table(
    "order_status_history",
    f"order_id string, version int, order_status string, {_VALIDITY_DDL}, updates bigint",
)
ADDRESS_HISTORY = Table(
    "customer_address_history",
    f"{BUYER_ID} string, version int, {ZIP} int, state string, {_VALIDITY_DDL}, orders bigint",
)
PRICE_HISTORY = Table(
    "price_history",
    f"product_id string, seller_id string, version int, price double, {_VALIDITY_DDL}, orders bigint",
)


def order_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build order status history from the change feed, one row per period of unchanged status.

    Updates with the same order and timestamp are deduplicated, keeping the highest `update_id`.
    """
    updates = open_inputs(spark, source).order_updates
    deduplicated = first_per_group(
        updates, ["order_id", "changed_at"], [desc("update_id")]
    )
    runs = collapse_runs(deduplicated, "order_id", ["changed_at"], ["order_status"])
    return write_and_read_table(
        runs.withColumnRenamed("events", "updates"), output, STATUS_HISTORY
    )


def customer_address_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build address history, one row per run of a buyer's orders with the same zip and state."""
    inputs = open_inputs(spark, source)
    orders = buyer_orders(inputs, f"customer_{ZIP} AS {ZIP}", "customer_state AS state")
    runs = collapse_runs(orders, BUYER_ID, [PURCHASED_AT, "order_id"], [ZIP, "state"])
    return write_and_read_table(
        runs.withColumnRenamed("events", "orders"), output, ADDRESS_HISTORY
    )


def price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build price history per product and seller, one row per run of orders at the same price.

    The exports have no price list, so prices are derived from sales. Each order contributes its
    lowest positive price for the product and seller.
    """
    inputs = open_inputs(spark, source)
    valid_items = inputs.items.filter(
        "price > 0 AND product_id IS NOT NULL AND seller_id IS NOT NULL"
    )
    sales = (
        with_purchase_month(valid_items, inputs, PURCHASED_AT)
        .groupBy(
            struct("product_id", "seller_id").alias("offer"), PURCHASED_AT, "order_id"
        )
        .agg(F.min("price").alias("price"))
    )
    runs = collapse_runs(sales, "offer", [PURCHASED_AT, "order_id"], ["price"])
    return write_and_read_table(
        runs.selectExpr("*", "offer.*", "events AS orders"), output, PRICE_HISTORY
    )
