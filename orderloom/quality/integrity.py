"""Key integrity and order consistency checks for raw tables. Clean data returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orderloom import schemas
from orderloom.functions.money import sum_money_rounded
from orderloom.functions.parsing import parse_columns
from orderloom.operators.frames import union_all
from orderloom.operators.keys import find_invalid_keys, find_orphan_keys
from orderloom.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    CARRIER_HANDOVER_AT,
    PURCHASED_AT,
    Input,
)
from orderloom.sources.inputs import Source, open_inputs

_PRIMARY_KEYS = {
    schemas.ORDERS: ["order_id"],
    schemas.CUSTOMERS: ["customer_id"],
    schemas.PRODUCTS: ["product_id"],
    schemas.SELLERS: ["seller_id"],
    schemas.REVIEWS: ["review_id"],
    schemas.ITEMS: ["order_id", "order_item_id"],
    schemas.PAYMENTS: ["order_id", "payment_sequential"],
}

# Each entry is (child table, foreign key column, parent table).
_FOREIGN_KEYS = (
    (schemas.ORDERS, "customer_id", schemas.CUSTOMERS),
    (schemas.ITEMS, "order_id", schemas.ORDERS),
    (schemas.ITEMS, "product_id", schemas.PRODUCTS),
    (schemas.ITEMS, "seller_id", schemas.SELLERS),
    (schemas.PAYMENTS, "order_id", schemas.ORDERS),
    (schemas.REVIEWS, "order_id", schemas.ORDERS),
)

_CONSISTENCY_CHECKS = {
    "no_purchase_time": f"{PURCHASED_AT} IS NULL",
    "approved_before_purchase": f"{APPROVED_AT} < {PURCHASED_AT}",
    "handover_before_approval": f"{CARRIER_HANDOVER_AT} < {APPROVED_AT}",
    "delivered_before_handover": f"{DELIVERED_AT} < {CARRIER_HANDOVER_AT}",
    "delivered_before_purchase": f"{DELIVERED_AT} < {PURCHASED_AT}",
    "delivered_without_time": f"order_status = 'delivered' AND {DELIVERED_AT} IS NULL",
    "canceled_but_delivered": f"order_status = 'canceled' AND {DELIVERED_AT} IS NOT NULL",
    "no_items": "has_items IS NOT TRUE",
    "no_payments": "has_payments IS NOT TRUE",
}


def primary_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate values in primary keys and the child tables' natural keys.

    `key_id` is the key's id and `key_number` is its sequence number within the order, if any.
    """
    inputs = open_inputs(spark, source)

    def check_primary_key(table: Input, key_columns: list[str]) -> DataFrame:
        return find_invalid_keys(inputs.typed(table), key_columns).selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_columns[0]} AS key_id",
            f"int({key_columns[1] if key_columns[1:] else 'NULL'}) AS key_number",
            "if(has_null, 'null_key', 'repeated_key') AS problem",
            "row_count",
        )

    return union_all(
        check_primary_key(table, key_columns)
        for table, key_columns in _PRIMARY_KEYS.items()
    )


def foreign_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan ids in the star schema's six foreign key relationships.

    An unknown customer does not block a load, because the build assigns it no display id.
    """
    inputs = open_inputs(spark, source)

    def check_foreign_key(child: Input, key: str, parent: Input) -> DataFrame:
        return find_orphan_keys(inputs.raw(child), inputs.raw(parent), key).selectExpr(
            f"'{child.name}' AS child_table",
            f"'{key}' AS key_column",
            f"{key} AS missing_id",
            "row_count",
            f"{parent != schemas.CUSTOMERS} AS blocks_load",
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in _FOREIGN_KEYS)


def repeated_rows_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders with duplicate item, payment or review rows, and the amount the duplicates add.

    Rows are compared on raw values, before type coercion. The build does not deduplicate them, so
    reported revenue includes `surplus_amount`.
    """
    inputs = open_inputs(spark, source)

    def find_duplicates(table: Input, amount_expr: str) -> DataFrame:
        duplicates = (
            inputs.raw(table).groupBy(*table.columns).count().filter("count > 1")
        )
        return parse_columns(duplicates, table.types).selectExpr(
            f"'{table.name}' AS table_name",
            "order_id",
            "count - 1 AS surplus_rows",
            f"(count - 1) * {amount_expr} AS surplus_amount",
        )

    duplicate_dfs = [
        find_duplicates(schemas.ITEMS, "(price + freight_value)"),
        find_duplicates(schemas.PAYMENTS, "payment_value"),
        find_duplicates(schemas.REVIEWS, "0D"),
    ]
    return (
        union_all(duplicate_dfs)
        .groupBy("table_name", "order_id")
        .agg(
            F.sum("surplus_rows").alias("surplus_rows"),
            sum_money_rounded("surplus_amount").alias("surplus_amount"),
        )
    )


def order_consistency_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check each order's timestamps, status and child rows, returning one row per violation."""
    inputs = open_inputs(spark, source)
    items = inputs.raw(schemas.ITEMS).selectExpr("order_id", "true AS is_item")
    payments = inputs.raw(schemas.PAYMENTS).selectExpr("order_id", "false AS is_item")
    child_flags = (
        items.union(payments)
        .groupBy("order_id")
        .agg(
            expr("any(is_item) AS has_items"), expr("any(NOT is_item) AS has_payments")
        )
    )
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _CONSISTENCY_CHECKS.items()
    )
    return (
        inputs.orders.join(child_flags, "order_id", "left")
        .selectExpr("order_id", f"explode(array({check_exprs})) AS problem")
        .filter("problem IS NOT NULL")
    )
