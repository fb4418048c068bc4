"""Partition and sort the fact tables so queries by month, day or order avoid a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderloom import defaults, schemas
from orderloom.functions.dates import validate_month
from orderloom.operators.frames import union_all
from orderloom.operators.skew import lookup_join
from orderloom.schemas import MONTH, Table
from orderloom.scratch import resolve_output_folder
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.parquet_tables import read_table, write_table

ORDERS_BY_MONTH = Table(
    "orders",
    f"{schemas.ORDERS.ddl}, purchase_date date, {MONTH} string",
    partition_by=(MONTH,),
    sort_by=("purchase_date", "order_id"),
)


def _define_order_child_table(name: str, source: schemas.Input) -> Table:
    """Define a child table partitioned by month and sorted by order id.

    Uses sorted ranges instead of hash buckets, as a single task would read a hot order's bucket.
    """
    ddl = f"{source.ddl}, {MONTH} string"
    return Table(name, ddl, partition_by=(MONTH,), sort_by=("order_id",))


ITEMS_BY_ORDER = _define_order_child_table("order_items", schemas.ITEMS)
PAYMENTS_BY_ORDER = _define_order_child_table("order_payments", schemas.PAYMENTS)
REVIEWS_BY_ORDER = _define_order_child_table("order_reviews", schemas.REVIEWS)

_CHILD_TABLE_BY_COUNT_COLUMN = {
    "item_rows": ITEMS_BY_ORDER,
    "payment_rows": PAYMENTS_BY_ORDER,
    "review_rows": REVIEWS_BY_ORDER,
}


def write_layout(inputs: Inputs, folder: str) -> None:
    """Write the typed orders and their child tables, partitioned by purchase month.

    Orders are sorted by day and child rows by order id. Undated orders, their child rows and
    orphan rows are written to the null month partition.
    """
    order_months = inputs.orders.select("order_id", MONTH)
    table_dfs = {
        ORDERS_BY_MONTH: inputs.orders,
        ITEMS_BY_ORDER: lookup_join(inputs.items, order_months, "order_id", "left"),
        PAYMENTS_BY_ORDER: lookup_join(
            inputs.payments, order_months, "order_id", "left"
        ),
        REVIEWS_BY_ORDER: lookup_join(inputs.reviews, order_months, "order_id", "left"),
    }
    map_concurrently(
        inputs.spark,
        lambda table: write_table(table_dfs[table], folder, table),
        table_dfs,
    )


def read_orders_for_month(spark: SparkSession, folder: str, month: str) -> DataFrame:
    """Return the stored orders for `month` with their item, payment and review row counts."""
    in_month = col(MONTH) == validate_month(month)
    orders = read_table(spark, folder, ORDERS_BY_MONTH).filter(in_month)
    child_rows = union_all(
        read_table(spark, folder, table)
        .filter(in_month)
        .selectExpr("order_id", f"'{name}' AS kind")
        for name, table in _CHILD_TABLE_BY_COUNT_COLUMN.items()
    )
    counts = child_rows.groupBy("order_id").agg(
        *(
            expr(f"count_if(kind = '{name}') AS {name}")
            for name in _CHILD_TABLE_BY_COUNT_COLUMN
        )
    )
    joined_df = orders.select("order_id", "purchase_date").join(
        counts, "order_id", "left"
    )
    return joined_df.fillna(0, list(_CHILD_TABLE_BY_COUNT_COLUMN))


def partitioned_layout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: str = defaults.REPORT_MONTH,
) -> DataFrame:
    """Write the partitioned fact tables, then read back the orders for `month`."""
    validate_month(month)
    folder = resolve_output_folder(spark, output)
    write_layout(open_inputs(spark, source), folder)
    return read_orders_for_month(spark, folder, month)
