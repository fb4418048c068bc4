"""Incremental monthly revenue aggregation over the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom import schemas
from orderloom.filesystem import join_path
from orderloom.functions.measures import coalesce_unknown
from orderloom.functions.money import round2, sum_money
from orderloom.operators.keys import filter_to_batch_keys
from orderloom.schemas import MONTH
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.sources.versions import VersionedDataset
from orderloom.streaming.feed import Feed, Schedule, cached, replay


class MonthlyRevenue:
    """Publishes payment count, paid orders and revenue per purchase month after every batch.

    Payments without a matching, dated order are grouped under "unknown". Late payments are never
    dropped, so a batch log tracks every paid order id. Each batch is pre-aggregated by order before
    it is joined to that log and the orders, which avoids skew from hot keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = join_path(folder, "monthly_revenue")
        self._paid = BatchLog(
            spark, join_path(self.folder, "paid"), "order_id string", "order_id"
        )
        self._totals = VersionedDataset(
            spark,
            join_path(self.folder, "totals"),
            f"{MONTH} string, payments bigint, paid_orders bigint, revenue double",
        )

    def start(
        self, feed: Feed, inputs: Inputs, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        order_months = inputs.orders.select("order_id", MONTH)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                self.per_order(batch_df, order_months, batch_id)
            ) as order_totals:
                self._paid.add(
                    order_totals.filter("paid_orders = 1").select("order_id"), batch_id
                )
                previous_totals = self._totals.read(range(batch_id)[-1:]).drop(
                    "version"
                )
                by_month = previous_totals.unionByName(
                    order_totals.drop("order_id")
                ).groupBy(MONTH)
                count_exprs = (
                    F.sum(name).alias(name) for name in ("payments", "paid_orders")
                )
                self._totals.write(
                    by_month.agg(*count_exprs, sum_money("revenue").alias("revenue")),
                    batch_id,
                )

        payments = inputs.replacing(schemas.PAYMENTS, feed.stream()).payments
        return schedule.start(
            payments.select("order_id", "payment_value"), self.folder, write_batch
        )

    def per_order(
        self, batch_df: DataFrame, order_months: DataFrame, batch_id: int
    ) -> DataFrame:
        """Aggregate a batch by order. `paid_orders` is 1 if the order has no earlier payment."""
        previously_paid = self._paid.read(batch_id - 1).withColumn(
            "paid_before", lit(True)
        )
        return (
            batch_df.groupBy("order_id")
            .agg(
                count("*").alias("payments"),
                sum_money("payment_value").alias("revenue"),
            )
            .join(
                filter_to_batch_keys(order_months, batch_df, "order_id"),
                "order_id",
                "left",
            )
            .join(
                filter_to_batch_keys(previously_paid, batch_df, "order_id"),
                "order_id",
                "left",
            )
            .withColumn(
                "paid_orders", expr("int(order_id IS NOT NULL AND paid_before IS NULL)")
            )
            .withColumn(MONTH, coalesce_unknown(MONTH))
            .drop("paid_before")
        )

    def read(self) -> DataFrame:
        return self._totals.latest().withColumn("revenue", round2(col("revenue")))


def stream_monthly_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the raw payments and return the latest published totals per purchase month."""
    inputs = open_inputs(spark, source)
    folder = resolve_resumable_folder(
        inputs, output, "stream_monthly_revenue", schemas.PAYMENTS, schemas.ORDERS
    )
    revenue = MonthlyRevenue(spark, folder)
    revenue.start(
        replay(inputs, schemas.PAYMENTS, revenue.folder), inputs
    ).awaitTermination()
    return revenue.read()
