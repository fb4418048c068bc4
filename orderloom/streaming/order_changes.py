"""Streaming jobs for the order change feed: order upserts and hourly status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom import schemas
from orderloom.filesystem import join_path
from orderloom.functions.dates import truncate_to_hour
from orderloom.functions.measures import coalesce_unknown, order_timeline_columns
from orderloom.incremental.order_store import OrderStore
from orderloom.operators.keys import filter_to_batch_keys
from orderloom.schemas import MONTH
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.streaming.feed import Feed, Schedule, cached, replay


class CurrentOrders:
    """Upserts each batch of changes into a stored order table.

    The table is the only state. The merge ignores updates that are not newer than the stored row,
    so duplicate messages, out-of-order messages and retried batches are safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = join_path(folder, "current_orders")
        self._table = OrderStore(spark, join_path(self.folder, "orders"))

    def start(
        self, feed: Feed, inputs: Inputs, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        if not self._table.exists():
            self._table.start_from(inputs.orders)
        updates = inputs.replacing(schemas.ORDER_UPDATES, feed.stream()).order_updates
        return schedule.start(
            updates, self.folder, lambda batch_df, _: self._table.merge(batch_df)
        )

    def read(self) -> DataFrame:
        """Return the current state of each order, with its purchase period and delivery metrics."""
        return self._table.read().withColumns(order_timeline_columns())


def stream_order_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the orders and return each order's status and delivery delay."""
    inputs = open_inputs(spark, source)
    tables = schemas.ORDER_UPDATES, schemas.ORDERS
    orders = CurrentOrders(
        spark, resolve_resumable_folder(inputs, output, "stream_order_upsert", *tables)
    )
    orders.start(
        replay(inputs, schemas.ORDER_UPDATES, orders.folder), inputs
    ).awaitTermination()
    return orders.read().select(
        "order_id",
        "order_status",
        MONTH,
        "delivery_days",
        "late_delivery_days",
        "is_late_delivery",
        "last_update_id",
    )


class StatusCounts:
    """Maintains hourly counts of status changes. Each batch writes only the hours it affects.

    Messages are deduplicated against a log of all update ids. No watermark is used because it
    would drop late messages and evict ids whose duplicates may still arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = join_path(folder, "status_counts")
        self._seen = BatchLog(
            spark, join_path(self.folder, "seen"), "update_id bigint", "update_id"
        )
        self._counts = BatchLog(
            spark,
            join_path(self.folder, "counts"),
            "hour_start timestamp_ntz, order_status string, updates bigint, late_updates bigint",
            "hour_start",
            _sum_hourly_counts,
        )

    def start(self, feed: Feed, schedule: Schedule = Schedule()) -> StreamingQuery:
        messages = feed.stream().select(
            "update_id",
            truncate_to_hour("changed_at").alias("hour_start"),
            coalesce_unknown("order_status").alias("order_status"),
            lit(1).alias("updates"),
            expr(
                "if(received_at > changed_at + INTERVAL 1 HOUR, 1, 0) AS late_updates"
            ),
        )
        return schedule.start(messages, self.folder, self._write_batch)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = filter_to_batch_keys(
            self._seen.read(batch_id - 1), batch_df, "update_id"
        )
        # An anti join would be pushed below the deduplication and process every duplicate.
        flagged_df = batch_df.dropDuplicates(["update_id"]).join(
            seen_ids.withColumn("is_seen", lit(True)), "update_id", "left"
        )
        with cached(flagged_df.filter("is_seen IS NULL")) as new_updates:
            self._seen.add(new_updates.select("update_id"), batch_id)
            self._counts.add(_sum_hourly_counts(new_updates), batch_id)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("updates", "late_updates"))
    return counts.groupBy("hour_start", "order_status").agg(*agg_exprs)


def stream_status_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the change feed and count total and late updates per hour and status."""
    inputs = open_inputs(spark, source)
    folder = resolve_resumable_folder(
        inputs, output, "stream_status_counts", schemas.ORDER_UPDATES
    )
    counts = StatusCounts(spark, folder)
    counts.start(
        replay(inputs, schemas.ORDER_UPDATES, counts.folder)
    ).awaitTermination()
    return counts.read()
