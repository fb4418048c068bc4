"""Match the order and review streams to pair deliveries with subsequent reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from orderloom import schemas
from orderloom.filesystem import join_path
from orderloom.functions.parsing import parse_columns
from orderloom.operators.keys import filter_to_batch_keys
from orderloom.operators.skew import lookup_join
from orderloom.schemas import DELIVERED_AT
from orderloom.session import map_concurrently
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.streaming.feed import Feed, Schedule, cached, replay

_MATCH_SCHEMA = schemas.Schema(
    "matches",
    "order_id string, delivered_at timestamp_ntz, review_id string, review_score int, "
    "answered_at timestamp_ntz",
)
_DELIVERY_COLUMNS = ("order_id", "delivered_at")
_REVIEW_COLUMNS = ("order_id", "review_id", "review_score", "answered_at")


class DeliveryReviewMatcher:
    """Matches each delivery with the reviews answered within `days` after it.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep both
    histories in executor state indefinitely and send all of an order's reviews to a single task.
    Instead, each side has a batch log, filtered to the order ids in the other side's current batch.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 14):
        self.folder = join_path(folder, "delivery_reviews")
        self.days = days

        def create_batch_log(name: str, columns: Sequence[str]) -> BatchLog:
            ddl = schemas.to_ddl(
                {column: _MATCH_SCHEMA.types[column] for column in columns}
            )
            return BatchLog(spark, join_path(self.folder, name), ddl, "order_id")

        self._deliveries = create_batch_log("deliveries", _DELIVERY_COLUMNS)
        self._answers = create_batch_log("answers", _REVIEW_COLUMNS)
        self._matches = create_batch_log("matches", _MATCH_SCHEMA.columns)

    def start(
        self, order_feed: Feed, review_feed: Feed, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        deliveries = parse_columns(
            order_feed.stream(), schemas.ORDERS.types
        ).selectExpr("order_id", f"{DELIVERED_AT} AS delivered_at")
        reviews = parse_columns(review_feed.stream(), schemas.REVIEWS.types).selectExpr(
            "order_id",
            "review_id",
            "review_score",
            "review_answer_timestamp AS answered_at",
        )
        events = deliveries.unionByName(reviews, allowMissingColumns=True).filter(
            "order_id IS NOT NULL AND coalesce(delivered_at, answered_at) IS NOT NULL"
        )
        return schedule.start(events, self.folder, self._write_batch)

    def read(self) -> DataFrame:
        """Return one row per match, plus unmatched deliveries with null review columns."""
        last_batch_id = self._matches.last_batch()
        matches = self._matches.read(last_batch_id)
        unmatched_deliveries = self._deliveries.read(last_batch_id).join(
            matches.select("order_id").distinct(), "order_id", "left_anti"
        )
        return matches.unionByName(unmatched_deliveries, allowMissingColumns=True)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            deliveries = batch_df.filter("delivered_at IS NOT NULL").select(
                *_DELIVERY_COLUMNS
            )
            reviews = batch_df.filter("answered_at IS NOT NULL").select(
                *_REVIEW_COLUMNS
            )
            self._deliveries.add(deliveries, batch_id)
            self._answers.add(reviews, batch_id)
            known_deliveries = filter_to_batch_keys(
                self._deliveries.read(batch_id), reviews, "order_id"
            )
            previous_reviews = filter_to_batch_keys(
                self._answers.read(batch_id - 1), deliveries, "order_id"
            )
            matches = self._pair(reviews, known_deliveries).union(
                self._pair(previous_reviews, deliveries)
            )
            self._matches.add(matches, batch_id)

    def _pair(self, reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
        deadline = col("delivered_at") + make_dt_interval(lit(self.days))
        return (
            lookup_join(reviews, deliveries, "order_id")
            .filter(col("answered_at").between(col("delivered_at"), deadline))
            .selectExpr(*_MATCH_SCHEMA.columns)
        )


def stream_delivery_review_match(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the raw orders and reviews and return every delivery with any matching reviews."""
    inputs = open_inputs(spark, source)
    tables = schemas.ORDERS, schemas.REVIEWS
    folder = resolve_resumable_folder(
        inputs, output, "stream_delivery_review_match", *tables
    )
    matcher = DeliveryReviewMatcher(spark, folder)
    feeds = map_concurrently(
        spark, lambda table: replay(inputs, table, matcher.folder), tables
    )
    matcher.start(feeds[schemas.ORDERS], feeds[schemas.REVIEWS]).awaitTermination()
    return matcher.read()
