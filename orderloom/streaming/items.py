"""Streaming jobs for order items: validated ingestion and an incremental seller ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom import defaults, schemas
from orderloom.filesystem import join_path
from orderloom.functions.money import round2, sum_money_rounded, sum_money
from orderloom.operators.keys import filter_to_batch_keys
from orderloom.operators.ordering import top_k
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import dated_orders
from orderloom.schemas import MONTH
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.sources.versions import VersionedDataset
from orderloom.streaming.feed import Feed, Schedule, cached, replay

ACCEPTED = "accepted"

# Parent tables for the foreign key checks. The first failure in this order is reported.
_PARENT_INPUTS = {
    "order": schemas.ORDERS,
    "product": schemas.PRODUCTS,
    "seller": schemas.SELLERS,
}


class ItemIngest:
    """Appends typed items to a fact table and quarantines those with an unmatched foreign key.

    Both tables store one version per batch, so reprocessing a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = join_path(folder, "item_ingest")
        item_ddl = f"{schemas.ITEMS.ddl}, item_revenue double"
        self._accepted = VersionedDataset(
            spark, join_path(self.folder, "items"), item_ddl
        )
        quarantine_path = join_path(self.folder, "quarantine")
        self._rejected = VersionedDataset(
            spark, quarantine_path, f"{item_ddl}, outcome string"
        )

    def start(
        self, feed: Feed, inputs: Inputs, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                _with_validation_outcome(inputs.replacing(schemas.ITEMS, batch_df))
            ) as validated_df:
                is_accepted = col("outcome") == ACCEPTED
                self._accepted.write(
                    validated_df.filter(is_accepted).drop("outcome"), batch_id
                )
                self._rejected.write(validated_df.filter(~is_accepted), batch_id)

        return schedule.start(feed.stream(), self.folder, write_batch)

    def accepted(self) -> DataFrame:
        return self._accepted.read().drop("version")

    def quarantine(self) -> DataFrame:
        return self._rejected.read().drop("version")


def _with_validation_outcome(inputs: Inputs) -> DataFrame:
    flagged_df = inputs.items
    for name, parent in _PARENT_INPUTS.items():
        join_key = f"{name}_id"
        parent_keys = filter_to_batch_keys(
            inputs.raw(parent).selectExpr(join_key, f"true AS has_{name}"),
            inputs.items,
            join_key,
        )
        flagged_df = lookup_join(
            flagged_df, parent_keys, join_key, "left", keys_from=inputs.items
        )
    when_clauses = (
        f"WHEN {name}_id IS NOT NULL AND has_{name} IS NULL THEN 'unknown_{name}'"
        for name in _PARENT_INPUTS
    )
    outcome_expr = f"CASE {' '.join(when_clauses)} ELSE '{ACCEPTED}' END AS outcome"
    return flagged_df.selectExpr(*inputs.items.columns, outcome_expr)


def stream_item_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest the raw items as a stream and return row count, orders and revenue per outcome."""
    inputs = open_inputs(spark, source)
    tables = schemas.ITEMS, *_PARENT_INPUTS.values()
    ingest = ItemIngest(
        spark, resolve_resumable_folder(inputs, output, "stream_item_ingest", *tables)
    )
    ingest.start(
        replay(inputs, schemas.ITEMS, ingest.folder), inputs
    ).awaitTermination()
    return (
        ingest.accepted()
        .withColumn("outcome", lit(ACCEPTED))
        .unionByName(ingest.quarantine())
        .groupBy("outcome")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("orders"),
            sum_money_rounded("item_revenue").alias("revenue"),
        )
    )


class SellerLeaderboard:
    """Publishes the top sellers for the months affected by each batch of items.

    A batch log stores every seller's monthly total, so a seller can re-enter the ranking and
    late-arriving items are never dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, size: int = defaults.RANKING_SIZE
    ):
        self.folder = join_path(folder, "seller_leaderboard")
        self.size = size
        sales_ddl = "seller_id string, revenue double, units_sold bigint"
        self._totals = BatchLog(
            spark,
            join_path(self.folder, "totals"),
            f"{MONTH} string, {sales_ddl}",
            MONTH,
            _aggregate_seller_totals,
        )
        ranking_ddl = f"{MONTH} string, position int, {sales_ddl}, batch bigint"
        self._rankings = BatchLog(
            spark,
            join_path(self.folder, "rankings"),
            ranking_ddl,
            MONTH,
            _get_latest_rankings,
        )

    def start(
        self, feed: Feed, inputs: Inputs, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        order_months = dated_orders(inputs).select("order_id", MONTH)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            dated_sales = lookup_join(
                batch_df,
                filter_to_batch_keys(order_months, batch_df, "order_id"),
                "order_id",
            )
            with cached(_aggregate_seller_totals(dated_sales)) as batch_totals:
                self._totals.add(batch_totals, batch_id)
                affected_months = [
                    month
                    for (month,) in batch_totals.select(MONTH).distinct().collect()
                ]
            totals = self._totals.read(batch_id).filter(
                col(MONTH).isin(affected_months)
            )
            totals = totals.withColumn("revenue", round2(col("revenue")))
            top_sellers = top_k(
                totals, [MONTH], [desc("revenue"), "seller_id"], self.size
            )
            self._rankings.add(
                top_sellers.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
            )

        items = inputs.replacing(schemas.ITEMS, feed.stream()).items.filter(
            "seller_id IS NOT NULL"
        )
        units_expr = "int(order_item_id IS NOT NULL) AS units_sold"
        sales = items.selectExpr(
            "order_id", "seller_id", "item_revenue AS revenue", units_expr
        )
        return schedule.start(sales, self.folder, write_batch)

    def read(self) -> DataFrame:
        return self._rankings.read().drop("batch")


def _aggregate_seller_totals(sales: DataFrame) -> DataFrame:
    agg_exprs = sum_money("revenue").alias("revenue"), F.sum("units_sold").alias(
        "units_sold"
    )
    return sales.groupBy(MONTH, "seller_id").agg(*agg_exprs)


def _get_latest_rankings(rankings: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch").over(Window.partitionBy(MONTH))
    return (
        rankings.withColumn("latest", latest_batch_id)
        .filter("batch = latest")
        .drop("latest")
    )


def stream_seller_leaderboard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the raw items into the leaderboard and return the top ten sellers per month."""
    inputs = open_inputs(spark, source)
    folder = resolve_resumable_folder(
        inputs, output, "stream_seller_leaderboard", schemas.ITEMS, schemas.ORDERS
    )
    leaderboard = SellerLeaderboard(spark, folder)
    leaderboard.start(
        replay(inputs, schemas.ITEMS, leaderboard.folder), inputs
    ).awaitTermination()
    return leaderboard.read()
