"""Quarantine and replay for the items, payments and reviews of late-arriving orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from orderloom import schemas
from orderloom.filesystem import join_path
from orderloom.operators.frames import union_all
from orderloom.operators.skew import lookup_join
from orderloom.schemas import Input
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.sources.versions import VersionedDataset

LOADED = "loaded"
RELEASED = "released"
WAITING = "waiting"


class TableWithQuarantine:
    """A child table together with its quarantined rows.

    Each load or replay commits one version with two partitions: newly accepted rows and all rows
    still in quarantine. A row therefore moves from the quarantine to the table atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Input):
        self.table = table
        self._passes = VersionedDataset(
            spark, join_path(folder, table.keyword), f"{table.ddl}, outcome string"
        )

    def load(self, df: DataFrame, orders: DataFrame) -> None:
        """Run the initial load of typed rows; a no-op if it has already been committed."""
        self._passes.write(self._sort_out(df, orders, LOADED), 0, ["outcome"])

    def replay(self, orders: DataFrame) -> None:
        """Release the quarantined rows of the given orders."""
        self._passes.append(
            self._sort_out(self.quarantine(), orders, RELEASED), ["outcome"]
        )

    def admitted(self) -> DataFrame:
        return self._passes.read().filter(col("outcome") != WAITING).drop("version")

    def quarantine(self) -> DataFrame:
        return self._passes.latest().filter(col("outcome") == WAITING)

    def _sort_out(
        self, df: DataFrame, orders: DataFrame, accepted_outcome: str
    ) -> DataFrame:
        order_ids = orders.selectExpr("order_id", "true AS has_arrived").distinct()
        outcome_expr = f"if(has_arrived OR order_id IS NULL, '{accepted_outcome}', '{WAITING}') AS outcome"
        joined = lookup_join(df, order_ids, "order_id", "left")
        return joined.selectExpr(*self.table.columns, outcome_expr)


def quarantine_replay(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the child tables, then release quarantined rows whose orders are in the change feed.

    Returns row and order counts per table and outcome (loaded, released or waiting). A rerun on
    the same output may use different updates, but the initial load inputs must be unchanged.
    """
    inputs = open_inputs(spark, source)
    child_tables = (schemas.ITEMS, schemas.PAYMENTS, schemas.REVIEWS)
    folder = resolve_resumable_folder(
        inputs, output, "quarantine_replay", *child_tables, schemas.ORDERS
    )

    def load_and_replay(table: Input) -> DataFrame:
        target = TableWithQuarantine(spark, folder, table)
        target.load(inputs.typed(table), inputs.raw(schemas.ORDERS))
        target.replay(inputs.raw(schemas.ORDER_UPDATES))
        stored = target.admitted().unionByName(target.quarantine())
        return stored.selectExpr(f"'{table.name}' AS table_name", "outcome", "order_id")

    return (
        union_all(map_concurrently(spark, load_and_replay, child_tables).values())
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"), count_distinct("order_id").alias("orders"))
    )
