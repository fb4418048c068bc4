"""A merge-on-read order table that supports batch upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from orderloom import defaults, schemas
from orderloom.errors import MissingInputError
from orderloom.filesystem import join_path
from orderloom.functions.dates import to_year_month, timestamp_ntz_literal
from orderloom.operators.keys import filter_to_batch_keys
from orderloom.operators.ordering import first_per_group, range_sort
from orderloom.schemas import MONTH, PURCHASED_AT, Schema
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.sources.versions import VersionedDataset

_ROW_SCHEMA = Schema(
    "orders",
    f"{schemas.ORDERS.ddl}, {MONTH} string, changed_at timestamp_ntz, last_update_id bigint, "
    "action string",
)


def _get_latest_records(df: DataFrame) -> DataFrame:
    return first_per_group(
        df, ["order_id"], [desc("changed_at"), desc("last_update_id")]
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest typed update by `changed_at`, breaking ties by highest id."""
    latest = _get_latest_records(
        updates.withColumnRenamed("update_id", "last_update_id")
    )
    return latest.withColumn(MONTH, to_year_month(PURCHASED_AT))


def upsert_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert whole rows by `order_id`. `changes` must have one row per order."""
    return orders.join(changes, "order_id", "left_anti").unionByName(changes)


class OrderStore:
    """A snapshot of all orders, partitioned by month, plus the deltas merged since.

    A merge writes only the changed rows and commits them atomically. After `merges_per_snapshot`
    merges, the deltas are compacted into a new snapshot to keep reads cheap.
    Superseded snapshots are retained for readers that are still using them.
    """

    def __init__(self, spark: SparkSession, folder: str, merges_per_snapshot: int = 50):
        self.spark = spark
        self.folder = folder
        self.merges_per_snapshot = merges_per_snapshot
        self._snapshots = VersionedDataset(
            spark, join_path(folder, "snapshots"), _ROW_SCHEMA.ddl
        )

    def exists(self) -> bool:
        return bool(self._snapshots.numbers())

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table from typed orders, replacing any existing content."""
        snapshot = orders.withColumn(MONTH, to_year_month(PURCHASED_AT)).selectExpr(
            *schemas.ORDERS.columns,
            MONTH,
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "cast(NULL AS bigint) AS last_update_id",
            "'kept' AS action",
        )
        self._write_snapshot(snapshot)

    def read(self) -> DataFrame:
        """Return one row per order, with the version and `action` of its last applied update."""
        snapshot_version, deltas = self._current()
        snapshot = self._snapshots.read([snapshot_version]).selectExpr(
            *_ROW_SCHEMA.columns
        )
        if not deltas.numbers():
            return snapshot
        return upsert_orders(
            snapshot, _get_latest_records(deltas.read().drop("version"))
        )

    def changes_from(self, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch of typed updates.

        Updates that are not newer than the stored row are dropped, so merges are idempotent and
        independent of batch order. Only versions of the orders in the batch are read, from files
        sorted by order id.
        """
        snapshot_version, deltas = self._current()
        versions = self._snapshots.read([snapshot_version]).unionByName(deltas.read())
        versions = versions.select("order_id", "action", "changed_at", "last_update_id")
        stored_versions = _get_latest_records(
            filter_to_batch_keys(versions, updates, "order_id")
        ).selectExpr(
            "order_id",
            "action AS stored_action",
            "struct(changed_at, last_update_id) AS stored_version",
        )
        action = "if(stored_action IN ('kept', 'updated'), 'updated', 'inserted')"
        return (
            get_latest_updates(updates)
            .join(stored_versions, "order_id", "left")
            .filter(
                "stored_version IS NULL OR struct(changed_at, last_update_id) > stored_version"
            )
            .withColumn("action", expr(action))
            .selectExpr(*_ROW_SCHEMA.columns)
        )

    def commit(self, changes: DataFrame) -> None:
        _, deltas = self._current()
        deltas.append(changes)
        if len(deltas.numbers()) >= self.merges_per_snapshot:
            self._write_snapshot(self.read())

    def merge(self, updates: DataFrame) -> None:
        self.commit(self.changes_from(updates))

    def _current(self) -> tuple[int, VersionedDataset]:
        versions = self._snapshots.numbers()
        if not versions:
            raise MissingInputError(f"There is no order table in {self.folder}")
        deltas_path = join_path(self.folder, "merges", f"after-snapshot-{versions[-1]}")
        return versions[-1], VersionedDataset(self.spark, deltas_path, _ROW_SCHEMA.ddl)

    def _write_snapshot(self, df: DataFrame) -> None:
        self._snapshots.append(
            range_sort(df, [MONTH, "order_id"]), partition_by=[MONTH]
        )


def split_by_receipt_time(
    updates: DataFrame, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split the change feed into batches at the given `received_at` boundaries."""
    received_at = col("received_at")
    before_boundary = [
        lit(False),
        *(received_at < timestamp_ntz_literal(b) for b in sorted(boundaries)),
        lit(True),
    ]
    return [
        updates.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_boundary)
    ]


def order_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    boundaries: Sequence[str] = defaults.BATCH_BOUNDARIES,
) -> DataFrame:
    """Merge the change feed into the stored order table in batches, and return the table.

    The table is initialized from the raw orders if it does not exist yet. Later runs may supply
    different updates, but must use the same raw orders. `action` indicates whether an order was
    kept, updated or inserted.
    """
    inputs = open_inputs(spark, source)
    folder = resolve_resumable_folder(inputs, output, "order_upsert", schemas.ORDERS)
    store = OrderStore(spark, join_path(folder, "orders"))
    if not store.exists():
        store.start_from(inputs.orders)
    for batch in split_by_receipt_time(inputs.order_updates, boundaries):
        store.merge(batch)
    return store.read().drop(MONTH, "changed_at")
