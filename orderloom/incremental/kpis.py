"""Incremental monthly KPI refresh that recomputes only the months affected by order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom import schemas
from orderloom.filesystem import join_path
from orderloom.incremental.order_store import (
    OrderStore,
    get_latest_updates,
    upsert_orders,
)
from orderloom.plans.links import filter_inputs_by_months
from orderloom.plans.monthly import monthly_kpi_rows
from orderloom.schemas import MONTH, Table
from orderloom.scratch import materialize, resolve_output_folder
from orderloom.session import run_concurrently
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.parquet_tables import read_table, replace_partitions, write_table

KPIS_BY_MONTH = Table(
    "kpis_by_month",
    f"{schemas.MONTHLY_KPIS.ddl}, refreshed boolean",
    partition_by=(MONTH,),
)


def _get_affected_months(orders: DataFrame, changes: DataFrame) -> list[str]:
    """Return the old and new purchase months of the changed orders."""
    affected = orders.join(changes, "order_id", "left_semi").unionByName(changes)
    return sorted(
        month for (month,) in affected.select(MONTH).dropna().distinct().collect()
    )


def _compute_kpis_for_months(
    months: list[str], orders: DataFrame, inputs: Inputs
) -> DataFrame:
    return monthly_kpi_rows(
        filter_inputs_by_months(inputs.replacing(schemas.ORDERS, orders), months)
    )


class IncrementalKpiTable:
    """A KPI table partitioned by month and stored alongside its source order table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.orders = OrderStore(spark, join_path(folder, "kpi_orders"))

    def rebuild(self, inputs: Inputs) -> None:
        kpis = monthly_kpi_rows(inputs).withColumn("refreshed", lit(False))
        run_concurrently(
            self.spark,
            lambda: write_table(kpis, self.folder, KPIS_BY_MONTH),
            lambda: self.orders.start_from(inputs.orders),
        )

    def apply(self, updates: DataFrame, inputs: Inputs) -> list[str]:
        """Apply typed order updates and return the months whose partitions were overwritten.

        Changes are committed to the order table last, so retrying an interrupted batch finds
        the same affected months.
        """
        current_orders = self.orders.read()
        changes = materialize(self.orders.changes_from(updates))
        months = _get_affected_months(current_orders, changes)
        if months:
            kpis = _compute_kpis_for_months(
                months, upsert_orders(current_orders, changes), inputs
            )
            replace_partitions(
                kpis.withColumn("refreshed", lit(True)),
                self.folder,
                KPIS_BY_MONTH,
                months,
            )
        self.orders.commit(changes)
        return months

    def read(self) -> DataFrame:
        return read_table(self.spark, self.folder, KPIS_BY_MONTH)


def incremental_monthly_kpis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the KPIs for the raw orders, then update them incrementally from the change feed.

    The result matches a full rebuild; `refreshed` flags the months that were recomputed.
    """
    inputs = open_inputs(spark, source)
    kpi_table = IncrementalKpiTable(spark, resolve_output_folder(spark, output))
    kpi_table.rebuild(inputs)
    kpi_table.apply(inputs.order_updates, inputs)
    return kpi_table.read()


def kpi_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reported and restated values of monthly KPIs that the change feed would alter.

    This is a dry run that shows which reports will need correcting before an update is applied.
    A month that is added or removed has nulls on one side.
    """
    inputs = open_inputs(spark, source)
    columns = [*schemas.ORDERS.columns, MONTH]
    orders = inputs.orders.select(*columns)
    changes = materialize(get_latest_updates(inputs.order_updates).select(*columns))
    months = _get_affected_months(orders, changes)

    def compute_kpi_values(snapshot: DataFrame, value_col: str) -> DataFrame:
        return _compute_kpis_for_months(months, snapshot, inputs).unpivot(
            MONTH, None, "kpi", value_col
        )

    restated = compute_kpi_values(upsert_orders(orders, changes), "restated")
    comparison = compute_kpi_values(orders, "reported").join(
        restated, [MONTH, "kpi"], "full"
    )
    return comparison.filter("reported IS DISTINCT FROM restated")
