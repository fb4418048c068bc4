"""A warehouse updated incrementally from the order change feed, without a full reload.

Facts and monthly tables are partitioned by period: the order's purchase month, or "unknown".
An update writes only the affected partitions to a new release, whose manifest maps every other
partition to an existing release. Updates are therefore atomic for readers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from orderloom import filesystem, schemas
from orderloom.filesystem import join_path
from orderloom.functions.dates import calendar_attributes, to_year_month
from orderloom.functions.measures import coalesce_unknown, order_timeline_columns
from orderloom.functions.money import sum_money_rounded
from orderloom.incremental.order_store import get_latest_updates
from orderloom.operators.calendar import build_date_range
from orderloom.operators.frames import union_all
from orderloom.operators.keys import (
    find_orphan_keys,
    filter_to_batch_keys,
    materialize_join_keys,
)
from orderloom.operators.skew import lookup_join
from orderloom.plans import monthly
from orderloom.plans.lookups import (
    CUSTOMER,
    ENTITIES,
    ORDER,
    parse_display_number,
    distinct_ids,
    assign_display_ids,
    with_display_ids,
)
from orderloom.plans.star import LOOKUP_TABLES, plan_tables
from orderloom.schemas import FACT_ORDERS, MONTH, PURCHASED_AT, UNKNOWN, Table
from orderloom.scratch import materialize, materialize_with_count, short_lived_scratch
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.parquet_tables import (
    apply_table_layout,
    read_table,
    read_validated_table,
    write_table,
)
from orderloom.sources.provenance import resolve_resumable_folder
from orderloom.sources.releases import Releases
from orderloom.warehouse.catalog import REASON, stored_inputs

PERIOD = "period"

_CHILD_TABLES = (schemas.FACT_ORDER_ITEMS, schemas.FACT_PAYMENTS, schemas.FACT_REVIEWS)
_STATIC_TABLES = (
    *(t for t in schemas.DIMENSIONS if t != schemas.DIM_DATE),
    *LOOKUP_TABLES,
)
_TIME_RANGES = Table("time_spans", "earliest timestamp_ntz, latest timestamp_ntz")

# Manifest key of the release that contains the static tables.
_BASE_PARTITION = "base"


def _partition_by_period(table: Table, *columns: str) -> Table:
    ddl = ", ".join([table.ddl, *columns, f"{PERIOD} string"])
    return replace(table, ddl=ddl, partition_by=(PERIOD,))


_STORAGE_TABLES = {
    FACT_ORDERS: _partition_by_period(
        FACT_ORDERS, "changed_at timestamp_ntz", "last_update_id bigint"
    ),
    **{
        table: _partition_by_period(table, f"{REASON} string")
        for table in _CHILD_TABLES
    },
    **{
        table: _partition_by_period(table)
        for table in (*schemas.MONTHLY_TABLES, _TIME_RANGES)
    },
}


@dataclass(frozen=True)
class WarehouseState:
    """The warehouse as of one release. `homes` maps each period, and the base, to its folder."""

    spark: SparkSession
    folder: str
    homes: Mapping[str, str]

    def read(self, table: Table) -> DataFrame:
        """Read one of the twelve warehouse tables or six lookup tables."""
        if table in _STORAGE_TABLES:
            df = self.with_periods(table)
            return (df.filter(isnull(REASON)) if table in _CHILD_TABLES else df)[
                table.columns
            ]
        df = read_table(self.spark, self._home(table), table)
        if table != ORDER.lookup_table:
            return df
        orders = self.read(FACT_ORDERS).select(
            "original_order_id", ORDER.display_column
        )
        return df.union(
            orders.filter(parse_display_number(ORDER.display_column) > df.count())
        )

    def with_periods(self, table: Table) -> DataFrame:
        """Read a table with its `period` column. Quarantined child rows have a `reason`."""
        periods_by_folder = defaultdict(list)
        for period, folder in self.homes.items():
            periods_by_folder[folder].append(period)
        return union_all(
            read_table(self.spark, folder, _STORAGE_TABLES[table]).filter(
                col(PERIOD).isin(periods)
            )
            for folder, periods in periods_by_folder.items()
        )

    def check(self) -> None:
        """Raise if a stored table or any of its columns is missing."""
        locations = [
            (self._home(table), table) for table in (*_STATIC_TABLES, schemas.DIM_DATE)
        ]
        locations += [
            (path, t)
            for path in set(self.homes.values())
            for t in _STORAGE_TABLES.values()
        ]
        map_concurrently(
            self.spark,
            lambda location: read_validated_table(self.spark, *location),
            locations,
        )

    def _home(self, table: Table) -> str:
        return self.folder if table == schemas.DIM_DATE else self.homes[_BASE_PARTITION]


class LiveWarehouse:
    """Manages the warehouse releases in one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.releases = Releases(spark, folder)

    def current(self) -> WarehouseState:
        folder = self.releases.path(self.releases.current())
        entries = (
            name.split("@")
            for name in filesystem.glob_paths(
                self.spark, _get_manifest_path(folder), "*"
            )
        )
        manifest = {
            period: join_path(self.releases.folder, release)
            for period, release in entries
        }
        return WarehouseState(self.spark, folder, manifest)

    def load(self, inputs: Inputs) -> None:
        """Publish a full load of the twelve tables and the lookups, quarantining orphan rows."""
        with short_lived_scratch(self.spark), self.releases.publishing() as folder:
            period_column = {
                PERIOD: coalesce(to_year_month(PURCHASED_AT), lit(UNKNOWN))
            }
            tables = (*_STATIC_TABLES, *schemas.FACTS)
            frames = plan_tables(inputs.require(schemas.EXPORTS), tables, period_column)
            map_concurrently(
                self.spark, lambda t: write_table(frames[t], folder, t), _STATIC_TABLES
            )
            frames[FACT_ORDERS] = frames[FACT_ORDERS].selectExpr(
                "*",
                "NULL::timestamp_ntz AS changed_at",
                "NULL::bigint AS last_update_id",
            )
            reviews = schemas.FACT_REVIEWS
            reviews_layout = replace(_partition_by_period(reviews), partition_by=())
            frames[reviews] = apply_table_layout(frames[reviews], reviews_layout)
            self._write_periods(
                WarehouseState(self.spark, folder, {_BASE_PARTITION: folder}), frames
            )

    def apply(self, updates: DataFrame) -> list[str]:
        """Upsert typed order updates and return the periods that were rewritten.

        Updates that are not newer than the stored order are ignored. New orders get unused
        display ids, and child rows quarantined because those orders were missing are restored.
        """
        state = self.current()
        state.check()
        with short_lived_scratch(self.spark):
            upserts, upsert_count = materialize_with_count(
                _get_order_upserts(state, updates)
            )
            if not upsert_count:
                return []
            periods_df = upserts.select(
                explode(array(coalesce_unknown(MONTH), coalesce_unknown(PERIOD)))
            )
            periods = sorted(
                {UNKNOWN, *(period for (period,) in periods_df.distinct().collect())}
            )
            is_affected = col(PERIOD).isin(periods)
            facts = {
                table: state.with_periods(table).filter(is_affected)
                for table in schemas.FACTS
            }
            changed_orders = materialize(_to_order_facts(state, upserts))
            changed_keys, _ = materialize_join_keys(
                changed_orders.select(ORDER.display_column)
            )
            period_changes, _ = materialize_join_keys(
                changed_orders.withColumn("new_period", coalesce_unknown(MONTH))
                .filter(f"new_period IS DISTINCT FROM {PERIOD}")
                .select(ORDER.display_column, "new_period")
            )
            facts |= {
                table: _with_current_period(facts[table], period_changes)
                for table in _CHILD_TABLES
            }
            unchanged_orders = facts[FACT_ORDERS].join(
                changed_keys, ORDER.display_column, "left_anti"
            )
            facts[FACT_ORDERS] = unchanged_orders.unionByName(
                changed_orders.select(*unchanged_orders.columns)
            )
            retained_paths = {
                period: path
                for period, path in state.homes.items()
                if period not in periods
            }
            with self.releases.publishing() as folder:
                self._write_periods(
                    WarehouseState(self.spark, folder, retained_paths), facts
                )
        return periods

    def _write_periods(
        self, state: WarehouseState, facts: Mapping[Table, DataFrame]
    ) -> None:
        """Complete a release, given all facts of the periods that `state` does not carry over.

        Child rows must be range-partitioned by order and have their order's `period`, or null if
        the order is missing.
        """
        spark, folder = self.spark, state.folder

        def write_and_reload(table: Table, df: DataFrame) -> DataFrame:
            storage_table = _STORAGE_TABLES[table]
            write_table(
                df,
                folder,
                (
                    storage_table.from_ranges()
                    if table in _CHILD_TABLES
                    else storage_table
                ),
            )
            return read_table(spark, folder, storage_table)

        orders = write_and_reload(
            FACT_ORDERS, facts[FACT_ORDERS].withColumn(PERIOD, coalesce_unknown(MONTH))
        )
        new_facts = map_concurrently(
            spark,
            lambda t: write_and_reload(t, _flag_orphans(facts[t], t, state)),
            _CHILD_TABLES,
        )
        new_facts[FACT_ORDERS] = orders
        derived = {
            **_monthly_tables(new_facts, state),
            _TIME_RANGES: _compute_time_ranges(new_facts),
        }
        time_ranges = map_concurrently(
            spark, lambda t: write_and_reload(t, derived[t]), derived
        )[_TIME_RANGES]

        manifest = {
            **state.homes,
            **{period: folder for (period,) in time_ranges.select(PERIOD).collect()},
        }
        dates = build_date_range(
            replace(state, homes=manifest).read(_TIME_RANGES), "earliest", "latest"
        )
        write_table(
            dates.withColumns(calendar_attributes("date")), folder, schemas.DIM_DATE
        )
        for period, path in manifest.items():
            filesystem.touch(
                spark,
                join_path(
                    _get_manifest_path(folder), f"{period}@{path.rpartition('/')[2]}"
                ),
            )


def _get_manifest_path(folder: str) -> str:
    return join_path(folder, "_manifest")


def _get_order_upserts(state: WarehouseState, updates: DataFrame) -> DataFrame:
    """Return the updates that replace or insert an order, with the order's previous `period`."""
    stored_versions = state.with_periods(FACT_ORDERS).selectExpr(
        "original_order_id AS order_id",
        PERIOD,
        "struct(changed_at, last_update_id) AS version",
    )
    return (
        get_latest_updates(updates)
        .join(
            filter_to_batch_keys(stored_versions, updates, "order_id"),
            "order_id",
            "left",
        )
        .filter("version IS NULL OR struct(changed_at, last_update_id) > version")
    )


def _to_order_facts(state: WarehouseState, upserts: DataFrame) -> DataFrame:
    order_lookup = state.read(ORDER.lookup_table)
    order_ids = distinct_ids([upserts], "order_id")
    existing_ids = filter_to_batch_keys(order_lookup, order_ids, "original_id")
    new_ids = assign_display_ids(
        order_ids.join(existing_ids, "original_id", "left_anti"),
        ORDER.prefix,
        order_lookup.count(),
    )
    customer_ids = distinct_ids([upserts], "customer_id")
    lookups = {
        ORDER: existing_ids.union(new_ids),
        CUSTOMER: filter_to_batch_keys(
            state.read(CUSTOMER.lookup_table), customer_ids, "original_id"
        ),
    }
    return with_display_ids(
        upserts.withColumns(order_timeline_columns()), lookups, CUSTOMER, ORDER
    )


def _with_current_period(child_df: DataFrame, period_changes: DataFrame) -> DataFrame:
    """Set each child row's `period` to its order's current one, or null if the order is missing."""
    previous_period = expr(
        f"if({REASON} <=> '{schemas.ORDER_FOREIGN_KEY.reason}', NULL, {PERIOD})"
    )
    joined = lookup_join(child_df, period_changes, ORDER.display_column, "left")
    return joined.withColumn(PERIOD, coalesce("new_period", previous_period))


def _flag_orphans(
    child_df: DataFrame, table: Table, state: WarehouseState
) -> DataFrame:
    """Set `reason` on child rows with a missing parent. Only keys are joined to the dimensions."""
    flagged = child_df.select(*table.columns, PERIOD)
    cases = []
    for foreign_key in table.foreign_keys:
        key = foreign_key.parent.primary_key
        if foreign_key == schemas.ORDER_FOREIGN_KEY:
            is_orphan = f"{key} IS NOT NULL AND {PERIOD} IS NULL"
        else:
            is_orphan = foreign_key.reason
            orphan_keys = find_orphan_keys(
                child_df, state.read(foreign_key.parent), key
            )
            orphan_keys, _ = materialize_join_keys(
                orphan_keys.selectExpr(key, f"true AS {is_orphan}")
            )
            flagged = lookup_join(flagged, orphan_keys, key, "left", keys_from=child_df)
        cases.append(f"WHEN {is_orphan} THEN '{foreign_key.reason}'")
    reason = expr(f"CASE {' '.join(cases)} END")
    return flagged.withColumns({PERIOD: coalesce_unknown(PERIOD), REASON: reason})


def _monthly_tables(facts: Mapping[Table, DataFrame], state: WarehouseState) -> dict:
    """Build the monthly tables for these facts, including quarantined rows as a full build does."""

    def read(table: Table) -> DataFrame:
        return facts[table] if table in facts else state.read(table)

    tables = monthly.build_labelled_monthly_tables(
        stored_inputs(state.spark, read, ENTITIES)
    ).items()
    return {table: df.withColumn(PERIOD, col(MONTH)) for table, df in tables}


def _compute_time_ranges(facts: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute min and max timestamps per period, so the date dimension needs no full scan."""
    timestamps = union_all(
        df.select(
            PERIOD, array(lit(None), *table.columns_of("timestamp_ntz")).alias("times")
        )
        for table, df in facts.items()
    )
    return timestamps.groupBy(PERIOD).agg(
        F.min(array_min("times")).alias("earliest"),
        F.max(array_max("times")).alias("latest"),
    )


def warehouse_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the warehouse and report row counts and revenue by month.

    Runs an initial load from the raw inputs if `output` has no warehouse yet. Later runs may
    supply different updates, but must use the same raw tables.
    """
    inputs = open_inputs(spark, source)
    folder = resolve_resumable_folder(
        inputs, output, "warehouse_update", *schemas.EXPORTS
    )
    warehouse = LiveWarehouse(spark, join_path(folder, "live_warehouse"))
    if not warehouse.releases.published():
        warehouse.load(inputs)
    warehouse.apply(inputs.order_updates)

    state = warehouse.current()
    amount_columns = dict.fromkeys(schemas.MONTHLY_TABLES, "revenue")
    amount_columns |= {
        schemas.FACT_ORDER_ITEMS: "item_revenue",
        schemas.FACT_PAYMENTS: "payment_value",
    }

    def read_amounts(table: Table) -> DataFrame:
        df = state.with_periods(table)
        return (df.filter(isnull(REASON)) if table in _CHILD_TABLES else df).selectExpr(
            f"'{table.name}' AS table_name",
            f"{PERIOD} AS {MONTH}",
            f"double({amount_columns.get(table, 'NULL')}) AS amount",
        )

    has_amounts = col("table_name").isin([table.name for table in amount_columns])
    return (
        union_all(map(read_amounts, (*schemas.FACTS, *schemas.MONTHLY_TABLES)))
        .groupBy("table_name", MONTH)
        .agg(
            count("*").alias("row_count"),
            when(has_amounts, sum_money_rounded("amount")).alias("revenue"),
        )
    )
