"""Monthly management report: KPI trend, top sellers and top products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
)

from orderloom import defaults, schemas
from orderloom.filesystem import join_path
from orderloom.functions.dates import validate_month
from orderloom.functions.measures import is_canceled
from orderloom.operators.frames import union_all
from orderloom.plans import monthly
from orderloom.plans.links import dated_orders, filter_inputs_by_months
from orderloom.plans.lookups import (
    PRODUCT,
    SELLER,
    Entity,
    build_lookups,
    parse_display_number,
)
from orderloom.plans.reports import (
    best_of_month,
    latest_month,
    ranking_section,
    recent_months,
    trend_section,
)
from orderloom.plans.star import plan_tables
from orderloom.schemas import MONTH, Table
from orderloom.scratch import resolve_output_folder
from orderloom.session import run_concurrently
from orderloom.sources.inputs import Inputs, Source, open_inputs
from orderloom.sources.parquet_tables import (
    empty_table,
    read_table,
    replace_partitions,
    read_validated_table,
    write_and_read_table,
)
from orderloom.warehouse.catalog import Warehouse
from orderloom.warehouse.load import load_tables

REPORT = Table(
    "monthly_report",
    f"section string, position int, {MONTH} string, display_id string, revenue double, "
    "orders bigint, late_delivery_pct double",
    partition_by=("section",),
    sort_by=("position",),
)
REPORT_ARCHIVE = Table(
    "report_archive",
    "report_month string, section string, position int, label string, revenue double, "
    "orders bigint",
    partition_by=("report_month",),
    sort_by=("section", "position"),
)


def reporting_periods(spark: SparkSession, source: Source) -> DataFrame:
    """List the months available for reporting, with completeness indicators.

    The report defaults to the latest month, which may have only a few days of data. `is_complete`
    indicates whether the data extends to the month's last day, and `open_orders` counts the
    orders that can still change its delivery metrics.
    """
    orders = dated_orders(open_inputs(spark, source))
    monthly_stats = orders.groupBy(MONTH).agg(
        count("*").alias("orders"),
        count_if(isnull(schemas.DELIVERED_AT) & ~is_canceled()).alias("open_orders"),
        count_distinct("purchase_date").alias("days_with_orders"),
        F.max("purchase_date").alias("last_purchase_date"),
    )
    return monthly_stats.selectExpr(
        "*",
        "last_purchase_date = max(last_purchase_date) OVER () AS is_latest",
        "last_day(last_purchase_date) <= max(last_purchase_date) OVER () AS is_complete",
    )


def _load_monthly_table(
    spark: SparkSession, source: Source | Warehouse, output: str | None, table: Table
) -> DataFrame:
    """Read a table from a warehouse, or build it from raw inputs and write it under `output`."""
    warehouse = Warehouse.existing(spark, source)
    if warehouse is None:
        return write_and_read_table(
            plan_tables(open_inputs(spark, source), [table])[table], output, table
        )
    warehouse.completed_load([table])
    return read_validated_table(spark, warehouse.folder, table)


def trailing_kpis(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    month: str = defaults.REPORT_MONTH,
    limit: int = defaults.TREND_MONTHS,
) -> DataFrame:
    """Return stored KPIs for the last `limit` months with orders up to `month`, oldest first."""
    validate_month(month)
    kpis = _load_monthly_table(spark, source, output, schemas.MONTHLY_KPIS)
    return recent_months(kpis, month, limit).select(
        MONTH,
        "revenue",
        "orders",
        "unique_customers",
        "late_delivery_pct",
        "avg_delivery_days",
    )


def top_sellers(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    month: str = defaults.REPORT_MONTH,
    limit: int = defaults.RANKING_SIZE,
) -> DataFrame:
    """Return the top sellers by revenue for `month`, from the stored monthly table."""
    validate_month(month)
    sales = _load_monthly_table(spark, source, output, schemas.TOP_SELLERS_MONTHLY)
    return best_of_month(sales, SELLER, month, limit)


def top_products(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    month: str = defaults.REPORT_MONTH,
    limit: int = defaults.RANKING_SIZE,
) -> DataFrame:
    """Return the top products by revenue for `month`, from the stored monthly table."""
    validate_month(month)
    sales = _load_monthly_table(spark, source, output, schemas.TOP_PRODUCTS_MONTHLY)
    return best_of_month(sales, PRODUCT, month, limit)


def warehouse_report(
    spark: SparkSession,
    source: Source | Warehouse,
    output: str | None = None,
    month: str = defaults.REPORT_MONTH,
    trend_months: int = defaults.TREND_MONTHS,
    ranking_size: int = defaults.RANKING_SIZE,
) -> DataFrame:
    """Return the KPI trend, top sellers and top products from a warehouse, with all their columns.

    Given a loaded warehouse or its folder, this reads three tables and writes nothing. Given raw
    inputs, it first loads those tables into `report_warehouse` under `output`.
    """
    validate_month(month)
    warehouse = Warehouse.existing(spark, source)
    if warehouse is None:
        warehouse = Warehouse(
            spark, join_path(resolve_output_folder(spark, output), "report_warehouse")
        )
        load_tables(
            warehouse, plan_tables(open_inputs(spark, source), schemas.MONTHLY_TABLES)
        )

    def build_section(name: str, df: DataFrame, *order_by: Column | str) -> DataFrame:
        position = row_number().over(Window.orderBy(*order_by))
        return df.withColumns({"section": lit(name), "position": position})

    report = build_section(
        "trend", trailing_kpis(spark, warehouse, None, month, trend_months), MONTH
    )
    for entity, get_ranking in {SELLER: top_sellers, PRODUCT: top_products}.items():
        ranking = get_ranking(spark, warehouse, None, month, ranking_size)
        ranking = ranking.withColumnRenamed(entity.display_column, "display_id")
        section = build_section(
            f"top_{entity.name}s",
            ranking,
            desc("revenue"),
            parse_display_number("display_id"),
        )
        report = report.unionByName(section, allowMissingColumns=True)
    return report.select(
        *(
            "section",
            "position",
            MONTH,
            "display_id",
            "product_category_name_english",
            "revenue",
        ),
        *(
            "orders",
            "units_sold",
            "unique_customers",
            "late_delivery_pct",
            "avg_delivery_days",
        ),
    )


def monthly_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Build the report and chart data for `month`, defaulting to the latest purchase month.

    The "trend", "top_sellers" and "top_products" sections are written as three partitions under
    `monthly_report_<month>`.
    """
    inputs = open_inputs(spark, source)
    month = validate_month(month) if month else latest_month(inputs.orders)
    month_inputs = inputs.replacing(
        schemas.ORDERS, inputs.orders.filter(col(MONTH) == month)
    )
    lookups, sales = run_concurrently(
        spark,
        lambda: build_lookups(inputs, [SELLER, PRODUCT]),
        lambda: _get_rankable_sales(month_inputs),
    )
    rankings = {
        entity: monthly.with_display_id(sales[entity], lookups, entity)
        for entity in sales
    }
    return _write_report(monthly.monthly_order_totals(inputs), rankings, month, output)


def write_warehouse_report(
    warehouse: Warehouse, output: str | None = None, month: str | None = None
) -> DataFrame:
    """Write the monthly report from a loaded warehouse, reading only its three monthly tables."""
    warehouse.completed_load()
    kpis = warehouse.read(schemas.MONTHLY_KPIS)
    rankings = {
        SELLER: warehouse.read(schemas.TOP_SELLERS_MONTHLY),
        PRODUCT: warehouse.read(schemas.TOP_PRODUCTS_MONTHLY),
    }
    return _write_report(kpis, rankings, month or latest_month(kpis), output)


def report_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill the report's trend and rankings for all months in one pass, using original ids.

    The output is partitioned by report month. If `months` is given, only those are ranked and
    overwritten, and only the months in their trends are aggregated. Returns the full archive.
    """
    ranking_inputs = trend_inputs = inputs = open_inputs(spark, source)
    if months is not None:
        months = [validate_month(month) for month in months]
        ranking_inputs, trend_inputs = filter_inputs_by_months(
            inputs, months
        ), filter_inputs_by_months(inputs, _get_trend_months(months, inputs))
    sections = [trend_section(monthly.monthly_order_totals(trend_inputs))]
    sections += [
        ranking_section(
            sales, f"top_{entity.name}s", entity.id_column, entity.id_column
        )
        for entity, sales in _get_rankable_sales(ranking_inputs).items()
    ]
    report = union_all(sections)
    folder = resolve_output_folder(spark, output)
    if months is None:
        return write_and_read_table(report, folder, REPORT_ARCHIVE)
    replace_partitions(report, folder, REPORT_ARCHIVE, months)
    return read_table(spark, folder, REPORT_ARCHIVE)


def _get_trend_months(months: Sequence[str], inputs: Inputs) -> list[str]:
    """Return the months with orders that fall in the trend window of any given report month."""
    order_months = sorted(
        month for (month,) in dated_orders(inputs).select(MONTH).distinct().collect()
    )
    trend_windows = (
        [m for m in order_months if m <= month][-defaults.TREND_MONTHS :]
        for month in months
    )
    return sorted(set().union(*trend_windows))


def _get_rankable_sales(inputs: Inputs) -> dict[Entity, DataFrame]:
    sales = monthly.monthly_sales(inputs, SELLER, PRODUCT)
    return sales | {
        PRODUCT: sales[PRODUCT].join(inputs.products, "product_id", "left_semi")
    }


def _write_report(
    kpis: DataFrame,
    rankings: Mapping[Entity, DataFrame],
    month: str | None,
    output: str | None,
) -> DataFrame:
    if month is None:
        return empty_table(kpis.sparkSession, REPORT)
    report = recent_months(kpis, month).withColumns(
        {"section": lit("trend"), "position": row_number().over(Window.orderBy(MONTH))}
    )
    for entity, sales in rankings.items():
        label_column = entity.display_column
        month_sales = sales.filter(col(MONTH) == month)
        ranking = ranking_section(
            month_sales,
            f"top_{entity.name}s",
            label_column,
            parse_display_number(label_column),
        )
        ranking = ranking.withColumnsRenamed(
            {"report_month": MONTH, "label": "display_id"}
        )
        report = report.unionByName(ranking, allowMissingColumns=True)
    return write_and_read_table(
        report, output, replace(REPORT, name=f"{REPORT.name}_{month}")
    )
