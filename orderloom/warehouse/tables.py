"""Jobs that build individual star schema tables.

Each job reads the raw inputs from `source`, writes its table as Parquet under `output`
(overwriting any existing table) and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.operators.frames import union_all
from orderloom.plans.lookups import ENTITIES, Entity, build_lookups
from orderloom.plans.star import plan_tables
from orderloom.schemas import Table
from orderloom.scratch import resolve_output_folder
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.parquet_tables import write_and_read_table


def with_build_layout(table: Table) -> Table:
    """Return `table` with its build layout. Facts are unsorted unless they have a generated key."""
    is_sorted = table in schemas.MONTHLY_TABLES or table.generated_key
    return table if is_sorted else table.without_layout()


def _build_table(
    spark: SparkSession, source: Source, output: str | None, table: Table
) -> DataFrame:
    df = plan_tables(open_inputs(spark, source), [table])[table]
    return write_and_read_table(df, output, with_build_layout(table))


def conformed_lookups(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the six original-to-display id lookups and return their union with each id's prefix.

    Ids are numbered consecutively in code-point order. Order, product and seller ids that occur
    only in child tables are included, so display ids are consistent across all tables.
    """
    lookups = build_lookups(open_inputs(spark, source))
    folder = resolve_output_folder(spark, output)

    def write_lookup(entity: Entity) -> DataFrame:
        lookup_df = write_and_read_table(lookups[entity], folder, entity.lookup_table)
        return lookup_df.selectExpr(f"'{entity.prefix}' AS prefix", "*")

    return union_all(map_concurrently(spark, write_lookup, ENTITIES).values())


def dim_customer(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per customer record, with its customer id, buyer id and address."""
    return _build_table(spark, source, output, schemas.DIM_CUSTOMER)


def dim_product(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per product, with typed measures and its English category or "unknown"."""
    return _build_table(spark, source, output, schemas.DIM_PRODUCT)


def dim_seller(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per seller with its address, including sellers with no sales."""
    return _build_table(spark, source, output, schemas.DIM_SELLER)


def dim_geolocation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per zip prefix, city and state, with its average coordinates."""
    return _build_table(spark, source, output, schemas.DIM_GEOLOCATION)


def dim_date(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a contiguous date dimension covering every order, shipping and review timestamp."""
    return _build_table(spark, source, output, schemas.DIM_DATE)


def fact_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per order, with its purchase period, days to delivery and delivery delay."""
    return _build_table(spark, source, output, schemas.FACT_ORDERS)


def fact_order_items(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per unit sold, with order, product and seller display ids and its revenue."""
    return _build_table(spark, source, output, schemas.FACT_ORDER_ITEMS)


def fact_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per payment, with its order's display id."""
    return _build_table(spark, source, output, schemas.FACT_PAYMENTS)


def fact_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per review and order, with a surrogate key as review ids are not unique."""
    return _build_table(spark, source, output, schemas.FACT_REVIEWS)


def monthly_kpis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute payment revenue, orders, distinct buyers and delivery metrics per purchase month."""
    return _build_table(spark, source, output, schemas.MONTHLY_KPIS)


def top_sellers_monthly(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute item revenue, orders and units per seller and month, stored in rank order."""
    return _build_table(spark, source, output, schemas.TOP_SELLERS_MONTHLY)


def top_products_monthly(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute item revenue, orders and units per known product and month, stored in rank order."""
    return _build_table(spark, source, output, schemas.TOP_PRODUCTS_MONTHLY)
