"""Monthly reporting tables.

All metrics are attributed to the purchase month, regardless of order status. Revenue has two
definitions that may differ: the KPIs sum payments, while the rankings sum price plus freight.
Rows are aggregated by their existing ids, so any display id join runs on the aggregates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct

from orderloom.functions.measures import (
    delivery_measures,
    coalesce_unknown,
    sales_measures,
)
from orderloom.functions.money import sum_money_rounded
from orderloom.plans.links import (
    BUYER_ID,
    dated_orders,
    translated_products,
    with_customer,
    with_purchase_month,
    with_payment_total,
)
from orderloom.plans.lookups import PRODUCT, SELLER, Entity, Lookups
from orderloom.schemas import (
    MONTH,
    MONTHLY_KPIS,
    TOP_PRODUCTS_MONTHLY,
    TOP_SELLERS_MONTHLY,
    Table,
)
from orderloom.scratch import materialize
from orderloom.sources.inputs import Inputs


def _order_measures() -> list[Column]:
    revenue = sum_money_rounded("paid").alias("revenue")
    return [revenue, count("*").alias("orders"), *delivery_measures()]


def monthly_order_totals(inputs: Inputs) -> DataFrame:
    """Compute the monthly KPIs that need no customer join: revenue, orders and delivery metrics."""
    return (
        with_payment_total(dated_orders(inputs), inputs)
        .groupBy(MONTH)
        .agg(*_order_measures())
    )


def monthly_kpi_rows(inputs: Inputs) -> DataFrame:
    orders = with_customer(
        with_payment_total(dated_orders(inputs), inputs), inputs, BUYER_ID
    )
    buyer_count = count_distinct(BUYER_ID).alias("unique_customers")
    return orders.groupBy(MONTH).agg(buyer_count, *_order_measures())


def monthly_sales(inputs: Inputs, *entities: Entity) -> dict[Entity, DataFrame]:
    """Aggregate revenue, orders and units by month and non-null id for sellers, products or both.

    When both are requested, they share one items-to-orders join and the aggregate is materialized.
    """
    stack_args = ", ".join(
        f"'{entity.name}', {entity.id_column}" for entity in entities
    )
    sales = (
        with_purchase_month(inputs.items, inputs)
        .selectExpr("*", f"stack({len(entities)}, {stack_args}) AS (entity, id)")
        .filter("id IS NOT NULL")
        .groupBy("entity", MONTH, "id")
        .agg(*sales_measures())
    )
    if len(entities) > 1:
        sales = materialize(sales)

    def get_entity_sales(entity: Entity) -> DataFrame:
        entity_sales = sales.filter(col("entity") == entity.name).drop("entity")
        return entity_sales.withColumnRenamed("id", entity.id_column)

    return {entity: get_entity_sales(entity) for entity in entities}


def with_display_id(sales: DataFrame, lookups: Lookups, entity: Entity) -> DataFrame:
    """Join display ids to monthly sales. With at most one row per id and month, there is no skew."""
    lookup = lookups[entity].toDF(entity.id_column, entity.display_column)
    return sales.join(lookup, entity.id_column)


def _filter_rankable_sales(
    inputs: Inputs, entity: Entity, sales: DataFrame
) -> DataFrame:
    """Keep only products in the catalogue and add their category; sellers are not filtered."""
    if entity != PRODUCT:
        return sales
    category = coalesce_unknown("category").alias("product_category_name_english")
    return sales.join(
        translated_products(inputs).select("product_id", category), "product_id"
    )


def build_ranking(
    inputs: Inputs, lookups: Lookups, entity: Entity, sales: DataFrame
) -> DataFrame:
    """Build an entity's ranking table from its monthly sales."""
    return with_display_id(
        _filter_rankable_sales(inputs, entity, sales), lookups, entity
    )


def build_labelled_rankings(inputs: Inputs) -> dict[Table, DataFrame]:
    """Build the seller and product ranking tables from inputs already keyed by display id."""
    rankings = (
        _filter_rankable_sales(inputs, entity, sales).withColumnRenamed(
            entity.id_column, entity.display_column
        )
        for entity, sales in monthly_sales(inputs, SELLER, PRODUCT).items()
    )
    return dict(zip((TOP_SELLERS_MONTHLY, TOP_PRODUCTS_MONTHLY), rankings))


def build_labelled_monthly_tables(inputs: Inputs) -> dict[Table, DataFrame]:
    """Build all three monthly tables from inputs already keyed by display id."""
    return {MONTHLY_KPIS: monthly_kpi_rows(inputs), **build_labelled_rankings(inputs)}
