"""Query plans for any subset of the star schema, with shared dependencies computed once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from orderloom import schemas
from orderloom.plans import dimensions, facts, monthly
from orderloom.plans.labels import LabelledInputs
from orderloom.plans.lookups import ENTITIES, PRODUCT, SELLER
from orderloom.schemas import Table
from orderloom.session import map_concurrently, run_concurrently
from orderloom.sources.inputs import Inputs

_ENTITY_BY_LOOKUP_TABLE = {entity.lookup_table: entity for entity in ENTITIES}
_ENTITY_BY_RANKING_TABLE = {
    schemas.TOP_SELLERS_MONTHLY: SELLER,
    schemas.TOP_PRODUCTS_MONTHLY: PRODUCT,
}
_BUILDERS_WITH_DISPLAY_IDS = {
    schemas.DIM_CUSTOMER: (schemas.CUSTOMERS, dimensions.customer_dimension),
    schemas.DIM_PRODUCT: (schemas.PRODUCTS, dimensions.product_dimension),
    schemas.DIM_SELLER: (schemas.SELLERS, dimensions.seller_dimension),
    schemas.FACT_ORDERS: (schemas.ORDERS, facts.order_facts),
    schemas.FACT_ORDER_ITEMS: (schemas.ITEMS, facts.item_facts),
    schemas.FACT_PAYMENTS: (schemas.PAYMENTS, facts.payment_facts),
    schemas.FACT_REVIEWS: (schemas.REVIEWS, facts.review_facts),
}
_BUILDERS_WITHOUT_DISPLAY_IDS = {
    schemas.DIM_GEOLOCATION: dimensions.geolocation_dimension,
    schemas.DIM_DATE: dimensions.date_dimension,
    schemas.MONTHLY_KPIS: monthly.monthly_kpi_rows,
}

LOOKUP_TABLES = tuple(_ENTITY_BY_LOOKUP_TABLE)


def plan_tables(
    inputs: Inputs,
    tables: Sequence[Table],
    order_columns: Mapping[str, Column] | None = None,
) -> dict[Table, DataFrame]:
    """Return a lazy DataFrame per table with its declared columns, minus any key generated on load.

    Reading customers or facts costs only a scan, and facts are range-partitioned by order. Facts
    also include `order_columns`, which are expressions evaluated against each row's order.
    """
    order_columns = order_columns or {}
    output_columns = {column for table in tables for column in table.columns}
    lookup_entities = [
        e
        for e in ENTITIES
        if e.display_column in output_columns or e.lookup_table in tables
    ]
    sources = [
        source
        for table, (source, _) in _BUILDERS_WITH_DISPLAY_IDS.items()
        if table in tables
    ]
    is_full_build = {*schemas.LINKED_TABLES, *_ENTITY_BY_RANKING_TABLE} <= set(tables)
    ranked_entities = [
        entity
        for table, entity in _ENTITY_BY_RANKING_TABLE.items()
        if table in tables and not is_full_build
    ]
    labelled_inputs, sales = run_concurrently(
        inputs.spark,
        lambda: LabelledInputs(inputs, sources, lookup_entities, order_columns),
        lambda: (
            monthly.monthly_sales(inputs, *ranked_entities) if ranked_entities else {}
        ),
    )
    lookups = labelled_inputs.lookups
    rankings = (
        monthly.build_labelled_rankings(labelled_inputs.by_display_id())
        if is_full_build
        else {}
    )

    def plan_table(table: Table) -> DataFrame:
        if table in _ENTITY_BY_LOOKUP_TABLE:
            df = lookups[_ENTITY_BY_LOOKUP_TABLE[table]]
        elif table in rankings:
            df = rankings[table]
        elif entity := _ENTITY_BY_RANKING_TABLE.get(table):
            df = monthly.build_ranking(inputs, lookups, entity, sales[entity])
        elif table in _BUILDERS_WITH_DISPLAY_IDS:
            df = _BUILDERS_WITH_DISPLAY_IDS[table][1](labelled_inputs, lookups)
        else:
            df = _BUILDERS_WITHOUT_DISPLAY_IDS[table](inputs)
        extra_columns = order_columns if table in schemas.FACTS else ()
        return df.selectExpr(*table.without_generated_key().columns, *extra_columns)

    return map_concurrently(inputs.spark, plan_table, tables)
