"""Lookup tables that map long hash ids to readable display ids such as ORD-000001."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit, substring_index

from orderloom import schemas
from orderloom.operators.frames import union_all
from orderloom.operators.ordering import with_row_number
from orderloom.operators.skew import lookup_join
from orderloom.schemas import Input, Table
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Inputs

ID_DIGITS = 6


@dataclass(frozen=True)
class Entity:
    """A business entity. Every distinct id in its `sources` is assigned a display id."""

    name: str
    prefix: str
    sources: tuple[Input, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def display_column(self) -> str:
        return f"{self.name}_display_id"

    @property
    def lookup_table(self) -> Table:
        return Table(f"lookup_{self.name}_ids", "original_id string, display_id string")


ORDER = Entity(
    "order", "ORD", (schemas.ORDERS, schemas.ITEMS, schemas.PAYMENTS, schemas.REVIEWS)
)
CUSTOMER = Entity("customer", "CUST", (schemas.CUSTOMERS,))
BUYER = Entity("customer_unique", "UCUST", (schemas.CUSTOMERS,))
PRODUCT = Entity("product", "PROD", (schemas.PRODUCTS, schemas.ITEMS))
SELLER = Entity("seller", "SELL", (schemas.SELLERS, schemas.ITEMS))
REVIEW = Entity("review", "REV", (schemas.REVIEWS,))
ENTITIES = (ORDER, CUSTOMER, BUYER, PRODUCT, SELLER, REVIEW)

Lookups = Mapping[Entity, DataFrame]


def format_display_id(prefix: str, number_expr: str, digits: int = ID_DIGITS) -> Column:
    """Format an id as `<prefix>-<zero-padded number>`, without truncating longer numbers."""
    number_str = f"string({number_expr})"
    padded = expr(f"lpad({number_str}, greatest(length({number_str}), {digits}), '0')")
    return concat(lit(f"{prefix}-"), padded)


def parse_display_number(display_column: str) -> Column:
    """Extract a display id's number. Unlike the string, it sorts correctly beyond six digits."""
    return substring_index(display_column, "-", -1).cast("bigint")


def assign_display_ids(ids: DataFrame, prefix: str, after: int = 0) -> DataFrame:
    """Assign consecutive display ids to distinct `original_id` values, in code-point order."""
    numbered = with_row_number(ids, ["original_id"], "number")
    return numbered.select(
        "original_id",
        format_display_id(prefix, f"number + {after}").alias("display_id"),
    )


def distinct_ids(dfs: Iterable[DataFrame], column: str) -> DataFrame:
    ids = union_all(df.selectExpr(f"{column} AS original_id") for df in dfs)
    return ids.filter("original_id IS NOT NULL").distinct()


def build_lookups(inputs: Inputs, entities: Iterable[Entity] = ENTITIES) -> Lookups:
    """Build a display id lookup per entity. Each is materialized, so reuse costs only a scan."""

    def build_lookup(entity: Entity) -> DataFrame:
        ids = distinct_ids(map(inputs.raw, entity.sources), entity.id_column)
        return assign_display_ids(ids, entity.prefix)

    return map_concurrently(inputs.spark, build_lookup, entities)


def add_missing_display_ids(
    df: DataFrame, lookups: Lookups, *entities: Entity
) -> DataFrame:
    """Add each entity's display id column unless already present; unmatched ids get null."""
    result = df
    for entity in entities:
        if entity.display_column not in df.columns:
            lookup = lookups[entity].toDF(entity.id_column, entity.display_column)
            result = lookup_join(result, lookup, entity.id_column, "left", keys_from=df)
    return result


def with_display_ids(df: DataFrame, lookups: Lookups, *entities: Entity) -> DataFrame:
    """Add each entity's display id (null if unmatched) and rename its id column to `original_*`."""
    renames = {e.id_column: f"original_{e.id_column}" for e in entities}
    return add_missing_display_ids(df, lookups, *entities).withColumnsRenamed(renames)
