"""Assign display ids to input rows with as few full-row shuffles as possible.

Buyer, customer, review and order ids have high cardinality, so their rows are sorted by id and
ranked in one pass, and the lookup is derived from the result. Orders are ranked last, which leaves
all four fact tables range-partitioned by order id. Sellers and products have low cardinality
relative to items, so their lookups are built separately and joined in.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from orderloom import schemas
from orderloom.operators.frames import union_all
from orderloom.operators.ordering import dense_rank_keys
from orderloom.plans.lookups import (
    BUYER,
    CUSTOMER,
    ENTITIES,
    ORDER,
    PRODUCT,
    REVIEW,
    SELLER,
    Entity,
    build_lookups,
    format_display_id,
    add_missing_display_ids,
)
from orderloom.schemas import Input
from orderloom.session import map_concurrently, run_concurrently
from orderloom.sources.inputs import Inputs

_ENTITIES_BY_INPUT = {
    schemas.ORDERS: (CUSTOMER,),
    schemas.ITEMS: (SELLER, PRODUCT),
    schemas.PRODUCTS: (PRODUCT,),
    schemas.SELLERS: (SELLER,),
}


class LabelledInputs(Inputs):
    """Inputs with display ids added to the typed `sources`, plus the `lookups` for `entities`.

    `order_attributes` maps column names to order-level expressions that are propagated to each
    order's items, payments and reviews. They are null for rows with no matching order.
    """

    def __init__(
        self,
        inputs: Inputs,
        sources: Collection[Input],
        entities: Collection[Entity],
        order_attributes: Mapping[str, Column],
    ):
        super().__init__(inputs.spark, inputs.as_found)
        self._rows = {source: inputs.typed(source) for source in sources}
        self.lookups: dict[Entity, DataFrame] = {}
        inline_entities = [
            e for e in (BUYER, CUSTOMER, REVIEW, ORDER) if set(e.sources) & set(sources)
        ]
        lookup_entities = [
            entity for entity in entities if entity not in inline_entities
        ]
        run_concurrently(
            self.spark,
            lambda: [
                self._number(e, {}) for e in inline_entities if e in (BUYER, CUSTOMER)
            ],
            lambda: [self._number(e, {}) for e in inline_entities if e == REVIEW],
            lambda: self.lookups.update(build_lookups(inputs, lookup_entities)),
        )
        self._rows = map_concurrently(self.spark, self._looked_up, sources)
        if ORDER in inline_entities:
            self._number(ORDER, order_attributes)

    def typed(self, table: Input) -> DataFrame:
        return self._rows[table] if table in self._rows else super().typed(table)

    def by_display_id(self) -> Inputs:
        """Return these inputs with ids replaced by display ids, which are cheaper to shuffle."""

        def read_table(table: Input) -> DataFrame:
            df = self.typed(table)
            labelled_entities = [
                entity for entity in ENTITIES if entity.display_column in df.columns
            ]
            return df.withColumns(
                {e.id_column: col(e.display_column) for e in labelled_entities}
            )

        return Inputs(self.spark, read_table)

    def _looked_up(self, source: Input) -> DataFrame:
        return add_missing_display_ids(
            self._rows[source], self.lookups, *_ENTITIES_BY_INPUT.get(source, ())
        )

    def _number(self, entity: Entity, shared_cols: Mapping[str, Column]) -> None:
        """Assign display ids across an entity's sources. Unrequested sources supply only ids."""
        key_col = entity.id_column
        source_ids = {
            source: self.raw(source).select(key_col) for source in entity.sources
        }
        source_dfs = {
            source: self._rows.get(source, source_ids[source])
            for source in entity.sources
        }
        primary_df, *other_dfs = (
            source_dfs[s].withColumn("source", lit(n)) for n, s in enumerate(source_dfs)
        )
        ranked, key_ranks = dense_rank_keys(
            reduce(
                lambda acc, x: acc.unionByName(x, True),
                other_dfs,
                primary_df.withColumns(dict(shared_cols)),
            ),
            key_col,
            "number",
            keys_from=union_all(source_ids.values()),
            shared=list(shared_cols),
        )
        display_id = format_display_id(entity.prefix, "number").alias(
            entity.display_column
        )
        self.lookups[entity] = key_ranks.select(key_col, display_id).toDF(
            *entity.lookup_table.columns
        )
        for n, (source, df) in enumerate(source_dfs.items()):
            if source in self._rows:
                source_rows = ranked.filter(col("source") == n)
                self._rows[source] = source_rows.select(
                    *df.columns, display_id, *shared_cols
                )
