"""Stable display ids. A full build numbers ids by rank, so one new id shifts later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom import schemas
from orderloom.filesystem import join_path
from orderloom.plans.lookups import ORDER, Entity, distinct_ids, assign_display_ids
from orderloom.scratch import resolve_output_folder
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.versions import VersionedDataset


class AppendOnlyLookup:
    """An append-only lookup table that maps original ids to display ids."""

    def __init__(self, spark: SparkSession, folder: str, entity: Entity):
        self.entity = entity
        table = entity.lookup_table
        self._additions = VersionedDataset(
            spark, join_path(folder, f"growing_{table.name}"), table.ddl
        )

    def extend(self, df: DataFrame) -> None:
        """Assign the next display ids to the unmapped ids in `df`, in code-point order."""
        ids = distinct_ids([df], self.entity.id_column)
        offset = 0
        if self._additions.numbers():
            existing = self.read()
            ids = ids.join(existing, "original_id", "left_anti")
            offset = existing.count()
        self._additions.append(
            assign_display_ids(ids, self.entity.prefix, after=offset)
        )

    def read(self) -> DataFrame:
        """Read the lookup table; `is_new` flags the ids added after the first batch."""
        return (
            self._additions.read()
            .withColumn("is_new", col("version") > 0)
            .drop("version")
        )


def stable_id_extension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign display ids to raw orders, then to new change feed orders, without renumbering."""
    inputs = open_inputs(spark, source)
    lookup = AppendOnlyLookup(spark, resolve_output_folder(spark, output), ORDER)
    lookup.extend(inputs.raw(schemas.ORDERS))
    lookup.extend(inputs.raw(schemas.ORDER_UPDATES))
    return lookup.read()
