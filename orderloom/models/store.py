"""Versioned storage for fitted models and the tables they need for scoring."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession

from orderloom import filesystem
from orderloom.filesystem import join_path
from orderloom.schemas import Table
from orderloom.sources.parquet_tables import read_table, write_table
from orderloom.sources.releases import Releases

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredModel:
    """The artifacts of a single published training run."""

    spark: SparkSession
    folder: str

    def table(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def predict(
        self,
        model_class: type[Model],
        df: DataFrame,
        prediction: Column,
        fallback: Column,
    ) -> DataFrame:
        """Add `predicted`: `prediction` evaluated on the model output, or `fallback` if no model exists."""
        path = join_path(self.folder, "model")
        if not filesystem.exists(self.spark, path):
            return df.withColumn("predicted", fallback)
        model = model_class.read().session(self.spark).load(path)
        return model.transform(df).withColumn("predicted", prediction)


class ModelStore:
    """Stores all training runs of a model. Scoring uses the latest completed run."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.name = name
        self._releases = Releases(spark, join_path(folder, "models", name))

    def train(
        self,
        estimator: Estimator,
        training_df: DataFrame,
        tables: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        with self._releases.publishing() as folder:
            for table, df in (tables or {}).items():
                write_table(df, folder, table)
            if training_df.isEmpty():
                logger.warning("The model %s has nothing to learn from", self.name)
            else:
                estimator.fit(training_df).write().session(self.spark).save(
                    join_path(folder, "model")
                )

    def current(self) -> StoredModel:
        return StoredModel(self.spark, self._releases.path(self._releases.current()))
