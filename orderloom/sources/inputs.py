"""Lazy loading and type parsing of the marketplace's raw tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem, schemas
from orderloom.errors import MissingColumnError, MissingInputError
from orderloom.filesystem import join_path, escape_glob
from orderloom.functions.measures import order_timeline_columns
from orderloom.functions.money import item_revenue
from orderloom.functions.parsing import parse_columns
from orderloom.schemas import Input
from orderloom.scratch import get_scratch_parent, scratch_under
from orderloom.session import map_concurrently
from orderloom.sources.csv_files import find_export, read_export


class Inputs:
    """Lazily loaded input tables. Share one instance between jobs to load each table only once."""

    def __init__(self, spark: SparkSession, read: Callable[[Input], DataFrame]):
        self.spark = spark
        self._read = read
        self._scratch = get_scratch_parent(spark)
        self._opened: dict[Input, DataFrame] = {}
        self._opening: dict[Input, Lock] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Read `<table name>.parquet`, falling back to a CSV file matched by keyword."""
        return cls(spark, lambda table: _read_input(spark, str(folder), table))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[Input, DataFrame]
    ) -> Inputs:
        """Use DataFrames from any source. Their columns may be strings or already typed."""

        def read(table: Input) -> DataFrame:
            if table not in dataframes:
                raise MissingInputError(f"The input {table.name} was not given")
            return dataframes[table]

        return cls(spark, read)

    def replacing(self, table: Input, df: DataFrame) -> Inputs:
        """Return a copy with one table replaced, for example by a newer snapshot or a stream."""
        return Inputs(
            self.spark, lambda other: df if other == table else self.as_found(other)
        )

    def as_found(self, table: Input) -> DataFrame:
        """Return an input with its source columns, before validation and type parsing."""
        with self._opening.setdefault(table, Lock()):
            if table not in self._opened:
                # Materialized CSV data must outlive whichever step loads it first.
                with scratch_under(self.spark, self._scratch):
                    self._opened[table] = self._read(table)
        return self._opened[table]

    def raw(self, table: Input) -> DataFrame:
        """Return an input with exactly the declared columns, before type parsing."""
        df = self.as_found(table)
        if df.columns == table.columns:
            return df
        missing = sorted(set(table.columns) - set(df.columns))
        if missing:
            raise MissingColumnError(
                f"The input {table.name} lacks {', '.join(missing)}"
            )
        return df.select(*table.columns)

    def typed(self, table: Input) -> DataFrame:
        """Return an input with numbers and timestamps parsed; invalid values become null."""
        return parse_columns(self.raw(table), table.types)

    def require(self, tables: Iterable[Input]) -> Inputs:
        """Load tables eagerly, so a missing input or column fails the job before it writes."""
        map_concurrently(self.spark, self.raw, tables)
        return self

    @cached_property
    def orders(self) -> DataFrame:
        """Typed orders with their purchase period and delivery metrics."""
        return self.typed(schemas.ORDERS).withColumns(order_timeline_columns())

    @cached_property
    def items(self) -> DataFrame:
        """Typed items with their revenue."""
        return self.typed(schemas.ITEMS).withColumn("item_revenue", item_revenue())

    @cached_property
    def payments(self) -> DataFrame:
        return self.typed(schemas.PAYMENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.typed(schemas.REVIEWS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.typed(schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.typed(schemas.PRODUCTS)

    @cached_property
    def sellers(self) -> DataFrame:
        return self.typed(schemas.SELLERS)

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.typed(schemas.GEOLOCATION)

    @cached_property
    def translation(self) -> DataFrame:
        return self.raw(schemas.TRANSLATION)

    @cached_property
    def order_updates(self) -> DataFrame:
        return self.typed(schemas.ORDER_UPDATES)


Source = str | os.PathLike | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Create `Inputs` from a folder, or return an existing instance unchanged."""
    if isinstance(source, Inputs):
        return source
    return Inputs.from_folder(spark, source)


def _read_input(spark: SparkSession, folder: str, table: Input) -> DataFrame:
    parquet_path = join_path(folder, f"{table.name}.parquet")
    if filesystem.exists(spark, parquet_path):
        return spark.read.parquet(escape_glob(parquet_path))
    export_path = find_export(spark, folder, table.keyword)
    if export_path is None:
        raise MissingInputError(
            f"{folder} holds neither {table.name}.parquet nor a file like *{table.keyword}*.csv"
        )
    return read_export(spark, export_path, table)
