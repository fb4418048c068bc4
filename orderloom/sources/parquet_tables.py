"""Read and write Parquet tables at `<folder>/<table name>` using their declared layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from orderloom import filesystem
from orderloom.errors import MissingColumnError, MissingInputError
from orderloom.filesystem import join_path, escape_glob
from orderloom.functions.dates import validate_month
from orderloom.operators.frames import literal_frame
from orderloom.operators.ordering import with_row_number, range_sort
from orderloom.schemas import Table
from orderloom.scratch import PARQUET_CODEC, resolve_output_folder


def _sort_order(table: Table) -> list[Column]:
    return [
        (
            expr(term.removesuffix(" desc")).desc()
            if term.endswith(" desc")
            else expr(term)
        )
        for term in (*table.partition_by, *table.sort_by)
    ]


def apply_table_layout(frame: DataFrame, table: Table) -> DataFrame:
    """Sort the rows and select the table's columns, adding a surrogate key if it declares one.

    Sorting limits the partitions each task writes and gives each file a narrow key range, which
    enables data skipping on min/max statistics.
    """
    order = _sort_order(table)
    if table.generated_key and table.primary_key not in frame.columns:
        frame = with_row_number(frame, order, table.primary_key)
    elif order:
        frame = (
            frame.sortWithinPartitions(*order)
            if table.in_ranges
            else range_sort(frame, order)
        )
    return frame.selectExpr(*table.columns)


def write_table(frame: DataFrame, folder: str, table: Table) -> None:
    """Write a table, overwriting existing data."""
    _write(apply_table_layout(frame, table), folder, table, "static")


def replace_partitions(
    frame: DataFrame, folder: str, table: Table, months: Sequence[str]
) -> None:
    """Overwrite the given month partitions, leaving all others untouched.

    A listed month is cleared if `frame` has no rows for it.
    """
    spark = frame.sparkSession
    path = join_path(folder, table.name)
    (column,) = table.partition_by
    updates_df = frame.filter(
        col(column).isin([validate_month(month) for month in months])
    )
    observation = Observation()
    df = apply_table_layout(updates_df, table).observe(
        observation, collect_set(column).alias("months")
    )
    _write(df, folder, table, "dynamic")
    for month in set(months) - set(observation.get["months"]):
        partition_path = join_path(path, f"{column}={month}")
        if filesystem.exists(spark, partition_path):
            empty_table(spark, table).drop(column).write.parquet(
                partition_path, mode="overwrite"
            )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return literal_frame(spark, [], table.ddl)


def clear_table(spark: SparkSession, folder: str, table: Table) -> None:
    """Truncate a table by overwriting it with an empty DataFrame."""
    _write(empty_table(spark, table), folder, table, "static")


def _write(df: DataFrame, folder: str, table: Table, overwrite_mode: str) -> None:
    options = {"partitionOverwriteMode": overwrite_mode, "compression": PARQUET_CODEC}
    writer = df.write.mode("overwrite").options(**options)
    writer.parquet(join_path(folder, table.name), partitionBy=list(table.partition_by))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    path = join_path(folder, table.name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"The table {table.name} is missing: expected {path}")
    df = spark.read.schema(table.ddl).parquet(escape_glob(path))
    return df.selectExpr(*table.columns) if table.partition_by else df


def read_validated_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table written by another run, validating that it has every declared column."""
    df = read_table(spark, folder, table)
    if df.inputFiles():
        stored_columns = spark.read.parquet(
            escape_glob(join_path(folder, table.name))
        ).columns
        if missing := [
            column for column in table.columns if column not in stored_columns
        ]:
            raise MissingColumnError(
                f"The table {table.name} lacks {', '.join(missing)}"
            )
    return df


def write_and_read_table(
    frame: DataFrame, output: str | None, table: Table
) -> DataFrame:
    """Write a table to `output`, or to a scratch folder, and read it back."""
    folder = resolve_output_folder(frame.sparkSession, output)
    write_table(frame, folder, table)
    return read_table(frame.sparkSession, folder, table)
