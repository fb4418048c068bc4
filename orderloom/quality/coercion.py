"""Type coercion profiling: count parse failures in each numeric and timestamp column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.functions.parsing import parse_columns
from orderloom.operators.frames import literal_frame, union_all
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Inputs, Source, open_inputs


def coerce_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, unparseable and parsed values per numeric column, with min, max and mean."""
    statistics = {"min_value": "min", "max_value": "max", "mean_value": "avg"}
    inputs = open_inputs(spark, source)
    return _profile_columns(inputs, ("int", "double"), statistics, "double")


def coerce_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, unparseable and parsed values per timestamp column, with its time range."""
    inputs = open_inputs(spark, source)
    return _profile_columns(
        inputs,
        ("timestamp_ntz",),
        {"earliest": "min", "latest": "max"},
        "timestamp_ntz",
    )


def _profile_columns(
    inputs: Inputs, types: tuple[str, ...], statistics: dict[str, str], result_type: str
) -> DataFrame:
    """Return one profile row per column, scanning each table once and skipping absent columns."""

    def build_summary_expr(table: schemas.Input, column: str) -> str:
        fields = [
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"count_if(no_{column}) AS missing",
            f"count(*) - count_if(no_{column}) - count({column}) AS unreadable",
            f"count({column}) AS parsed",
            *(
                f"cast({agg}({column}) AS {result_type}) AS {name}"
                for name, agg in statistics.items()
            ),
        ]
        return f"struct({', '.join(fields)})"

    def profile_table(table: schemas.Input) -> DataFrame | None:
        raw_df = inputs.as_found(table)
        columns = [
            column for column in table.columns_of(*types) if column in raw_df.columns
        ]
        if not columns:
            return None
        flagged_df = raw_df.selectExpr(
            *columns, *(f"{c} IS NULL AS no_{c}" for c in columns)
        )
        summary_exprs = ", ".join(
            build_summary_expr(table, column) for column in columns
        )
        return parse_columns(flagged_df, table.types).selectExpr(
            f"inline(array({summary_exprs}))"
        )

    tables = [table for table in schemas.EXPORTS if table.columns_of(*types)]
    profiles = [
        p
        for p in map_concurrently(inputs.spark, profile_table, tables).values()
        if p is not None
    ]
    if profiles:
        return union_all(profiles)
    counts_ddl = "missing bigint, unreadable bigint, parsed bigint"
    statistics_ddl = schemas.to_ddl(dict.fromkeys(statistics, result_type))
    return literal_frame(
        inputs.spark,
        [],
        f"table_name string, column_name string, {counts_ddl}, {statistics_ddl}",
    )
