"""Helpers for comparing a job's result with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.plain_sql import prepend_shared_ctes, get_job_sql
from orderloom.schemas import Schema
from tests.datasets import connect

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    columns = Schema("rows", ddl).columns
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, r)) for r in rows]), ddl
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def query(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that can reference the shared CTEs for the typed inputs."""
    return connect(folder).execute(prepend_shared_ctes(sql)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-8)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: Callable, folder: str) -> None:
    """Assert that the result has the same schema and rows as the job's reference SQL query."""
    expected = connect(folder).execute(get_job_sql(job))
    columns = [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_same_rows(result_df, expected.fetchall())
