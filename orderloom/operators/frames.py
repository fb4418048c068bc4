"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def literal_array(rows: list[Mapping[str, object]], ddl: str) -> Column:
    """Convert a small list of records to a literal array of structs."""
    return from_json(
        lit(json.dumps(rows)), f"array<struct<{ddl}>>", {"mode": "FAILFAST"}
    )


def literal_frame(
    spark: SparkSession, rows: list[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Build a small DataFrame from records. Unlike createDataFrame, it starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(literal_array(rows, ddl)))
