"""Helpers for building Spark ML feature vectors from SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit


def with_feature_vector(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Add a `features` vector column built from SQL expressions, which must never be null."""
    elements_sql = ", ".join(f"double({expression})" for expression in expressions)
    return df.withColumn("features", array_to_vector(expr(f"array({elements_sql})")))


def positive_probability() -> Column:
    """Return the predicted probability of label 1, or 0.5 if the classifier has no such class."""
    return coalesce(get(vector_to_array(col("probability")), 1), lit(0.5))
