"""Detect duplicate, null and orphan keys. Row counts are pre-aggregated before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from orderloom.operators.skew import is_broadcastable
from orderloom.scratch import materialize_with_count

# Key count limits for predicate pushdown (which skips files and pages) and for broadcasting.
_MAX_FILTER_KEYS = 1_000
_MAX_BROADCAST_KEYS = 1_000_000


def _count_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias("row_count"))


def find_invalid_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with `has_null` and `row_count`."""
    has_null = expr(" OR ".join(f"{column} IS NULL" for column in key_cols))
    return (
        _count_by_key(df, key_cols)
        .withColumn("has_null", has_null)
        .filter("has_null OR row_count > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key_col: str
) -> DataFrame:
    """Return non-null foreign keys missing from `parent_df`, with their child `row_count`."""
    key_counts = _count_by_key(child_df.filter(f"{key_col} IS NOT NULL"), [key_col])
    return key_counts.join(parent_df.select(key_col), key_col, "left_anti")


def materialize_join_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count narrow rows for a join. Broadcast small results to avoid a shuffle."""
    materialized, key_count = materialize_with_count(keys_df)
    return (
        broadcast(materialized) if key_count <= _MAX_BROADCAST_KEYS else materialized
    ), key_count


def filter_to_batch_keys(df: DataFrame, batch_df: DataFrame, key_col: str) -> DataFrame:
    """Pre-filter a table to a batch's join keys without shuffling the table.

    An outer join cannot broadcast the batch, and would shuffle the whole table. The table is
    returned unfiltered if it is small, or if the batch has too many keys to broadcast.
    """
    if is_broadcastable(df):
        return df
    batch_keys = batch_df.select(key_col).dropna().distinct()
    key_count = batch_keys.count()
    if key_count <= _MAX_FILTER_KEYS:
        return df.filter(
            col(key_col).isin([value for (value,) in batch_keys.collect()])
        )
    return (
        df.join(broadcast(batch_keys), key_col, "left_semi")
        if key_count <= _MAX_BROADCAST_KEYS
        else df
    )
