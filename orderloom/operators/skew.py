"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr, lit, sequence, spark_partition_id

from orderloom.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_SALT_COL = "_salt"

# Salted keys are hash-partitioned, so several small buckets per partition balance the load best.
_SALTS_PER_PARTITION = 8

_STORED_BYTES_PER_TASK = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without reading data. Joins tend to be overestimated."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_across_cores(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition small, compute-heavy data across all cores; Spark sizes tasks by bytes alone."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *key_cols) if is_broadcastable(df) else df


def repartition_to_core_multiple(
    materialized_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Repartition a materialized DataFrame to a multiple of the core count, based on its size."""
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(
        1,
        math.ceil(
            estimate_size_bytes(materialized_df) / (num_cores * _STORED_BYTES_PER_TASK)
        ),
    )
    return materialized_df.repartition(num_cores * tasks_per_core, *key_cols)


def estimate_salt_counts(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a column with the salt bucket count for each row's key, or None if no key is hot.

    A key (including null) is hot when it would fill over half an average shuffle partition, so
    there are at most two per partition. Hot keys get buckets in proportion to their row count;
    other keys get one. Frequencies are estimated from a sample of the key columns, and a poor
    estimate affects performance but never correctness.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hash_expr = f"xxhash64({', '.join(f'`{column}`' for column in key_cols)})"
    sample = df.sample(_SAMPLE_FRACTION, seed=0).selectExpr(f"{hash_expr} AS digest")
    counts = dict(
        sample.rollup("digest")
        .count()
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    rows_per_partition = counts.pop(None, 0) / num_partitions

    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in counts.items():
        if row_count > rows_per_partition / 2 and row_count >= _MIN_SAMPLED_ROWS:
            salt_count = _SALTS_PER_PARTITION * row_count / rows_per_partition
            hashes_by_salt_count[2 ** math.ceil(math.log2(salt_count))].append(
                f"{key_hash}L"
            )
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _with_salt(df: DataFrame, salt_counts: Column) -> DataFrame:
    """Add a salt derived from each row's source partition id.

    A hash would give duplicate rows the same salt, and a random number would change on a retry.
    """
    return df.withColumn(_SALT_COL, spark_partition_id() % salt_counts)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup with few rows per key, salting hot keys to avoid skew.

    `how` is inner, left, left_semi or left_anti. If either side is small, this is a plain join.
    Otherwise the rows of hot keys are salted, and only those keys' lookup rows are replicated.
    Adaptive query execution (AQE) cannot handle the skew when a side is an aggregate, a stream or
    another join on the same key.

    When `df` is expensive to compute or is streaming, pass a cheaper static DataFrame with the same
    key distribution as `keys_from` for hot key detection.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    keys_from = df if keys_from is None else keys_from
    salt_counts = (
        None
        if is_broadcastable(keys_from) or is_broadcastable(lookup_df)
        else estimate_salt_counts(keys_from, join_keys)
    )
    if salt_counts is None:
        return df.join(lookup_df, join_keys, how)
    replicated = lookup_df.withColumn(
        _SALT_COL, explode(sequence(lit(0), salt_counts - 1))
    )
    return (
        _with_salt(df, salt_counts)
        .join(replicated, [*join_keys, _SALT_COL], how)
        .drop(_SALT_COL)
    )
