"""Skew-resistant sorting, ranking, running totals and top-k.

A window sorts each group in a single task. These operators range-partition the rows into slices
instead, process each slice independently, and then add offsets from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    dense_rank,
    expr,
    get,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from orderloom.scratch import materialize, materialize_with_metrics
from orderloom.session import get_shuffle_partitions

SortOrder = Sequence[str | Column]

SLICE_COL = "_slice"
_ORIGIN_COL = "_origin"
_ROW_COL = "_row"
_FIRST_COL = "_first"

_SLICES_PER_PARTITION = 4
_SAMPLED_KEYS_PER_SLICE = 20

# monotonically_increasing_id keeps the row's index within its partition in this many low bits.
_ROW_BITS = 33


def range_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into range partitions. Ties may span partitions, which spreads hot keys across tasks."""
    sort_keys = [*order_by, _ORIGIN_COL]
    tagged = df.withColumn(_ORIGIN_COL, spark_partition_id())
    return (
        tagged.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(_ORIGIN_COL)
    )


def with_slice_id(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Repartition by range and add each row's partition id.

    Range boundaries are resampled on every evaluation, so the result must be materialized
    before it is reused.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE_COL, spark_partition_id())


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, using one shuffle and collecting one count per slice."""
    local_index = monotonically_increasing_id() % 2**_ROW_BITS
    sorted_df = range_sort(df, order_by)
    sliced, metrics = materialize_with_metrics(
        sorted_df.withColumns({SLICE_COL: spark_partition_id(), _ROW_COL: local_index}),
        last=F.max(SLICE_COL),
    )
    last_slice = metrics["last"] or 0
    row_counts = dict(sliced.groupBy(SLICE_COL).count().collect()) if last_slice else {}
    offsets = accumulate((row_counts.get(n, 0) for n in range(last_slice)), initial=0)
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COL}]"
    return sliced.withColumn(output_col, expr(f"{offset_expr} + {_ROW_COL} + 1")).drop(
        SLICE_COL, _ROW_COL
    )


def dense_rank_keys(
    df: DataFrame,
    key_col: str,
    output_col: str,
    *,
    keys_from: DataFrame | None = None,
    shared: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute a global dense rank over `key_col`, starting at 1, with one shuffle of the rows.

    Returns the ranked rows, materialized in key ranges, and a lookup of distinct non-null keys to
    their ranks. Each `shared` column is replaced by its maximum per key.

    Slice boundaries are sampled keys. Each boundary key gets a dedicated slice with a single rank,
    which can be split across tasks; hot keys are almost certain to be boundaries. When `df` is
    expensive to compute, pass a cheaper DataFrame with the same keys as `keys_from` for sampling.
    """
    boundaries = _sample_range_boundaries(
        df if keys_from is None else keys_from, key_col
    )
    is_single_key_slice = col(SLICE_COL) % 2 == 0
    slice_window = Window.partitionBy(SLICE_COL, _ORIGIN_COL).orderBy(key_col)
    key_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    sliced = materialize(
        df.withColumn(SLICE_COL, _slice_id_for_key(col(key_col), boundaries))
        .withColumn(_ORIGIN_COL, when(is_single_key_slice, spark_partition_id()))
        .repartitionByRange(SLICE_COL, _ORIGIN_COL)
        .withColumns(
            {
                _ROW_COL: when(isnotnull(key_col), dense_rank().over(slice_window)),
                _FIRST_COL: ~lag(key_col).over(slice_window).eqNullSafe(col(key_col)),
                **{column: F.max(column).over(key_window) for column in shared},
            }
        )
        .drop(_ORIGIN_COL)
    )
    key_counts = dict(sliced.groupBy(SLICE_COL).agg(F.max(_ROW_COL)).collect())
    offsets = accumulate(
        (key_counts.get(n) or 0 for n in range(max(key_counts, default=0))), initial=0
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COL}]"
    ranked = sliced.withColumn(output_col, expr(f"{offset_expr} + {_ROW_COL}"))
    first_rows = ranked.filter(_FIRST_COL)
    key_ranks = first_rows.filter(~is_single_key_slice)[key_col, output_col].union(
        first_rows.filter(is_single_key_slice)[key_col, output_col].distinct()
    )
    for column in shared:
        slice_max = (
            sliced.filter(is_single_key_slice)
            .groupBy(SLICE_COL)
            .agg(F.max(column).alias("_whole"))
        )
        ranked = ranked.join(broadcast(materialize(slice_max)), SLICE_COL, "left")
        ranked = ranked.withColumn(column, coalesce("_whole", column)).drop("_whole")
    return ranked.drop(SLICE_COL, _ROW_COL, _FIRST_COL), key_ranks


def _sample_range_boundaries(df: DataFrame, key_col: str) -> list:
    """Return sorted boundaries for ranges of roughly equal row count, from a fixed-size sample."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_KEYS_PER_SLICE * num_slices / (df.count() or 1))
    sample = sorted(
        value for (value,) in df.select(key_col).sample(fraction, 0).dropna().collect()
    )
    return sorted(set(sample[::_SAMPLED_KEYS_PER_SLICE]))


def _slice_id_for_key(key: Column, boundaries: list) -> Column:
    """Find a key's slice id by binary search over `boundaries`.

    Null maps to 0, the nth boundary (1-based) to 2n, and other keys to the odd ids in between.
    """
    boundary_array = lit(boundaries)
    steps = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    slice_id = aggregate(
        steps,
        lit(0),
        lambda n, step: when(
            get(boundary_array, n + step - 1) <= key, n + step
        ).otherwise(n),
        lambda n: when(get(boundary_array, n - 1) == key, 2 * n).otherwise(2 * n + 1),
    )
    return when(key.isNull(), 0).otherwise(slice_id)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<m>` and group total `total_<m>` for each measure.

    `order_by` must be unique within a group, and group keys must not be null. If `group_cols` is
    empty, all rows form one group. The only window over an entire group sees one row per slice.
    """
    if not group_cols:
        single_group = df.withColumn("_all", lit(0))
        return with_running_totals(single_group, ["_all"], order_by, measures).drop(
            "_all"
        )

    slice_keys = [*group_cols, SLICE_COL]
    sliced = materialize(with_slice_id(df, [*group_cols, *order_by]))
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(m).alias(m) for m in measures))
        .select(
            *slice_keys,
            *(
                zeroifnull(F.sum(m).over(preceding_window)).alias(f"running_{m}")
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"total_{m}") for m in measures),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{m}": col(f"running_{m}") + F.sum(m).over(running_window)
        for m in measures
    }
    return (
        sliced.join(slice_offsets, slice_keys)
        .withColumns(running_totals)
        .drop(SLICE_COL)
    )


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark applies the limit in every map task before the shuffle (WindowGroupLimit), so a skewed
    group contributes only `k` rows per task. When `k` exceeds that rule's threshold, an explicit
    first pass does the same.
    """

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(output_col, row_number).filter(col(output_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged = df.withColumn(_ORIGIN_COL, spark_partition_id())
        df = limit_per_group(tagged, [*group_cols, _ORIGIN_COL]).drop(_ORIGIN_COL)
    return limit_per_group(df, group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_k(df, group_cols, order_by, 1, _ROW_COL).drop(_ROW_COL)
