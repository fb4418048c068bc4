"""Collapse ordered events into validity periods (SCD Type 2 history)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from orderloom.operators.ordering import SLICE_COL, with_slice_id
from orderloom.operators.skew import estimate_salt_counts
from orderloom.scratch import materialize


def collapse_runs(
    events: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive events with equal `tracked_cols` (null-safe) into one row.

    `order_by` must start with the event time and be unique within a key; keys must not be null.
    The result has the key, a 1-based `version`, the tracked columns, `valid_from`, `valid_to` (the
    next run's start, null for the last) and the number of `events`.

    Unskewed keys use a single window. Hot keys are range-partitioned into time slices, which are
    collapsed independently and then merged.
    """
    events = materialize(
        events.select(key_col, *order_by, struct(*tracked_cols).alias("_state"))
    )
    salt_counts = estimate_salt_counts(events, [key_col])
    if salt_counts is None:
        runs = _find_run_starts(events, [key_col], order_by)
    else:
        sliced = with_slice_id(events.filter(salt_counts > 1), [key_col, *order_by])
        hot_key_runs = _merge_runs_across_slices(
            materialize(_find_run_starts(sliced, [key_col, SLICE_COL], order_by)),
            key_col,
        )
        runs = _find_run_starts(events.filter(salt_counts == 1), [key_col], order_by)
        runs = runs.unionByName(hot_key_runs.select(*runs.columns))
    return runs.selectExpr(
        key_col,
        "int(version) AS version",
        "_state.*",
        "start.time AS valid_from",
        "next_start.time AS valid_to",
        "coalesce(next_start.position, events + 1) - start.position AS events",
    )


def _find_run_starts(
    events: DataFrame, group_cols: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each run's first event, with the start position and time of the group's next run."""
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy(*order_by)
    position = row_number().over(ordered_window).cast("bigint")
    run_starts = events.select(
        *group_cols,
        *order_by,
        "_state",
        lag("_state").over(ordered_window).alias("_previous"),
        struct(position.alias("position"), col(order_by[0]).alias("time")).alias(
            "start"
        ),
        count("*").over(group_window).alias("events"),
    ).filter("_state IS DISTINCT FROM _previous")
    return run_starts.select(
        *group_cols,
        "_state",
        "start",
        "events",
        row_number().over(ordered_window).alias("version"),
        lead("start").over(ordered_window).alias("next_start"),
    )


def _merge_runs_across_slices(runs: DataFrame, key_col: str) -> DataFrame:
    """Merge per-slice runs into per-key runs, using one summary row per key and slice."""
    slice_summaries = runs.groupBy(key_col, SLICE_COL).agg(
        F.max("events").alias("slice_events"),
        count("*").alias("slice_runs"),
        min_by(struct("_state", "start", "next_start"), "version").alias("head"),
        max_by("_state", "version").alias("last_state"),
    )

    def offset_position(start_col: str) -> Column:
        return col(start_col).withField(
            "position", expr(f"{start_col}.position + events_before")
        )

    ordered_window = Window.partitionBy(key_col).orderBy(SLICE_COL)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    slice_summaries = slice_summaries.withColumns(
        {
            "continues": lag("last_state")
            .over(ordered_window)
            .eqNullSafe(col("head._state")),
            "events_before": F.sum("slice_events").over(ordered_window)
            - col("slice_events"),
        }
    )
    new_run_count = expr("slice_runs - int(continues)")
    first_new_start = when(
        col("continues"), offset_position("head.next_start")
    ).otherwise(offset_position("head.start"))
    slice_offsets = slice_summaries.select(
        key_col,
        SLICE_COL,
        "continues",
        "events_before",
        (F.sum(new_run_count).over(ordered_window) - col("slice_runs")).alias(
            "versions_before"
        ),
        first(first_new_start, ignorenulls=True)
        .over(following_window)
        .alias("later_start"),
        F.sum("slice_events").over(Window.partitionBy(key_col)).alias("key_events"),
    )
    return (
        runs.join(slice_offsets, [key_col, SLICE_COL])
        .filter("version > 1 OR NOT continues")
        .withColumns(
            {
                "version": expr("version + versions_before"),
                "start": offset_position("start"),
                "next_start": coalesce(offset_position("next_start"), "later_start"),
                "events": col("key_events"),
            }
        )
    )
