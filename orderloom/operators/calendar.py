"""Daily time series without gaps.

These DataFrames have one row per day, and parseable timestamps span at most 213,301 days
regardless of input size. That bound makes an unpartitioned window over a series safe.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, expr, lead, least, sequence


def date_window() -> WindowSpec:
    return Window.orderBy("date")


def build_date_range(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return one row per `date` from min `start_col` to max `end_col`, or no rows if either is null."""
    bounds = intervals.agg(
        F.min(start_col).cast("date").alias("a"), F.max(end_col).cast("date").alias("b")
    )
    return bounds.select(explode(sequence("a", "b")).alias("date"))


def count_daily_active_intervals(
    intervals: DataFrame, anchor_col: str, metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count the intervals that are active on each day.

    Each row of `intervals` represents `count` intervals per metric. `metrics` maps an output column
    to SQL expressions for the start date (inclusive) and end date (exclusive). An interval with a
    null start is ignored, and one with a null end is open-ended. The series runs from the earliest
    to the latest date in `anchor_col`.

    Uses a running sum over two deltas per interval, whereas a range join would need a row per day.
    """
    deltas = [f"{anchor_col}, '', 0L"]
    for metric, (start, end) in metrics.items():
        count_sql = (
            f"if({start} IS NOT NULL AND ({end} > {start}) IS NOT FALSE, count, 0)"
        )
        deltas += [
            f"{start}, '{metric}', {count_sql}",
            f"{end}, '{metric}', -{count_sql}",
        ]
    daily_deltas = (
        intervals.selectExpr(
            f"stack({len(deltas)}, {', '.join(deltas)}) AS (date, level, change)"
        )
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(
            expr("if(any(level = ''), date, NULL) AS anchor"),
            *(
                expr(f"sum(if(level = '{metric}', change, 0)) AS {metric}")
                for metric in metrics
            ),
        )
    )
    window = date_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = daily_deltas.select(
        "date",
        date_sub(lead("date").over(window), 1).alias("holds_until"),
        F.min("anchor").over(unbounded_window).alias("first_day"),
        F.max("anchor").over(unbounded_window).alias("last_day"),
        *(F.sum(metric).over(window).alias(metric) for metric in metrics),
    )
    dates = explode(sequence("date", least("holds_until", "last_day")))
    return running_totals.filter("date BETWEEN first_day AND last_day").select(
        dates.alias("date"), *metrics
    )
