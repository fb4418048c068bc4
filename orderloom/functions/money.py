"""Monetary sums and rounding that are deterministic to the cent regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint


def round2(value: Column) -> Column:
    """Round to two decimals, half to even on the scaled double, unlike Spark's round and bround."""
    return rint(value * 100) / 100


def to_cents(amount_col: str) -> Column:
    """Convert an amount to cents, discarding floating-point error beyond its sixth decimal.

    Whole cents become integer-valued doubles, which sum exactly in any order up to 90 trillion
    currency units. This avoids the cost of decimals and does not overflow beyond that limit.
    """
    return expr(f"rint(`{amount_col}` * 1e6) / 1e4")


def sum_money(amount_col: str) -> Column:
    """Sum an amount column without rounding the total; 0 if there are no non-null values."""
    return coalesce(F.sum(to_cents(amount_col)), lit(0.0)) / 100


def sum_money_rounded(amount_col: str) -> Column:
    """Sum an amount column and round to the cent; 0 if there are no non-null values."""
    return round2(sum_money(amount_col))


def item_revenue() -> Column:
    """Return the revenue per unit: price plus freight, or null if either is null."""
    return expr("price + freight_value")
