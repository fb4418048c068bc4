"""Top-down forecast of daily orders per customer state.

State-level daily counts are too noisy to estimate trend and weekly seasonality. Both are fitted
on marketplace totals instead, and the forecast is allocated by each state's recent share of orders.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, inline, lit, when

from orderloom import defaults
from orderloom.operators.frames import literal_array
from orderloom.plans.links import dated_orders, with_customer_state
from orderloom.scratch import materialize_with_metrics
from orderloom.sources.inputs import Source, open_inputs

_DAYS_PER_WEEK = 7

# Age in days at which an order gets half weight when computing a state's share.
_WEIGHT_HALF_LIFE = 120


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    return (
        float(values[order][np.searchsorted(cum_weights, cum_weights[-1] / 2)])
        if len(order)
        else 0.0
    )


def forecast_series(
    history: list[float], horizon: int, half_life_weeks: float = 6
) -> list[float]:
    """Forecast daily counts using a linear trend and multiplicative day-of-week seasonality.

    `history` must cover whole weeks. The slope (Theil-Sen), level and seasonal factors are weighted
    medians, so they are robust to spikes. All weeks are used, with weights that decay
    exponentially with a half-life of `half_life_weeks`.
    """
    weeks = np.reshape(history, (-1, _DAYS_PER_WEEK))
    levels = weeks.mean(axis=1)
    ages = np.arange(len(weeks), 0, -1)
    if not levels.any():
        return [0.0] * horizon
    weights = 0.5 ** (ages / half_life_weeks)
    # Only pair weeks at power-of-two lags to avoid quadratic cost on long histories.
    earlier, exponent = np.nonzero(
        ages[:, None] > 2 ** np.arange(len(weeks).bit_length())
    )
    later = earlier + 2**exponent
    slopes = (levels[later] - levels[earlier]) / (later - earlier)
    slope = _weighted_median(slopes, weights[earlier] * (later - earlier))
    level = _weighted_median(levels + slope * ages, weights)
    has_orders = levels > 0
    factors = [
        _weighted_median(day[has_orders] / levels[has_orders], weights[has_orders])
        for day in weeks.T
    ]
    return [
        max(level + slope * (n // _DAYS_PER_WEEK), 0.0) * factors[n % _DAYS_PER_WEEK]
        for n in range(horizon)
    ]


def daily_order_forecast(
    spark: SparkSession,
    source: Source,
    start: str = defaults.FORECAST_START,
    days: int = 28,
    half_life_weeks: float = 6,
) -> DataFrame:
    """Return forecast and actual orders for `days` days from `start`, per state with prior orders."""
    inputs = open_inputs(spark, source)
    start_date = date.fromisoformat(start)
    age = datediff(lit(start_date), "date")
    weight = when(age > 0, col("actual_orders") / (1 + age / _WEIGHT_HALF_LIFE))
    daily_orders, metrics = materialize_with_metrics(
        with_customer_state(dated_orders(inputs), inputs)
        .groupBy("state", col("purchase_date").alias("date"))
        .agg(count("*").alias("actual_orders"))
        .withColumn("age", age)
        .withColumn("weight", weight),
        weight=F.sum("weight"),
    )
    totals_by_age = dict(
        daily_orders.filter("age > 0").groupBy("age").sum("actual_orders").collect()
    )
    history_days = _DAYS_PER_WEEK * math.ceil(
        max(totals_by_age, default=1) / _DAYS_PER_WEEK
    )
    history = [
        totals_by_age.get(days_ago, 0) for days_ago in range(history_days, 0, -1)
    ]
    forecast = forecast_series(history, days, half_life_weeks)
    marketplace_forecast = literal_array(
        [
            {"date": str(start_date + timedelta(n)), "orders": x}
            for n, x in enumerate(forecast)
        ],
        "date date, orders double",
    )
    return (
        daily_orders.filter("age > 0")
        .groupBy("state")
        .agg((F.sum("weight") / lit(metrics["weight"])).alias("share"))
        .select("state", "share", inline(marketplace_forecast))
        .join(daily_orders, ["state", "date"], "left")
        .selectExpr(
            "state",
            "date",
            "coalesce(actual_orders, 0) AS actual_orders",
            "share * orders AS forecast_orders",
        )
    )
