"""Models that predict delivery time and late delivery risk at the time of purchase.

Both models use the same features: the estimated delivery days, the longest route among the order's
sellers, the slowest seller's historical carrier handover time, and the historical transit time to
the customer's state relative to the estimate. They train on orders purchased before the cutoff.
To avoid leakage, they never use the status or post-purchase event times of an order they score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, log1p, when

from orderloom import defaults
from orderloom.functions.dates import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from orderloom.models.features import positive_probability, with_feature_vector
from orderloom.models.routes import ROUTE_FEATURES, Routes
from orderloom.models.store import ModelStore
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import dated_orders
from orderloom.schemas import (
    DELIVERED_AT,
    ESTIMATED_AT,
    CARRIER_HANDOVER_AT,
    PURCHASED_AT,
    Table,
)
from orderloom.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Inputs, Source, open_inputs

SELLER_STATS = Table("seller_records", "seller_id string, total double, orders bigint")
STATE_STATS = Table(
    "state_records", "customer_state string, total double, orders bigint"
)

# Maps each historical stats table to the outcome column it aggregates.
_OUTCOME_COLUMNS = {SELLER_STATS: "handover", STATE_STATS: "transit"}

# Pseudo-count of average orders that shrinks stats with few observations towards the global mean.
_PRIOR_ORDERS = 2

_IS_LATE = "nvl2(late_delivery_days, is_late_delivery, NULL)"
_LOG_DELIVERY_DAYS = "if(delivery_days >= 0, ln(1 + delivery_days), NULL)"

_FEATURES = (
    *ROUTE_FEATURES,
    "coalesce(promise, 0)",
    "int(promise IS NULL)",
    "ln(sellers)",
    "handover",
    "handover * sqrt(coalesce(km, 0) / 1000)",
    "transit",
)


def late_delivery_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = defaults.TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability that each order from `cutoff` onwards arrives at least a day late.

    Trains a logistic regression, saves it under `output` and scores with the saved model. If
    `retrain` is false, the existing model is used. `is_late` is the actual outcome, where known.
    """
    shipments = _build_shipments(open_inputs(spark, source), cutoff, label=_IS_LATE)
    store = ModelStore(spark, resolve_output_folder(spark, output), "late_delivery")
    if retrain:
        estimator = LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
        )
        _train(shipments, store, estimator)
    model = store.current()
    orders = _prepare_scoring_data(shipments, model.table)
    scored = model.predict(
        LogisticRegressionModel, orders, positive_probability(), lit(0.5)
    )
    return scored.selectExpr("order_id", "is_late", "predicted AS late_probability")


def delivery_days_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = defaults.TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Return the predicted and actual delivery days for each order from `cutoff` onwards.

    Trains a linear regression on log delivery days, saves it under `output` and scores with the
    saved model. If `retrain` is false, the existing model is used.
    """
    shipments = _build_shipments(
        open_inputs(spark, source), cutoff, label=_LOG_DELIVERY_DAYS
    )
    store = ModelStore(spark, resolve_output_folder(spark, output), "delivery_days")
    if retrain:
        _train(shipments, store, LinearRegression(solver="normal", regParam=1e-4))
    model = store.current()
    orders = _prepare_scoring_data(shipments, model.table)
    scored = model.predict(
        LinearRegressionModel, orders, col("prediction"), col("promise")
    )
    days_sql = "greatest(exp(predicted) - 1, 0)"
    return scored.selectExpr(
        "order_id", "delivery_days", f"{days_sql} AS predicted_days"
    )


def _log_days(start: str, end: str) -> Column:
    days = seconds_between(start, end) / SECONDS_PER_DAY
    return when(days >= 0, log1p(days))


def _build_shipments(inputs: Inputs, cutoff: str, label: str) -> DataFrame:
    """Return one row per dated order and seller, or a single row for an order with no seller.

    Orders before the cutoff with a non-null `label` form the training set. Outcome columns are
    populated only for those rows, and are centred on the training mean.
    """
    order_sellers = inputs.items.select("order_id", "seller_id").dropna()
    with_seller = order_sellers.select("order_id").distinct()
    without_seller = inputs.orders.select("order_id").join(
        with_seller, "order_id", "left_anti"
    )
    shipments = order_sellers.distinct().unionByName(
        without_seller, allowMissingColumns=True
    )

    routes = Routes(inputs)
    orders = routes.with_destination(dated_orders(inputs))
    shipments = routes.with_origin(
        lookup_join(shipments, orders, "order_id", keys_from=inputs.items)
    )
    is_before_cutoff = col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)
    is_training = is_before_cutoff & expr(label).isNotNull()
    log_estimated_days = _log_days(PURCHASED_AT, ESTIMATED_AT)
    materialized, outcome_means = materialize_with_metrics(
        shipments.select(
            "order_id",
            "seller_id",
            "customer_state",
            "km",
            "leaves_state",
            "delivery_days",
            expr(_IS_LATE).alias("is_late"),
            is_before_cutoff.alias("is_past"),
            log_estimated_days.alias("promise"),
            when(is_training, expr(label).cast("double")).alias("label"),
            when(is_training, _log_days(PURCHASED_AT, CARRIER_HANDOVER_AT)).alias(
                "handover"
            ),
            when(
                is_training,
                _log_days(CARRIER_HANDOVER_AT, DELIVERED_AT) - log_estimated_days,
            ).alias("transit"),
        ),
        **{outcome: avg(outcome) for outcome in _OUTCOME_COLUMNS.values()},
    )
    return materialized.withColumns(
        {name: col(name) - lit(mean) for name, mean in outcome_means.items()}
    )


def _aggregate_order_features(
    shipments: DataFrame, get_stats: Callable[[Table], DataFrame]
) -> DataFrame:
    """Aggregate to one row per order, using leave-one-out stats that exclude its own outcome."""
    enriched = shipments
    for table, outcome in _OUTCOME_COLUMNS.items():
        total_sql = f"total - coalesce({outcome}, 0)"
        count_sql = f"orders - nvl2({outcome}, 1, 0) + {_PRIOR_ORDERS}"
        enriched = (
            lookup_join(
                enriched,
                get_stats(table),
                table.columns[0],
                "left",
                keys_from=shipments,
            )
            .withColumn(outcome, expr(f"coalesce(({total_sql}) / ({count_sql}), 0)"))
            .drop("total", "orders")
        )
    return enriched.groupBy(
        "order_id", "delivery_days", "is_late", "promise", "label"
    ).agg(
        count("*").alias("sellers"),
        *(
            F.max(column).alias(column)
            for column in ("km", "leaves_state", *_OUTCOME_COLUMNS.values())
        ),
    )


def _train(shipments: DataFrame, store: ModelStore, estimator: Estimator) -> None:
    training_shipments = shipments.filter("label IS NOT NULL")

    def compute_stats(table: Table) -> DataFrame:
        outcome = _OUTCOME_COLUMNS[table]
        aggregates = F.sum(outcome).alias("total"), count(outcome).alias("orders")
        return materialize(
            training_shipments.groupBy(table.columns[0]).agg(*aggregates)
        )

    stats = map_concurrently(store.spark, compute_stats, _OUTCOME_COLUMNS)
    training_df = materialize(
        _aggregate_order_features(training_shipments, stats.get).drop("order_id")
    )
    store.train(estimator, with_feature_vector(training_df, _FEATURES), stats)


def _prepare_scoring_data(
    shipments: DataFrame, get_stats: Callable[[Table], DataFrame]
) -> DataFrame:
    return with_feature_vector(
        _aggregate_order_features(shipments.filter("NOT is_past"), get_stats), _FEATURES
    )
