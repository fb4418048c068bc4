"""Freight outlier detection based on the expected charge for a product and route."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ln

from orderloom import defaults
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.models.features import with_feature_vector
from orderloom.models.routes import ROUTE_FEATURES, Routes
from orderloom.models.store import ModelStore
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import dated_orders
from orderloom.schemas import PURCHASED_AT
from orderloom.scratch import materialize, resolve_output_folder
from orderloom.sources.inputs import Inputs, Source, open_inputs

# Volumetric weight divisor: carriers bill this many cubic centimetres as one kilogram.
_CUBIC_CM_PER_KG = 6_000

_LINE_ITEM_KEY = ("order_id", "product_id", "seller_id")
_FEATURES = (
    *ROUTE_FEATURES,
    "ln(1 + billed_kg)",
    "ln(10 + billed_kg)",
    "ln(1 + kg)",
    "int(billed_kg = 0)",
    "ln(1 + billed_kg) * sqrt(coalesce(km, 0) / 1000)",
)


def _valid_weight_or_zero(column: str) -> Column:
    return expr(f"if({column} > 0 AND {column} < double('inf'), {column}, 0)")


def _prepare_freight_lines(inputs: Inputs, cutoff: str) -> DataFrame:
    routes = Routes(inputs)
    charged_items = inputs.items.filter("freight_value > 0").dropna(
        subset=_LINE_ITEM_KEY
    )
    line_items = charged_items.groupBy(*_LINE_ITEM_KEY).agg(
        F.max("freight_value").alias("freight")
    )

    actual_kg = "product_weight_g / 1000"
    volumetric_kg = (
        f"product_length_cm * product_height_cm * product_width_cm / {_CUBIC_CM_PER_KG}"
    )
    products = inputs.products.selectExpr(
        "product_id",
        f"{actual_kg} AS kg",
        f"greatest({actual_kg}, {volumetric_kg}) AS billed_kg",
    )
    line_items = lookup_join(
        line_items, products, "product_id", "left", keys_from=inputs.items
    )
    orders = routes.with_destination(dated_orders(inputs))
    line_items = routes.with_origin(
        lookup_join(line_items, orders, "order_id", keys_from=inputs.items)
    )
    return materialize(
        line_items.select(
            *_LINE_ITEM_KEY,
            "freight",
            "km",
            "leaves_state",
            *(
                _valid_weight_or_zero(column).alias(column)
                for column in ("kg", "billed_kg")
            ),
            (col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)).alias("is_past"),
        )
    )


def freight_outliers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = defaults.TRAINING_CUTOFF,
    factor: float = 3.0,
    retrain: bool = True,
) -> DataFrame:
    """Score line items from `cutoff` onwards and flag freight above `factor` times the expected.

    Line items are keyed by order, product and seller, and use the highest charge per key. Expected
    freight is predicted from the product's weight and dimensions and from the route. The model is
    fitted on log freight to limit the influence of outliers in the training data.
    """
    line_items = with_feature_vector(
        _prepare_freight_lines(open_inputs(spark, source), cutoff), _FEATURES
    )
    store = ModelStore(spark, resolve_output_folder(spark, output), "freight")
    if retrain:
        training_df = line_items.filter("is_past").withColumn("label", ln("freight"))
        store.train(LinearRegression(solver="normal", regParam=1e-4), training_df)
    scored = store.current().predict(
        LinearRegressionModel,
        line_items.filter("NOT is_past"),
        col("prediction"),
        lit(0.0),
    )
    # Clamp the exponent to avoid floating-point underflow and overflow.
    expected_sql = "exp(least(greatest(predicted, -700), 700)) AS expected_freight"
    return scored.selectExpr(*_LINE_ITEM_KEY, "freight", expected_sql).withColumn(
        "is_outlier", col("freight") > col("expected_freight") * factor
    )
