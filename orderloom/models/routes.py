"""Shipment origin and destination features that are available at the time of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.geo import great_circle_km
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import with_zip_centroid, compute_zip_centroids
from orderloom.sources.inputs import Inputs

# Route features for regression. A missing distance is imputed as 0 and flagged by an indicator.
ROUTE_FEATURES = (
    "coalesce(km, 0) / 1000",
    "sqrt(coalesce(km, 0) / 1000)",
    "int(km IS NULL)",
    "int(coalesce(leaves_state, true))",
)


class Routes:
    """Enriches rows with customer and seller locations. States are compared in upper case."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        self._centres = compute_zip_centroids(inputs)

    def with_destination(self, orders: DataFrame) -> DataFrame:
        return self._join(
            orders, self._inputs.customers, "customer", self._inputs.orders
        )

    def with_origin(self, shipments: DataFrame) -> DataFrame:
        """Add `km` and `leaves_state` to rows that have a seller and a destination."""
        joined = self._join(
            shipments, self._inputs.sellers, "seller", self._inputs.items
        )
        distance = great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        )
        return joined.withColumns(
            {"km": distance, "leaves_state": expr("seller_state != customer_state")}
        )

    def _join(
        self, df: DataFrame, dimension_df: DataFrame, role: str, keys_from: DataFrame
    ) -> DataFrame:
        locations = with_zip_centroid(dimension_df, self._centres, role).selectExpr(
            f"{role}_id",
            f"upper({role}_state) AS {role}_state",
            f"{role}_lat",
            f"{role}_lng",
        )
        return lookup_join(df, locations, f"{role}_id", "left", keys_from=keys_from)
