"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from orderloom.analytics.customers import compute_buyer_rfm
from orderloom.models.features import with_feature_vector
from orderloom.scratch import materialize_with_count
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Source, open_inputs

_RFM_FEATURES = ("recency_days", "orders", "revenue")
_CELLS_PER_STDDEV = 10
_NUM_RESTARTS = 6


def customer_segments(
    spark: SparkSession, source: Source, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer to a segment. Segments are numbered in ascending order of spend.

    Runs k-means on the log-transformed RFM features, scaled to unit variance. Buyers are first
    binned into a fine grid whose size does not grow with the buyer count, so multiple restarts
    cost only one pass over the buyers.
    """
    buyers = compute_buyer_rfm(open_inputs(spark, source))
    log_features = [f"ln(1 + greatest({feature}, 0))" for feature in _RFM_FEATURES]
    stddevs = buyers.selectExpr(
        *(f"stddev_pop({expr})" for expr in log_features)
    ).first()
    scaled = [
        f"{expr} / {stddev or 1:.6e}" for expr, stddev in zip(log_features, stddevs)
    ]

    cells, cell_count = materialize_with_count(
        buyers.groupBy(
            *(F.expr(f"floor({expr} * {_CELLS_PER_STDDEV})") for expr in scaled)
        )
        .agg(
            count("*").alias("buyers"),
            *(
                F.expr(f"round(avg({expr}), 6) AS {feature}")
                for expr, feature in zip(scaled, _RFM_FEATURES)
            ),
        )
        .select("buyers", *_RFM_FEATURES)
        .orderBy(*_RFM_FEATURES)
    )
    if not cell_count:
        return buyers.withColumn("segment", lit(1))

    grid = with_feature_vector(cells, _RFM_FEATURES)
    models = map_concurrently(
        spark,
        lambda seed: KMeans(
            k=num_segments, seed=seed, weightCol="buyers", tol=0.01
        ).fit(grid),
        range(_NUM_RESTARTS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    cluster_spend = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = (
        array_position(lit(clusters_by_spend), col("prediction"))
        .cast("int")
        .alias("segment")
    )
    return best_model.transform(with_feature_vector(buyers, scaled)).select(
        *buyers.columns, segment
    )
