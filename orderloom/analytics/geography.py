"""Geolocation data cleaning, seller coverage and delivery hub placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    upper,
    var_pop,
    when,
    zeroifnull,
)

from orderloom.functions.text import normalize_place_name
from orderloom.operators.frames import literal_frame, union_all
from orderloom.operators.proximity import summarize_nearby_sites
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import (
    ZIP,
    geolocation_points,
    with_customer,
    compute_zip_centroids,
)
from orderloom.scratch import materialize, materialize_with_metrics
from orderloom.sources.inputs import Source, open_inputs


def _count_by_zip(
    df: DataFrame, role: str, centroids: DataFrame, count_col: str
) -> DataFrame:
    """Count rows per zip, keeping only zips that have a centroid."""
    return df.groupBy(f"{role}_{ZIP}").count().toDF(ZIP, count_col).join(centroids, ZIP)


def zip_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per zip with its most frequent city and state, so zip joins do not fan out.

    City names are normalized and states uppercased before counting; ties go to the first in
    code-point order. `spellings` counts the zip's distinct raw city names and `points` its rows.
    """
    places = open_inputs(spark, source).geolocation.selectExpr(
        f"geolocation_{ZIP} AS {ZIP}",
        "stack(2, true, geolocation_city, false, geolocation_state) AS (is_city, written)",
    )
    spelling_counts = (
        places.filter(f"{ZIP} IS NOT NULL").groupBy(ZIP, "is_city", "written").count()
    )
    raw_name = col("written")
    normalized_name = when(col("is_city"), normalize_place_name(raw_name)).otherwise(
        upper(raw_name)
    )
    return (
        spelling_counts.withColumn("name", normalized_name)
        .groupBy(ZIP, "is_city", "name")
        .agg(F.sum("count").alias("points"), count("written").alias("spellings"))
        .withColumn("vote", expr("nvl2(name, struct(-points AS lead, name), NULL)"))
        .groupBy(ZIP)
        .agg(
            expr("(min(vote) FILTER (WHERE is_city)).name AS city"),
            expr("(min(vote) FILTER (WHERE NOT is_city)).name AS state"),
            expr("sum(points) FILTER (WHERE is_city) AS points"),
            expr("sum(spellings) FILTER (WHERE is_city) AS spellings"),
        )
    )


def zip_robust_centres(
    spark: SparkSession, source: Source, spread: float = 2.5, min_degrees: float = 0.1
) -> DataFrame:
    """Compute an outlier-resistant centroid per zip using iterative sigma clipping.

    Each iteration permanently drops points farther from the mean than both `min_degrees` and
    `spread` times the root mean square distance, until no more are dropped. The points are never
    rewritten or shuffled: each zip stores its clipping circles from previous iterations, and a
    point is an inlier only if it lies inside all of them.
    """
    points = materialize(geolocation_points(open_inputs(spark, source))).filter(
        "lat IS NOT NULL"
    )
    radius = greatest(sqrt(var_pop("lat") + var_pop("lng")) * spread, lit(min_degrees))
    agg_exprs = [
        count("*").alias("kept_points"),
        expr("struct(avg(lat) AS y, avg(lng) AS x)")
        .withField("r", radius)
        .alias("circle"),
    ]
    unconverged = materialize(
        points.groupBy(ZIP)
        .agg(*agg_exprs)
        .selectExpr(
            ZIP, "kept_points AS points", "kept_points", "array(circle) AS circles"
        )
    )
    is_inlier = (
        "forall(circles, c -> sqrt(pow(lat - c.y, 2) + pow(lng - c.x, 2)) <= c.r)"
    )
    converged, any_dropped = [], True
    while any_dropped:
        inliers = lookup_join(points, unconverged.select(ZIP, "circles"), ZIP).filter(
            is_inlier
        )
        zip_stats, metrics = materialize_with_metrics(
            inliers.groupBy(ZIP)
            .agg(*agg_exprs)
            .join(unconverged.withColumnRenamed("kept_points", "kept_before"), ZIP)
            .selectExpr(
                ZIP,
                "points",
                "kept_points",
                "array_prepend(circles, circle) AS circles",
                "kept_points < kept_before AS dropped",
            ),
            any_dropped=bool_or("dropped"),
        )
        converged.append(zip_stats.filter("NOT dropped"))
        unconverged = zip_stats.filter("dropped")
        any_dropped = metrics["any_dropped"]
    return union_all(converged).selectExpr(
        ZIP, "points", "kept_points", "circles[0].y AS lat", "circles[0].x AS lng"
    )


def seller_coverage(
    spark: SparkSession, source: Source, radius_km: int = 50
) -> DataFrame:
    """For each customer zip, count sellers within the radius and find the distance to the nearest.

    Customers and sellers are located at their zip centroid; those without one are excluded.
    """
    inputs = open_inputs(spark, source)
    centroids = compute_zip_centroids(inputs)
    customers = materialize(
        _count_by_zip(inputs.customers, "customer", centroids, "customers")
    )
    sellers = _count_by_zip(inputs.sellers, "seller", centroids, "weight")
    return customers.join(
        summarize_nearby_sites(customers, ZIP, sellers, radius_km), ZIP, "left"
    ).select(
        ZIP,
        "customers",
        zeroifnull("weight_within").alias(f"sellers_within_{radius_km}km"),
        col("nearest_km").alias("nearest_seller_km"),
    )


def delivery_hub_placement(
    spark: SparkSession, source: Source, hubs: int = 8, iterations: int = 10
) -> DataFrame:
    """Choose hub locations by k-means over customer zips, weighted by order count.

    Hubs are initialized at the zips with the most orders, so the result is deterministic. Each hub
    has its zip and order counts from the last iteration. Only one row per hub is collected to the
    driver.
    """
    inputs = open_inputs(spark, source)
    orders = with_customer(inputs.orders, inputs, f"customer_{ZIP}")
    sites = materialize(
        _count_by_zip(orders, "customer", compute_zip_centroids(inputs), "orders")
    )
    seed_sites = sites.orderBy(desc("orders"), ZIP).take(hubs)
    clusters = {
        hub_id: {"lat": site.lat, "lng": site.lng}
        for hub_id, site in enumerate(seed_sites, start=1)
    }

    for _ in range(iterations if clusters else 0):
        distance_exprs = ", ".join(
            f"pow(lat - ({hub['lat']}D), 2) + pow(lng - ({hub['lng']}D), 2)"
            for hub in clusters.values()
        )
        cluster_stats = (
            sites.selectExpr("*", f"array({distance_exprs}) AS distances")
            .groupBy(expr("array_position(distances, array_min(distances)) AS hub"))
            .agg(
                expr("sum(lat * orders) / sum(orders) AS lat"),
                expr("sum(lng * orders) / sum(orders) AS lng"),
                expr("count(*) AS zips"),
                expr("sum(orders) AS orders"),
            )
        )
        empty_clusters = {
            hub_id: {**hub, "hub": hub_id, "zips": 0, "orders": 0}
            for hub_id, hub in clusters.items()
        }
        previous_clusters, clusters = clusters, empty_clusters | {
            row.hub: row.asDict() for row in cluster_stats.collect()
        }
        if clusters == previous_clusters:
            break
    schema = "hub int, lat double, lng double, zips bigint, orders bigint"
    return literal_frame(spark, list(clusters.values()), schema)
