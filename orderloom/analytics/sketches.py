"""Sketch-based approximate aggregations: single pass, no row-level shuffle, fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    quarter,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from orderloom.functions.dates import month_start
from orderloom.functions.money import round2
from orderloom.operators.skew import lookup_join
from orderloom.plans.links import (
    BUYER_ID,
    buyer_orders,
    dated_orders,
    translated_products,
    with_buyer,
    with_payment_total,
)
from orderloom.schemas import MONTH, Table
from orderloom.scratch import materialize
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.parquet_tables import write_and_read_table

BUYER_SKETCHES = Table(
    "monthly_buyer_sketches", f"{MONTH} string, orders bigint, buyers binary"
)

# k = 2^15 gives a standard error of about 0.6% for both HLL and theta sketches.
_HLL_LG_CONFIG_K = 15

# Bounds the relative rank error of the quantiles at 1/10,000.
_QUANTILE_ACCURACY = 10_000


def approx_unique_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count orders and estimate distinct buyers per month, quarter, year and overall.

    Distinct counts are not additive, but sketches can be merged. One HyperLogLog sketch is
    stored per month, and every period is computed from those sketches alone.
    """
    orders_by_month = buyer_orders(open_inputs(spark, source)).groupBy(MONTH)
    sketches = orders_by_month.agg(
        count("*").alias("orders"),
        hll_sketch_agg(BUYER_ID, _HLL_LG_CONFIG_K).alias("buyers"),
    )
    year = substring(MONTH, 1, 4)
    periods = {
        "month": col(MONTH),
        "quarter": format_string("%s-Q%d", year, quarter(month_start(MONTH))),
        "year": year,
        "all": lit("all"),
    }
    stored = write_and_read_table(sketches, output, BUYER_SKETCHES).withColumns(periods)
    unpivoted = stored.unpivot(["orders", "buyers"], list(periods), "grain", "period")
    return merge_buyer_sketches(unpivoted, "grain", "period")


def merge_buyer_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum orders and estimate distinct buyers per group from any subset of the sketch table."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("unique_customers"),
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of order payment totals, per month and overall ("all")."""
    inputs = open_inputs(spark, source)
    quantiles = percentile_approx(
        round2(col("paid")), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        with_payment_total(dated_orders(inputs), inputs)
        .rollup(MONTH)
        .agg(count("*").alias("orders"), quantiles.alias("q"))
        .selectExpr(
            f"coalesce({MONTH}, 'all') AS period",
            "orders",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find products and sellers in at least `min_share` of item rows, without counting every id.

    The frequent-items sketch is sized for an error below `min_share / 5`, and results are
    filtered at `0.75 * min_share`. Every id that reaches `min_share` is therefore returned, and
    none below `min_share / 2` is.
    """
    threshold = 0.75 * min_share
    sketch = expr(f"approx_top_k(id, {int(2 / min_share)}, {int(20 / min_share)})")
    return (
        open_inputs(spark, source)
        .items.selectExpr(
            "stack(2, 'product', product_id, 'seller', seller_id) AS (entity, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("entity")
        .agg(sketch.alias("frequent"), count("*").alias("total_rows"))
        .selectExpr(
            "entity", "inline(frequent) AS (original_id, item_rows)", "total_rows"
        )
        .filter(col("item_rows") >= col("total_rows") * threshold)
    )


def approx_category_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories, for cross-selling.

    Each category's buyers are aggregated into one theta sketch. Only sketches are paired, so the
    cost after the scan scales with the size of the translation table, not the number of buyers.
    """
    inputs = open_inputs(spark, source)
    categories = translated_products(inputs).select("product_id", "category").dropna()
    items = lookup_join(inputs.items, categories, "product_id")
    buyers = with_buyer(inputs.orders, inputs)
    sketches = materialize(
        lookup_join(items, buyers, "order_id", keys_from=inputs.items)
        .groupBy("category")
        .agg(theta_sketch_agg(xxhash64(BUYER_ID), _HLL_LG_CONFIG_K).alias("audience"))
    )
    following_window = Window.orderBy("category").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        sketches.select(
            "category", collect_list("category").over(following_window).alias("others")
        )
        .selectExpr("category AS category_a", "explode(others) AS category_b")
        .join(sketches.toDF("category_a", "a"), "category_a")
        .join(sketches.toDF("category_b", "b"), "category_b")
        .select(
            "category_a",
            "category_b",
            theta_sketch_estimate("a").alias("buyers_a"),
            theta_sketch_estimate("b").alias("buyers_b"),
            theta_sketch_estimate(theta_intersection("a", "b")).alias("shared_buyers"),
        )
    )
