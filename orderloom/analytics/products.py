"""Product ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from orderloom.functions.money import to_cents, sum_money_rounded
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import Baskets
from orderloom.operators.ordering import with_running_totals
from orderloom.operators.skew import lookup_join
from orderloom.scratch import materialize
from orderloom.sources.inputs import Source, open_inputs

MIN_SHARED_ORDERS = 3


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank and classify products by cumulative revenue: A (first 80%), B (next 15%) and C (rest).

    Only products with positive revenue are included. A product that crosses a threshold is
    assigned to the higher class.
    """
    items = open_inputs(spark, source).items.filter("product_id IS NOT NULL")
    products = (
        items.groupBy("product_id")
        .agg(sum_money_rounded("item_revenue").alias("revenue"))
        .filter("revenue > 0")
        .withColumns({"cents": to_cents("revenue"), "products": lit(1)})
    )
    sort_order = [desc("revenue"), "product_id"]
    return with_running_totals(
        products, [], sort_order, ["cents", "products"]
    ).selectExpr(
        "product_id",
        "revenue",
        "running_products AS position",
        "100 * running_cents / total_cents AS cumulative_pct",
        """CASE WHEN (running_cents - cents) * 100 < total_cents * 80 THEN 'A'
                WHEN (running_cents - cents) * 100 < total_cents * 95 THEN 'B'
                ELSE 'C' END AS abc_class""",
    )


def basket_pairs(
    spark: SparkSession, source: Source, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with confidence and lift.

    Confidence is the share of product_a's orders that also contain product_b. Lift is the ratio of
    observed co-occurrences to those expected if the products were independent.
    """
    baskets = Baskets(open_inputs(spark, source).items, "order_id", "product_id")
    return baskets.frequent_pairs(min_orders).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "shared / baskets_a AS confidence",
        f"shared * {baskets.count}D / (double(baskets_a) * baskets_b) AS lift",
    )


def copurchase_groups(
    spark: SparkSession, source: Source, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Each group's ID is its smallest product ID; a product with no edges forms a singleton group.
    """
    items = open_inputs(spark, source).items
    pairs = Baskets(items, "order_id", "product_id").frequent_pairs(min_orders)
    edges = materialize(pairs.select("a", "b"))
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS product_id")
        .groupBy("product_id")
        .count()
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        items.select("product_id")
        .dropna()
        .distinct()
        .join(lookup_join(components, group_sizes, "group_id"), "product_id", "left")
        .join(degrees, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(count, 0) AS links",
        )
    )
