"""Product recommendations based on seller affinity and product popularity.

A product's score estimates the probability that a buyer purchases it next: the share of the
buyer's products that came from its seller, times its share of that seller's sales, plus its share
of all sales. Within a scope (the `shelf` column: one seller or the whole marketplace), scores
follow popularity rank for every buyer. The exact top-k can therefore be found among the top-ranked
products of a few scopes, without a buyer-product or product-product cross join.

There are dozens of candidates per buyer, so long ids are encoded as integers to reduce shuffle
size. The encoding preserves id order, which is used to break ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr

from orderloom import defaults
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.operators.ordering import dense_rank_keys, with_running_totals, top_k
from orderloom.operators.skew import lookup_join, repartition_across_cores
from orderloom.plans.links import BUYER_ID, buyer_orders
from orderloom.schemas import PURCHASED_AT
from orderloom.scratch import materialize, materialize_with_count
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Source, open_inputs

# The scope containing all products. Seller scopes are prefixed, so no seller id collides with it.
_MARKETPLACE_SCOPE = "'marketplace'"

# Smoothing term added to a scope's sales so that low-volume sellers do not get inflated shares.
_PRIOR_SALES = 30

_RANKS_PER_ROW = 1_000


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: str = defaults.TRAINING_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Return the top `size` unpurchased products for each buyer with a purchase before `cutoff`."""
    inputs = open_inputs(spark, source)
    orders = buyer_orders(inputs).filter(
        col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)
    )
    history, total_sales = materialize_with_count(
        lookup_join(inputs.items.filter("product_id IS NOT NULL"), orders, "order_id")
        .groupBy(BUYER_ID, "product_id")
        .agg(F.min("seller_id").alias("seller_id"))
    )
    id_mappings = {}
    for column in ("seller_id", "product_id", BUYER_ID):
        history, id_mappings[column] = dense_rank_keys(history, column, "number")
        history = history.drop(column).withColumnRenamed("number", column)
    products = materialize(_aggregate_product_stats(history))
    plans = [
        _generate_candidate_ranks(history, products, size),
        _rank_products_by_scope(products),
    ]
    candidate_ranks, ranked_products = map_concurrently(
        spark, materialize, plans
    ).values()
    candidates = (
        lookup_join(
            repartition_across_cores(candidate_ranks),
            ranked_products,
            ["shelf", "place"],
        )
        .groupBy(BUYER_ID, "product_id")
        .agg(
            F.max(expr(f"affinity * shelf_share + buyers / {total_sales or 1}")).alias(
                "score"
            )
        )
        .join(history, [BUYER_ID, "product_id"], "left_anti")
    )
    result = encoded = materialize(
        top_k(candidates, [BUYER_ID], [desc("score"), "product_id"], size)
    )
    for column in ("product_id", BUYER_ID):
        result = result.withColumnRenamed(column, "number")
        result = lookup_join(
            result,
            id_mappings[column],
            "number",
            keys_from=encoded[[column]].toDF("number"),
        )
        result = result.drop("number")
    return result.select(BUYER_ID, "position", "product_id", "score")


def _aggregate_product_stats(history: DataFrame) -> DataFrame:
    """Return each product's buyer count and scopes: the marketplace and its top seller."""
    sales_by_seller = history.groupBy("product_id", "seller_id").count()
    top_seller_sql = "max(nvl2(seller_id, struct(count, seller_id), NULL)).seller_id"
    return sales_by_seller.groupBy("product_id").agg(
        F.sum("count").alias("buyers"),
        expr(
            f"array_compact(array({_MARKETPLACE_SCOPE}, 'seller ' || {top_seller_sql})) AS shelves"
        ),
    )


def _rank_products_by_scope(products: DataFrame) -> DataFrame:
    """Rank the products in each scope by descending buyer count. `place` holds the rank."""
    scoped_products = products.selectExpr(
        "product_id", "buyers", "1 AS slots", "explode(shelves) AS shelf"
    )
    by_popularity = [desc("buyers"), "product_id"]
    return with_running_totals(
        scoped_products, ["shelf"], by_popularity, ["slots", "buyers"]
    ).selectExpr(
        "shelf",
        "running_slots AS place",
        "product_id",
        "buyers",
        f"if(shelf = {_MARKETPLACE_SCOPE}, 0, buyers / (total_buyers + {_PRIOR_SALES})) AS shelf_share",
    )


def _generate_candidate_ranks(
    history: DataFrame, products: DataFrame, size: int
) -> DataFrame:
    """Generate candidate ranks per buyer and scope, up to `size` plus their purchases in the scope.

    Ranks are exploded in two steps so that no single row holds all the ranks of a long history.
    """
    scope_counts = (
        lookup_join(history, products, "product_id")
        .select(BUYER_ID, explode("shelves").alias("shelf"))
        .groupBy(BUYER_ID, "shelf")
        .agg(count("*").alias("owned"))
    )
    buyer_totals = history.groupBy(BUYER_ID).agg(count("*").alias("owned_in_all"))
    max_rank = f"owned + {size}"
    return (
        lookup_join(scope_counts, buyer_totals, BUYER_ID, keys_from=history)
        .withColumn(
            "first", expr(f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW}))")
        )
        .selectExpr(
            BUYER_ID,
            "shelf",
            "owned / owned_in_all AS affinity",
            f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank}))) AS place",
        )
    )
