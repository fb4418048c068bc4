"""Exact item co-occurrence counts without enumerating every pair in large baskets.

This is an overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two
items share t baskets, the smallest of those is not among the t - 1 largest baskets of either
item. Each item's t - 1 largest baskets are therefore excluded from candidate generation and only
checked when verifying candidates found elsewhere. For example, a basket with a third of all rows
is the largest basket of every item in it, so it generates no candidates.

The remaining large baskets also avoid a full self-join, following Deng, Tao and Li (SIGMOD 2018).
Items that appear in only a few of them are joined on combinations of t large baskets, so every
match is a frequent pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from orderloom.operators.frames import union_all
from orderloom.operators.ordering import top_k
from orderloom.operators.skew import lookup_join
from orderloom.scratch import materialize, materialize_with_count
from orderloom.session import get_shuffle_partitions

_ITEMS_PER_BLOCK = 256
_LARGE_BASKET_THRESHOLD = 64

# An item in at most this many large baskets is "sparse" and yields at most 70 basket combinations.
_MAX_LARGE_BASKETS_PER_SPARSE_ITEM = 8


class Baskets:
    """The distinct, non-null (basket, item) pairs of a table. `count` is the number of baskets."""

    def __init__(self, rows: DataFrame, basket_col: str, item_col: str):
        self._members = materialize(
            rows.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        sizes = self._members.groupBy("basket").agg(F.count("*").alias("size"))
        self._sizes, self.count = materialize_with_count(sizes)

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return item pairs `a` < `b` that co-occur in at least `min_support` baskets.

        `shared` is the co-occurrence count; `baskets_a` and `baskets_b` are each item's total.
        """
        pair_cols = ["item", "baskets", "partner", "partner_baskets"]
        candidates = materialize(
            self.meetings(min_support)
            .groupBy(*pair_cols, "shared_large", "unchecked")
            .agg(F.sum("met").alias("met"))
            .withColumn("basket", explode_outer("unchecked"))
            .drop("unchecked")
        )
        members = self._members.selectExpr("basket", "item AS partner", "true AS found")
        return (
            lookup_join(candidates, members, ["basket", "partner"], "left")
            .groupBy(*pair_cols)
            .agg(expr("max(met + shared_large) + count(found) AS shared"))
            .filter(col("shared") >= min_support)
            .selectExpr(
                "least(item, partner) AS a",
                "greatest(item, partner) AS b",
                "shared",
                "if(item < partner, baskets, partner_baskets) AS baskets_a",
                "if(item < partner, partner_baskets, baskets) AS baskets_b",
            )
        )

    def meetings(self, min_support: int) -> DataFrame:
        """Generate candidate pairs, with one row per match of an `item` and a `partner`.

        A pair's co-occurrence count is the sum of `met`, plus `shared_large` if both items are
        sparse, plus the number of `unchecked` baskets that contain the partner.
        """
        members_with_size = lookup_join(
            self._members, self._sizes.filter("size > 1"), "basket"
        )
        profiles = self._profiles(members_with_size, min_support)
        prefix_members = (
            lookup_join(members_with_size, profiles, "item", keys_from=self._members)
            .filter("NOT array_contains(held_back, basket)")
            .withColumn(
                "aloof", expr(f"size > {_LARGE_BASKET_THRESHOLD} AND large IS NOT NULL")
            )
        )
        both_sparse = "large IS NOT NULL AND partner_large IS NOT NULL"
        return union_all(
            _find_candidate_pairs(members).selectExpr(
                *(
                    "item",
                    "baskets",
                    "partner",
                    "partner_baskets",
                    f"{match_weight} AS met",
                ),
                f"if({both_sparse}, size(array_intersect(large, partner_large)), 0) AS shared_large",
                f"if({both_sparse}, array_except(held_back, large), held_back) AS unchecked",
            )
            for match_weight, members in (
                (1, prefix_members),
                (0, _build_combination_baskets(profiles, min_support)),
            )
        )

    def _profiles(self, members_with_size: DataFrame, min_support: int) -> DataFrame:
        """Build prefix filter metadata for each item in at least `min_support` baskets.

        `held_back` lists the baskets excluded from the prefix, and `cutoff` is the next largest.
        `large` lists a sparse item's large baskets, and is null for any other item.
        """
        basket_limit = max(min_support, _MAX_LARGE_BASKETS_PER_SPARSE_ITEM + 1)
        top_baskets = top_k(
            members_with_size, ["item"], [desc("size"), desc("basket")], basket_limit
        )

        def collect_baskets(condition: str) -> Column:
            return sort_array(collect_list(when(expr(condition), col("basket"))))

        large_baskets = collect_baskets(f"size > {_LARGE_BASKET_THRESHOLD}")
        is_cutoff = col("position") == min_support
        profiles = top_baskets.groupBy("item").agg(
            collect_baskets(f"position < {min_support}").alias("held_back"),
            when(
                size(large_baskets) <= _MAX_LARGE_BASKETS_PER_SPARSE_ITEM, large_baskets
            ).alias("large"),
            F.max(when(is_cutoff, struct("size", "basket", "item"))).alias("cutoff"),
        )
        basket_counts = self._members.groupBy("item").agg(F.count("*").alias("baskets"))
        return materialize(
            profiles.filter("cutoff IS NOT NULL").join(basket_counts, "item")
        )


def _build_combination_baskets(profiles: DataFrame, count: int) -> DataFrame:
    """Build a synthetic `basket` of sparse items for each combination of `count` large baskets."""
    masks = f"filter(sequence(1, shiftleft(1, size(large)) - 1), mask -> bit_count(mask) = {count})"
    members = materialize(
        profiles.filter(f"size(large) >= {count}")
        .withColumn("mask", explode(expr(masks)))
        .withColumn("basket", expr("filter(large, (basket, n) -> getbit(mask, n) = 1)"))
        .withColumn("aloof", lit(False))
    )
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    return lookup_join(members, sizes.filter("size > 1"), "basket")


def _find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Self-join on basket, pairing each `item` with every `partner` that has a higher cutoff.

    Any other basket the pair shares is then in the `held_back` list of `item`. Pairs where both
    members are `aloof` (sparse items in a large basket) are skipped. A large basket's items are
    hashed into blocks so that each pair of blocks can run in a separate task.
    """
    max_blocks = 2 * math.ceil(math.sqrt(get_shuffle_partitions(members.sparkSession)))
    num_blocks = f"int(least(ceil(size / {_ITEMS_PER_BLOCK}), {max_blocks}))"
    replicated = members.selectExpr(
        "*",
        f"pmod(hash(item), {num_blocks}) AS block",
        f"explode(sequence(0, {num_blocks} - 1)) AS partner_block",
    )
    partners = replicated.selectExpr(
        "basket",
        "partner_block AS block",
        "block AS partner_block",
        "item AS partner",
        "baskets AS partner_baskets",
        "cutoff AS partner_cutoff",
        "large AS partner_large",
        "aloof AS partner_aloof",
    )
    allowed_partner_flags = f"if(aloof OR size <= {_LARGE_BASKET_THRESHOLD}, array(false), array(false, true))"
    pairs = replicated.withColumn(
        "partner_aloof", explode(expr(allowed_partner_flags))
    ).join(partners, ["basket", "block", "partner_block", "partner_aloof"])
    return pairs.filter("cutoff < partner_cutoff")
