"""Drivers of low review scores. Uses only reviews scored 1 to 5, without deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
)

from orderloom.functions.measures import is_low_score, has_valid_score
from orderloom.functions.text import words
from orderloom.operators.skew import lookup_join
from orderloom.schemas import DELIVERED_AT
from orderloom.sources.inputs import Source, open_inputs


def _low_score_pct() -> Column:
    return (count_if(is_low_score()) * 100 / count("*")).alias("low_score_pct")


def lateness_review_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean review score and percentage of low scores by delivery delay band."""
    inputs = open_inputs(spark, source)
    delay_bands = inputs.orders.selectExpr(
        "order_id",
        f"""CASE WHEN {DELIVERED_AT} IS NULL THEN 'undelivered'
                 WHEN late_delivery_days IS NULL THEN 'no_estimate'
                 WHEN late_delivery_days <= 0 THEN 'on_time'
                 WHEN late_delivery_days <= 3 THEN 'late_1_3'
                 WHEN late_delivery_days <= 7 THEN 'late_4_7'
                 ELSE 'late_8_plus' END AS band""",
    )
    return (
        lookup_join(inputs.reviews.filter(has_valid_score()), delay_bands, "order_id")
        .groupBy("band")
        .agg(
            count("*").alias("reviews"),
            count_distinct("order_id").alias("orders"),
            avg("review_score").alias("avg_score"),
            _low_score_pct(),
        )
    )


def review_complaint_terms(
    spark: SparkSession, source: Source, min_reviews: int = 5
) -> DataFrame:
    """Compute score statistics for each word that appears in at least `min_reviews` reviews."""
    reviews = open_inputs(spark, source).reviews
    reviews_with_comments = reviews.filter("review_comment_message IS NOT NULL").filter(
        has_valid_score()
    )
    distinct_words = array_distinct(words(col("review_comment_message")))
    return (
        reviews_with_comments.select("review_score", distinct_words.alias("words"))
        .select("review_score", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("reviews"),
            count_if(is_low_score()).alias("low_reviews"),
            _low_score_pct(),
            avg("review_score").alias("avg_score"),
        )
        .filter(col("reviews") >= min_reviews)
    )
