"""Product category imputation from numeric features using Gaussian naive Bayes.

Training is a single aggregation. Unlike Spark's NaiveBayes, it skips null features, which are
most common in the very products that lack a category.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, count, explode, expr, isnull, substring

from orderloom import schemas
from orderloom.operators.frames import literal_array
from orderloom.plans.links import translated_products
from orderloom.sources.inputs import Source, open_inputs

_NUMERIC_COLUMNS = schemas.PRODUCTS.columns_of("double")

# Pseudo-count of products used to shrink each category's variances towards the pooled variances.
_PRIOR_PRODUCTS = 10
_MIN_VARIANCE = 1e-3


def product_category_imputation(
    spark: SparkSession, source: Source, holdout_suffixes: str = "01"
) -> DataFrame:
    """Return a `predicted_category` for every product whose category is missing or untranslated.

    Products whose id ends in one of the characters in `holdout_suffixes` are excluded from
    training and also scored, so accuracy can be measured on every run.
    """
    products = translated_products(open_inputs(spark, source)).selectExpr(
        "product_id",
        "category",
        *(f"ln({column}) AS {column}" for column in _NUMERIC_COLUMNS),
    )
    needs_prediction = isnull("category") | substring("product_id", -1, 1).isin(
        list(holdout_suffixes)
    )
    moments_sql = ", ".join(
        f"struct(count({c}) AS n, avg({c}) AS mean, var_pop({c}) AS variance)"
        for c in _NUMERIC_COLUMNS
    )
    # Safe to collect: the row count is bounded by the translation table, not the product count.
    category_stats = (
        products.filter(~needs_prediction)
        .groupBy("category")
        .agg(count("*").alias("products"), expr(f"array({moments_sql}) AS measures"))
        .collect()
    )
    classes = literal_array(
        _build_class_profiles(category_stats),
        "category string, log_prior double, means array<double>, variances array<double>",
    )
    deviance_sql = " + ".join(
        f"coalesce(pow(logs[{i}] - c.means[{i}], 2) / c.variances[{i}] + ln(c.variances[{i}]), 0)"
        for i in range(len(_NUMERIC_COLUMNS))
    )
    score_sql = (
        f"struct(c.log_prior - ({deviance_sql}) / 2 AS score, c.category AS category)"
    )
    class_scores_sql = f"transform(classes, c -> {score_sql})"
    return (
        products.filter(needs_prediction)
        # The explode is an optimizer barrier: without it, Spark re-parses the features per class.
        .withColumn("logs", explode(array(array(*_NUMERIC_COLUMNS))))
        .withColumn("classes", classes)
        .selectExpr(
            "product_id",
            "category",
            f"array_max({class_scores_sql}).category AS predicted_category",
        )
    )


def _build_class_profiles(category_stats: list[Row]) -> list[dict]:
    profiles = [
        {
            "category": row.category,
            "log_prior": math.log(row.products),
            "means": [],
            "variances": [],
        }
        for row in category_stats
    ]
    for feature_stats in zip(*(row.measures for row in category_stats)):
        observed = [stats for stats in feature_stats if stats.n]
        total_count = sum(stats.n for stats in observed) or 1
        pooled_mean = sum(stats.n * stats.mean for stats in observed) / total_count
        pooled_variance = (
            sum(stats.n * stats.variance for stats in observed) / total_count
            + _MIN_VARIANCE
        )
        for profile, stats in zip(profiles, feature_stats):
            sum_of_squares = (
                stats.n * (stats.variance or 0) + _PRIOR_PRODUCTS * pooled_variance
            )
            profile["means"].append(stats.mean if stats.n else pooled_mean)
            profile["variances"].append(sum_of_squares / (stats.n + _PRIOR_PRODUCTS))
    return profiles
