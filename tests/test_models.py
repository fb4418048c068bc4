"""Test models against holdout data and simple baselines, and check for data leakage."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from orderloom import Inputs, models, schemas
from orderloom.errors import MissingInputError
from orderloom.models.forecast import forecast_series
from tests.compare import assert_same_rows, query, collect_rows
from tests.datasets import write_inputs

TRAINING_PERIOD_FILTER = "purchased_at < '2018-05-01'"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_labeled = labels.notna()
    ranks = scores[is_labeled].rank()
    is_positive = labels[is_labeled] == 1
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_late_delivery_risk_meets_auc_threshold(spark, large, record_property):
    result = models.late_delivery_risk(spark, large)
    labels_sql = f"SELECT order_id, (late_delivery_days > 0)::INT FROM orders WHERE NOT {TRAINING_PERIOD_FILTER}"
    assert_same_rows(result.select("order_id", "is_late"), query(large, labels_sql))
    predictions = result.toPandas()
    assert predictions.late_probability.between(0, 1).all()
    auc = area_under_roc(predictions.is_late, predictions.late_probability)
    record_property("area_under_roc", auc)
    assert auc >= 0.70


def test_delivery_days_prediction_beats_median_baseline(spark, large, record_property):
    result = models.delivery_days_prediction(spark, large)
    assert_same_rows(
        result.select("order_id", "delivery_days"),
        query(
            large,
            f"SELECT order_id, delivery_days FROM orders WHERE NOT {TRAINING_PERIOD_FILTER}",
        ),
    )
    predictions = result.toPandas()
    assert (
        np.isfinite(predictions.predicted_days).all()
        and (predictions.predicted_days >= 0).all()
    )
    [(median_days,)] = query(
        large,
        f"SELECT median(delivery_days) FROM orders WHERE {TRAINING_PERIOD_FILTER} AND delivery_days >= 0",
    )
    labeled = predictions[predictions.delivery_days >= 0]
    model_error = (labeled.delivery_days - labeled.predicted_days).abs().mean()
    error_ratio = model_error / (labeled.delivery_days - median_days).abs().mean()
    record_property("error_ratio", error_ratio)
    assert error_ratio <= 0.85


@pytest.mark.parametrize(
    "job", [models.late_delivery_risk, models.delivery_days_prediction]
)
def test_delivery_models_have_no_post_purchase_leakage(spark, sample, job):
    inputs = Inputs.from_folder(spark, sample)
    is_training = col(schemas.PURCHASED_AT) < "2018-05-01"
    post_purchase_columns = [
        "order_status",
        schemas.APPROVED_AT,
        schemas.CARRIER_HANDOVER_AT,
    ]
    post_purchase_columns.append(schemas.DELIVERED_AT)
    masked_orders = inputs.raw(schemas.ORDERS).withColumns(
        {column: when(is_training, col(column)) for column in post_purchase_columns}
    )
    original_predictions = {row[0]: row[2] for row in collect_rows(job(spark, inputs))}
    masked_inputs = inputs.replacing(schemas.ORDERS, masked_orders)
    masked_predictions = {
        row[0]: row[2] for row in collect_rows(job(spark, masked_inputs))
    }
    assert masked_predictions == pytest.approx(original_predictions, abs=1e-6)


def test_saved_model_scores_without_retraining(spark, tiny, tmp_path):
    with pytest.raises(MissingInputError):
        models.delivery_days_prediction(spark, tiny, tmp_path, retrain=False)
    expected = collect_rows(models.delivery_days_prediction(spark, tiny, tmp_path))
    inputs = Inputs.from_folder(spark, tiny)
    holdout_orders = inputs.raw(schemas.ORDERS).where(
        col(schemas.PURCHASED_AT) >= "2018-05-01"
    )
    holdout_inputs = inputs.replacing(schemas.ORDERS, holdout_orders)
    result = models.delivery_days_prediction(
        spark, holdout_inputs, tmp_path, retrain=False
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("score", "is_unhappy"), [("5", 0), ("1", 1)])
def test_single_class_training_predicts_equal_probabilities(
    spark, tmp_path, score, is_unhappy
):
    review = {"review_score": score, "review_comment_message": "made up"}
    reviews = [
        {"review_creation_date": f"2018-0{month}-06 00:00:00", **review}
        for month in "16"
    ]
    folder = write_inputs(tmp_path, {schemas.REVIEWS: reviews})
    assert_same_rows(
        models.review_text_classifier(spark, folder), [(None, None, is_unhappy, 0.5)]
    )


def test_models_handle_single_training_example(spark, tmp_path):
    times = {
        schemas.ESTIMATED_AT: "2018-01-09 00:00:00",
        schemas.DELIVERED_AT: "2018-01-05 09:00:00",
    }
    item = {"product_id": "p", "seller_id": "s", "freight_value": "12"}
    folder = write_inputs(
        tmp_path,
        {
            schemas.ORDERS: [
                {
                    "order_id": "old",
                    schemas.PURCHASED_AT: "2018-01-01 09:00:00",
                    **times,
                },
                {"order_id": "new", schemas.PURCHASED_AT: "2018-06-01 09:00:00"},
            ],
            schemas.ITEMS: [{"order_id": "old", **item}, {"order_id": "new", **item}],
        },
    )
    assert_same_rows(models.late_delivery_risk(spark, folder), [("new", None, 0.0)])
    assert_same_rows(
        models.delivery_days_prediction(spark, folder), [("new", None, 4.0)]
    )
    assert_same_rows(
        models.freight_outliers(spark, folder), [("new", "p", "s", 12.0, 12.0, False)]
    )


def test_expected_freight_beats_median_baseline(spark, large, record_property):
    items_sql = """
        SELECT order_id, product_id, seller_id, max(freight_value) AS freight FROM dated_items
        WHERE freight_value > 0 AND product_id IS NOT NULL AND seller_id IS NOT NULL AND {}
        GROUP BY ALL"""
    result = models.freight_outliers(spark, large)
    assert_same_rows(
        result.select(result.columns[:4]),
        query(large, items_sql.format(f"NOT {TRAINING_PERIOD_FILTER}")),
    )
    charges = result.toPandas()
    assert (
        np.isfinite(charges.expected_freight).all()
        and (charges.expected_freight > 0).all()
    )
    assert (
        charges.is_outlier == (charges.freight > 3 * charges.expected_freight)
    ).all()
    [(median_freight,)] = query(
        large,
        f"SELECT median(freight) FROM ({items_sql.format(TRAINING_PERIOD_FILTER)})",
    )
    model_error = (charges.freight - charges.expected_freight).abs().median()
    error_ratio = model_error / (charges.freight - median_freight).abs().median()
    record_property("error_ratio", error_ratio)
    assert error_ratio <= 0.6


def test_forecast_beats_seasonal_naive_baseline(spark, large, record_property):
    daily_counts = query(
        large,
        """SELECT coalesce(state, 'unknown'), purchase_date - DATE '2018-08-01', count(*)
           FROM wide_orders WHERE purchased_at IS NOT NULL GROUP BY ALL""",
    )
    orders = Counter({(state, day): count for state, day, count in daily_counts})
    states = {state for state, day in orders if day < 0}
    forecast = {
        (state, (date - date.replace(day=1)).days): (actual, predicted)
        for state, date, actual, predicted in collect_rows(
            models.daily_order_forecast(spark, large)
        )
    }
    assert set(forecast) == {(state, day) for state in states for day in range(28)}
    assert all(
        actual == orders[key] and predicted >= 0
        for key, (actual, predicted) in forecast.items()
    )
    model_error = sum(
        abs(actual - predicted) for actual, predicted in forecast.values()
    )
    baseline_error = sum(
        abs(orders[state, day] - orders[state, day % 7 - 7]) for state, day in forecast
    )
    record_property("error_ratio", model_error / baseline_error)
    assert model_error <= 0.9 * baseline_error


def test_forecast_is_robust_to_single_day_outlier():
    seasonality = [1.2, 1.1, 1.1, 1.0, 1.0, 0.7, 0.9]
    series = [
        (100 + 10 * week) * factor for week in range(14) for factor in seasonality
    ]
    history = series[:84]
    history[80] *= 5
    assert forecast_series(history, 14) == pytest.approx(series[84:])
    assert forecast_series([0] * 7, 3) == [0, 0, 0]


def test_segments_explain_most_of_the_variance(spark, large, record_property):
    buyers = models.customer_segments(spark, large).toPandas()
    feature_columns = ["recency_days", "orders", "revenue"]
    assert set(buyers.segment) == {1, 2, 3, 4, 5}
    assert (buyers.groupby(feature_columns).segment.nunique() == 1).all()
    log_features = np.log1p(buyers[feature_columns].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std()
    inertia = (
        ((scaled - scaled.groupby(buyers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    unexplained_ratio = inertia / (scaled**2).to_numpy().sum()
    record_property("unexplained", unexplained_ratio)
    assert unexplained_ratio <= 0.38
    assert log_features.revenue.groupby(buyers.segment).mean().is_monotonic_increasing


def query_purchases(
    folder: str, period_filter: str
) -> list[tuple[str, str, str | None]]:
    return query(
        folder,
        f"""SELECT customer_unique_id, product_id, min(seller_id) FROM dated_items
            WHERE {period_filter} AND customer_unique_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY ALL""",
    )


def group_products_by_buyer(rows) -> dict[str, set[str]]:
    products = defaultdict(set)
    for buyer, product, *_ in rows:
        products[buyer].add(product)
    return products


def test_recommendations_beat_popularity_baseline(spark, large, record_property):
    history = group_products_by_buyer(query_purchases(large, TRAINING_PERIOD_FILTER))
    holdout = group_products_by_buyer(
        query_purchases(large, f"NOT {TRAINING_PERIOD_FILTER}")
    )
    result = models.product_recommendations(spark, large)
    recommended = group_products_by_buyer(
        collect_rows(result.select("customer_unique_id", "product_id"))
    )
    assert set(recommended) == set(history)
    assert all(
        len(recommended[buyer] - purchased) == 10
        for buyer, purchased in history.items()
    )

    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for buyer in set(history) & set(holdout):
        candidates = [
            p
            for p in bestsellers[: len(history[buyer]) + 10]
            if p not in history[buyer]
        ]
        hits += bool(recommended[buyer] & holdout[buyer])
        baseline_hits += bool(set(candidates[:10]) & holdout[buyer])
    record_property("hit_ratio", hits / baseline_hits)
    assert hits >= 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(strained, skewed):
    purchases = query_purchases(skewed, TRAINING_PERIOD_FILTER)
    buyer_counts = Counter(product for _, product, _ in purchases)
    sales = Counter(
        (product, seller) for _, product, seller in purchases if seller is not None
    )
    pairs_by_sales = sorted(sales, key=lambda pair: (sales[pair], pair[1]))
    top_seller = dict(pairs_by_sales)
    seller_sales = Counter(top_seller.get(product) for _, product, _ in purchases)

    expected = []
    for buyer, purchased in group_products_by_buyer(purchases).items():
        purchases_by_seller = Counter(
            top_seller[product] for product in purchased if product in top_seller
        )
        scores = {
            product: purchases_by_seller[top_seller.get(product)]
            / len(purchased)
            * (count / (seller_sales[top_seller.get(product)] + 30))
            + count / len(purchases)
            for product, count in buyer_counts.items()
            if product not in purchased
        }
        ranked = sorted(scores, key=lambda product: (-scores[product], product))[:10]
        expected += [
            (buyer, n, product, scores[product]) for n, product in enumerate(ranked, 1)
        ]
    assert_same_rows(models.product_recommendations(strained, skewed), expected)


def test_review_classifier_meets_auc_threshold(spark, large, record_property):
    result = models.review_text_classifier(spark, large)
    labels_sql = """
        SELECT review_id, order_id, if(review_score IN (1, 2, 4, 5), review_score < 3, NULL)::INT
        FROM reviews
        WHERE review_creation_date >= '2018-05-01' AND review_comment_message IS NOT NULL"""
    assert_same_rows(result.drop("unhappy_probability"), query(large, labels_sql))
    reviews = result.toPandas()
    assert reviews.unhappy_probability.between(0, 1).all()
    auc = area_under_roc(reviews.is_unhappy, reviews.unhappy_probability)
    record_property("area_under_roc", auc)
    assert auc >= 0.90


def test_review_classifier_normalizes_case_and_unicode_without_truncating(
    spark, tmp_path
):
    # The review comments are synthetic.
    def make_review(
        review_id: str, month: int, score: str | None, message: str
    ) -> dict:
        return {
            "review_id": review_id,
            "review_score": score,
            "review_comment_message": message,
            "review_creation_date": f"2018-{month:02}-01 00:00:00",
        }

    reviews = [
        make_review("bad", 1, "1", "péssimo produto"),
        make_review("good", 1, "5", "ótimo produto"),
        make_review("plain", 6, None, "péssimo"),
        make_review("shouted", 6, None, unicodedata.normalize("NFD", "PÉSSIMO")),
        make_review("buried", 6, None, "produto " * 5_000 + "péssimo"),
    ]
    folder = write_inputs(tmp_path, {schemas.REVIEWS: reviews})
    result = models.review_text_classifier(spark, folder)
    predictions = dict(collect_rows(result.select("review_id", "unhappy_probability")))
    assert (
        predictions["plain"]
        == predictions["shouted"]
        == pytest.approx(predictions["buried"])
    )
    assert predictions["plain"] > 0.8


def test_category_imputation_meets_holdout_accuracy_threshold(
    spark, large, record_property
):
    result = models.product_category_imputation(spark, large)
    labels_sql = """SELECT product_id, translated FROM products
               WHERE translated IS NULL OR right(product_id, 1) IN ('0', '1')"""
    assert_same_rows(result.select("product_id", "category"), query(large, labels_sql))
    products = result.toPandas()
    assert products.predicted_category.notna().all()
    holdout = products.dropna()
    accuracy = (holdout.category == holdout.predicted_category).mean()
    record_property("accuracy", accuracy)
    assert accuracy >= 0.45


def test_topic_model_recovers_synthetic_topics_by_month(spark, tmp_path):
    # Synthetic comments: January is mostly about parcels, February mostly about colours.
    rng = np.random.default_rng(0)
    letters = "abcdefgh"
    suffixes = [a + b for a in letters for b in letters]
    topic_terms = {
        stem: [stem + suffix for suffix in suffixes] for stem in ("parcel", "colour")
    }
    review_counts = {
        ("01", "parcel"): 300,
        ("01", "colour"): 100,
        ("02", "parcel"): 100,
        ("02", "colour"): 300,
    }
    reviews = [
        {
            "review_score": "1" if topic == "parcel" else "5",
            "review_comment_message": "the "
            + " ".join(rng.choice(topic_terms[topic], 7)),
            "review_creation_date": f"2018-{month}-15 00:00:00",
        }
        for (month, topic), count in review_counts.items()
        for _ in range(count)
    ]
    folder = write_inputs(
        tmp_path, {schemas.REVIEWS: [*reviews, {"review_comment_title": "The"}]}
    )
    *topic_rows, unassigned_row = sorted(
        models.review_topics(spark, folder, topics=2).collect()
    )
    assert tuple(unassigned_row) == ("unknown", 0, None, 1, 100, None)
    actual = {
        (row.review_month[-2:], *{term[:-2] for term in row.top_terms.split()}): row
        for row in topic_rows
    }
    assert {key: row.reviews for key, row in actual.items()} == review_counts
    assert (actual["01", "parcel"].share_pct, actual["01", "parcel"].avg_score) == (
        75,
        1,
    )


def test_forecast_seasonality_weights_full_history_by_half_life():
    monday_only = [70, 0, 0, 0, 0, 0, 0]
    history = monday_only * 40 + [10] * 7 * 12
    assert forecast_series(history, 7, half_life_weeks=1_000) == pytest.approx(
        monday_only
    )
    assert forecast_series(history, 7, half_life_weeks=2) == pytest.approx([10] * 7)


def test_topic_model_covers_rarest_terms_in_large_vocabulary(spark, tmp_path):
    # Synthetic vocabulary: 5,832 terms in four comments each, and a topic in only three.
    common_terms = [
        "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    messages = [("01", " ".join(common_terms[n::36])) for n in range(36)] * 4
    messages += [("02", "zipper zigzag zone")] * 3
    reviews = [
        {
            "review_comment_message": text,
            "review_creation_date": f"2018-{month}-01 00:00:00",
        }
        for month, text in messages
    ]
    folder = write_inputs(tmp_path, {schemas.REVIEWS: reviews})
    topics = models.review_topics(spark, folder, passes=3).toPandas()
    assert (topics.topic > 0).all() and topics.reviews.sum() == len(messages)


def test_models_do_not_clip_extreme_delivery_times_or_weights(spark, tmp_path):
    weights = [5, 20, 50, 100, 200, 400, 800]
    train = {
        schemas.PURCHASED_AT: "2016-01-01 00:00:00",
        schemas.DELIVERED_AT: "2017-05-15 00:00:00",
    }
    holdout = {schemas.PURCHASED_AT: "2018-06-01 00:00:00"}
    item = {"seller_id": "s", "price": "1"}
    tables = {
        schemas.ORDERS: [{"order_id": "old", **train}, {"order_id": "new", **holdout}],
        schemas.PRODUCTS: [
            {"product_id": f"{kg}", "product_weight_g": f"{kg}e3"} for kg in weights
        ],
        schemas.ITEMS: [
            {
                "order_id": order_id,
                "product_id": f"{kg}",
                "freight_value": f"{10 + kg}",
                **item,
            }
            for order_id, kg in product(["old", "new"], weights)
        ],
    }
    folder = write_inputs(tmp_path, tables)
    assert_same_rows(
        models.delivery_days_prediction(spark, folder), [("new", None, 500.0)]
    )
    charges = models.freight_outliers(spark, folder).toPandas()
    assert list(charges.expected_freight) == pytest.approx(
        list(charges.freight), rel=0.05
    )
