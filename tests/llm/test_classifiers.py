from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from orderloom.errors import ConfigurationError
from orderloom.llm import queries
from orderloom.llm.language import fit_languages
from orderloom.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality,
    compute_text_statistics,
)
from orderloom.llm.toxicity import fit_toxicity, find_maximal_segments
from orderloom.llm.training import get_labelled_examples
from tests.llm import corpus


def generate_toxic_text(seed: int, n_words: int) -> str:
    """Generate text in which every 20th word is a variant of a synthetic insult."""
    rng = random.Random(seed)
    words = corpus.generate_text(seed, n_words).split(" ")
    words[5::20] = [
        "Blurg" + rng.choice(corpus.SYLLABLES["north"]) for _ in words[5::20]
    ]
    return " ".join(words)


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment (the shortest on ties), then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    return [
        *brute_force_segments(scores[:start], offset),
        (offset + start, end - start, sum(scores[start:end])),
        *brute_force_segments(scores[end:], offset + end),
    ]


def held_out_confusion_matrix(predictions_df, labels_df, label_column):
    counts_df = (
        predictions_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy(label_column, "predicted")
        .count()
    )
    confusion_matrix = np.zeros((2, 2))
    for label, predicted, count in counts_df.collect():
        confusion_matrix[label, predicted] = count
    return confusion_matrix


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(positions, [scores[i] for i in positions], -2)
    assert actual == brute_force_segments(scores)


def test_detects_toxic_passages_without_false_positives_from_duplicates(spark):
    texts = [
        generate_toxic_text(n, 120) if n % 5 == 0 else corpus.generate_text(n, 120)
        for n in range(300)
    ]
    texts += [
        f"{generate_toxic_text(0, 400)} harmless gardening daffodils {n}"
        for n in range(150)
    ]
    label_rows = [(n, int("Blurg" in text)) for n, text in enumerate(texts)]
    labels_df = corpus.make_labels(
        spark, "toxic", [*label_rows, label_rows[0], (None, 1), (7, None)]
    )
    model = fit_toxicity(corpus.make_documents(spark, enumerate(texts)), labels_df)

    unseen_variants = "BLURGISH, so blurgy «blurgest» blurgs"
    rows = [
        (1, f"{corpus.generate_text(-5, 30_000)} {unseen_variants}"),
        (2, "harmless gardening daffodils"),
    ]
    rows += corpus.make_edge_case_rows()
    scored = model.score(
        corpus.with_conflicting_columns(
            corpus.make_documents(spark, rows), "score", "record"
        )
    )
    scored = scored.collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    (toxic_row,) = [row for row in scored if row.score >= queries.TOXICITY_THRESHOLD]
    assert (toxic_row.doc_id, toxic_row.record) == (1, "mine")
    assert [passage[:2] for passage in toxic_row.passages] == [(30_000, 5)]


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, large):
    labels_df = queries.read_table(spark, large, "labels")
    confusion_matrix = held_out_confusion_matrix(
        queries.toxicity_scores(spark, large), labels_df, "toxic"
    )
    assert confusion_matrix[1, 1] / confusion_matrix[1].sum() >= 0.9
    assert confusion_matrix[0, 1] / confusion_matrix[0].sum() <= 0.005


def test_text_statistics_match_known_values():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["", "go go go go NOW 42!"]))[1],
        )
    )
    assert stats["upper_case"] ** 2 == pytest.approx(3 / 20)
    assert (
        stats["stutters"] ** 2 == stats["repeated_words"] ** 2 == pytest.approx(3 / 6)
    )
    assert (
        stats["repeated_triples"] ** 2
        == stats["letterless_starts"] ** 2
        == pytest.approx(1 / 6)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, 0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_quality_model_scores_corrupted_text_low_and_handles_edge_cases(strained):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 60,
    ]
    texts = [corpus.generate_text(n, 40 + n) for n in range(240)]
    rows = [
        (n, corruptions[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(180)]
    label_rows += [label_rows[1], (None, 0), (10_000, 0), (3, None)]
    labels_df = corpus.make_labels(strained, "quality", label_rows)
    input_df = corpus.make_documents(strained, [*rows, *corpus.make_edge_case_rows()])
    input_df = corpus.with_conflicting_columns(input_df, "score", "label", "statistics")
    scored = fit_quality(input_df, labels_df).score(input_df).collect()
    assert len(scored) == input_df.count() and all(
        0 <= row.score <= 1 for row in scored
    )
    high_quality_ids = {
        row.doc_id for row in scored if row.score >= queries.QUALITY_THRESHOLD
    }
    assert high_quality_ids & set(range(180, 240)) == {
        n for n in range(180, 240) if n % 4
    }


def test_quality_per_class_recall_on_held_out_data(spark, large):
    labels_df = queries.read_table(spark, large, "labels")
    confusion_matrix = held_out_confusion_matrix(
        queries.quality_scores(spark, large), labels_df, "quality"
    )
    assert (
        confusion_matrix.diagonal() / confusion_matrix.sum(axis=1) >= [0.93, 0.99]
    ).all()


@pytest.mark.parametrize(
    ("fit", "name"), [(fit_toxicity, "toxic"), (fit_quality, "quality")]
)
def test_insufficient_labels_produce_constant_score(spark, fit, name):
    empty_df = corpus.make_documents(spark, [])
    documents_df = corpus.make_documents(spark, enumerate(corpus.EDGE_CASE_TEXTS))
    untrained_model = fit(empty_df, corpus.make_labels(spark, name, []))
    assert untrained_model.score(empty_df).collect() == []
    assert {row.score for row in untrained_model.score(documents_df).collect()} == {0.5}
    single_class_model = fit(
        documents_df, corpus.make_labels(spark, name, [(n, 0) for n in range(9)])
    )
    (score,) = {row.score for row in single_class_model.score(documents_df).collect()}
    assert score < 0.3


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = corpus.make_documents(spark, [(n, "text") for n in range(900)])
    labels_df = corpus.make_labels(spark, "toxic", [(n, n % 2) for n in range(900)])
    first_df, second_df = (
        get_labelled_examples(documents_df, labels_df.repartition(n), "toxic", 50)
        for n in (1, 7)
    )
    assert (
        sorted(first_df.collect()) == sorted(second_df.collect())
        and first_df.count() == 50
    )


def test_identifies_languages_and_rejects_low_confidence_predictions(spark):
    languages = list(corpus.SYLLABLES)
    training_rows = [
        (n, corpus.generate_text(n, 80, languages[n % 3]), languages[n % 3])
        for n in range(120)
    ]
    model = fit_languages(
        corpus.make_documents(
            spark, [*training_rows, *corpus.make_edge_case_rows(), (5, None, "mute")]
        )
    )
    assert sorted(model.dictionaries) == sorted(languages)

    texts = [
        corpus.generate_text(-n, 25, language)
        for n, language in enumerate(languages, 500)
    ]
    texts += [texts[1].upper(), "ένα δύο τρία τέσσερα πέντε έξι", None, "", "12 ... 34"]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows), "margin", "score", "lang_pred"
    )
    predictions = (
        model.identify(input_df).orderBy(input_df.doc_id.asc_nulls_last()).collect()
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.lang_pred for row in predictions[:4]] == [*languages, languages[1]]
    assert [row.rejected for row in predictions[:8]] == [False] * 4 + [True] * 4
    assert predictions[4].lang_pred in languages
    assert {(row.lang_pred, row.score) for row in predictions[5:8]} == {("und", 0)}


def test_ties_resolve_to_most_frequent_language(spark):
    documents_df = corpus.make_documents(
        spark, [(1, corpus.generate_text(1, 50), language) for language in "abb"]
    )
    predictions = fit_languages(documents_df).identify(documents_df).collect()
    assert {(row.lang_pred, row.rejected) for row in predictions} == {("b", True)}
    with pytest.raises(ConfigurationError):
        fit_languages(documents_df, max_languages=1)


def test_downsamples_common_language_and_keeps_rare_language_examples(spark):
    common_rows = [(n, corpus.generate_text(n, 12), "north") for n in range(3000)]
    duplicate_rows = [(-1, "llamiza quebeta", "south")] * 3000
    numeric_rows = [(n, "12 34", "east") for n in range(3000)]
    documents_df = corpus.make_documents(
        spark, [*common_rows, *duplicate_rows, *numeric_rows, (-2, "живако", "east")]
    )
    first_model, second_model = (
        fit_languages(documents_df.repartition(n), examples_per_language=5)
        for n in (1, 7)
    )
    assert first_model == second_model
    assert first_model.dictionaries["south"] == b"llamiza quebeta"
    assert first_model.dictionaries["east"] == "живако".encode()

    lowest_hash_rows = (
        documents_df.filter("lang = 'north'")
        .orderBy(xxhash64("doc_id", "text"))
        .take(5)
    )
    reference_model = fit_languages(corpus.make_documents(spark, lowest_hash_rows))
    assert first_model.dictionaries["north"] == reference_model.dictionaries["north"]


def test_language_is_undetermined_without_training_examples(spark):
    empty_df = corpus.make_documents(spark, [])
    model = fit_languages(empty_df)
    assert model.identify(empty_df).collect() == []
    assert (
        model.identify(corpus.make_documents(spark, [(1, "words")])).first().lang_pred
        == "und"
    )


def test_language_accuracy_and_rejection_rate_on_held_out_data(spark, large):
    labels_df = queries.read_table(spark, large, "documents").select("doc_id", "lang")
    predictions_df = (
        queries.document_languages(spark, large)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.99 and rejection_rate <= 0.01
