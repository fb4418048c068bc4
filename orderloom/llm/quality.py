"""A calibrated document quality classifier using kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht, NIPS 2007) turn the Gaussian kernel into a linear
problem of fixed size. Each partition computes partial sums of the normal equations, so the driver
solves only one small system. Isotonic regression then maps the ridge scores to probabilities.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, rint, stddev_pop

from orderloom.llm.arrays import mark_run_starts, to_list_array, sum_segments
from orderloom.llm.training import get_labelled_examples
from orderloom.llm.words import Words, hash_windows
from orderloom.llm.workers import map_batches, apply_text_udf
from orderloom.scratch import materialize, materialize_with_metrics

# Byte classes whose relative frequency is measured in each text.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_WORD_RATIOS = (
    "short_words",
    "long_words",
    "letterless_starts",
    "stutters",
    "repeated_words",
    "repeated_triples",
)
STATISTICS = (*_BYTE_CLASSES, *_WORD_RATIOS, "word_count", "word_length")

_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES.values()) if byte in chars),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_CHUNK_BYTES = 1 << 20
_EXAMPLES_PER_TASK = 10_000

# Ridge scores are grouped into this many bins per unit before calibration.
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, count: int, seed: int) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability of good quality, using the full `text` as the only input.

        Null text is scored as empty. All rows are kept, and an existing `score` is replaced.
        """
        spark = documents.sparkSession
        return documents.withColumn(
            "score", apply_text_udf(spark, self._scores, "double", _CHUNK_BYTES)
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.features(compute_text_statistics(texts)) @ self.weights
        return pa.array(
            np.interp(raw_scores, self.ridge_scores, self.probabilities).clip(0, 1)
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 500_000,
    feature_count: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a text classifier for `labels.quality` on up to `max_examples` hash-sampled labelled ids.

    `bandwidth` is the kernel width in standard deviations of each statistic. Calibration uses
    leave-one-out scores, so it needs no holdout set. Null labels are ignored. If all labels are
    equal, the model always predicts that label; if there are none, it predicts 0.5.
    """
    statistics = apply_text_udf(
        documents.sparkSession, _compute_statistics_array, "array<double>", _CHUNK_BYTES
    )
    examples, metrics = materialize_with_metrics(
        get_labelled_examples(documents, labels, "quality", max_examples).select(
            "label", statistics.alias("statistics")
        ),
        rows=F.count("*"),
        share=avg("label"),
        **{name: stddev_pop(col("statistics")[i]) for i, name in enumerate(STATISTICS)},
    )
    stddevs = np.array([max(metrics[name] or 0, 0.01) for name in STATISTICS])
    features = FourierFeatures.draw(bandwidth * stddevs, feature_count, seed)
    if metrics["share"] in (None, 0, 1):
        constant_score = np.array(
            [0.5 if metrics["share"] is None else metrics["share"]]
        )
        return QualityModel(
            features, np.zeros(feature_count), np.zeros(1), constant_score
        )

    examples = examples.coalesce(math.ceil(metrics["rows"] / _EXAMPLES_PER_TASK))
    equations = _compute_normal_equations(examples, features)
    inverse = np.linalg.inv(equations[:, :-1] + penalty * np.eye(feature_count))
    weights = inverse @ equations[:, -1]
    score_leave_one_out = partial(
        _compute_leave_one_out_scores, features, weights, inverse
    )
    calibration = _calibrate(
        map_batches(examples, score_leave_one_out, "label int, ridge double")
    )
    return QualityModel(features, weights, *calibration)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with sqrt-scaled ratios and log-scaled sizes."""
    words = Words.of(texts)
    classes = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    byte_counts = [
        sum_segments(classes == i, words.text_bounds) for i in range(len(_BYTE_CLASSES))
    ]

    lengths = words.ends - words.starts
    hashes = words.hashes()
    trigram_idx = words.window_starts(3)
    masks = (
        lengths <= 3,
        lengths >= 15,
        classes[words.starts] > 1,
        ~mark_run_starts(hashes, words.rows),
    )
    word_counts = [
        *(sum_segments(mask, words.bounds) for mask in masks),
        _count_repeats(hashes, words.rows, len(texts)),
        _count_repeats(
            hash_windows(hashes, 3)[trigram_idx], words.rows[trigram_idx], len(texts)
        ),
    ]
    word_denominators = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            *np.sqrt(np.array(byte_counts) / np.diff(words.text_bounds)),
            *np.sqrt(np.array(word_counts) / word_denominators),
            np.log1p(words.counts),
            np.log1p(sum_segments(lengths, words.bounds) / word_denominators),
        ]
    )


def _count_repeats(hashes: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(rows.astype(np.int64) << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(keys[~mark_run_starts(keys)] >> 40, minlength=texts)


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )


def _build_design_matrix(
    features: FourierFeatures, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] by aggregating per-partition sums in Spark."""
    num_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design, labels = _build_design_matrix(features, batch)
            sums += design.T @ np.column_stack([design, labels])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(num_features, num_features + 1)


def _compute_leave_one_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Compute each example's leave-one-out ridge prediction in closed form."""
    design, labels = _build_design_matrix(features, batch)
    leverage = (design @ inverse * design).sum(axis=1)
    scores = (design @ weights - leverage * labels) / (1 - leverage)
    yield pa.record_batch({"label": labels, "ridge": scores.clip(-1, 2)})


def _calibrate(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression from ridge score to positive rate and return its breakpoints."""
    bins = scored.groupBy(rint(col("ridge") * _CALIBRATION_STEPS).alias("step")).agg(
        avg("ridge").alias("ridge"),
        avg("label").alias("label"),
        F.count("*").alias("rows"),
    )
    points = materialize(bins).withColumn("features", array_to_vector(array("ridge")))
    model = IsotonicRegression(weightCol="rows").fit(points.coalesce(1))
    return model.boundaries.toArray(), model.predictions.toArray()
