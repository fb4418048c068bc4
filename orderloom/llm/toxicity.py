"""Detect toxic passages as maximal scoring segments, calibrated with extreme-value statistics.

Each word is scored by its log-odds of coming from a toxic rather than a clean document. Neutral
words score slightly below zero, so a high-scoring passage indicates a cluster of toxic words. The
Ruzzo-Tompa algorithm (ISMB 1999) finds all such passages in linear time. In clean text of n words,
about K * n * exp(-decay * s) of them reach a score s (Karlin and Altschul, PNAS 1990). This null
model is fitted on clean examples, so long documents are not penalized for their length alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exp,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    get_string_buffers,
    to_list_array,
    to_struct_array,
    mix64,
)
from orderloom.llm.training import get_labelled_examples
from orderloom.llm.words import Words, hash_windows
from orderloom.llm.workers import map_batches, apply_text_udf, with_struct_fields
from orderloom.operators.skew import repartition_across_cores
from orderloom.scratch import materialize, materialize_with_metrics

_NUM_FOLDS = 5
_NUM_SIGNATURES = 3

# A term is either a whole word with a trailing space or a stem (a byte prefix). Stems allow rare
# variants of a toxic word to match too.
_STEM_BYTES = range(3, 13)

# Minimum frequency of a term in toxic documents, as a count and as a fraction of the toxic total.
# The relative threshold bounds the lexicon's size.
_MIN_DOC_FREQUENCY = 3
_MIN_RELATIVE_FREQUENCY = 2e-6

# The prior on a term's class distribution is a mixture of two Dirichlets. Nearly all terms are
# neutral and follow the corpus distribution, with this many pseudo-counts. The rest occur almost
# exclusively in toxic documents, with these (toxic, clean) pseudo-counts.
_NEUTRAL_PRIOR_STRENGTH = 40.0
_TOXIC_PSEUDO_COUNTS = (10.0, 0.3)
_TOXIC_TERM_PRIOR = 5e-4

_MIN_SCORE = 1.0

_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "score": pa.float64()})
)
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, length: long, score: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds scores for toxic terms, and the `background` score for all other words."""

    terms: pa.Array
    scores: np.ndarray
    background: float

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and maximal scoring passages of each text."""
        words, vocabulary, word_ids = _tokenize(texts)
        scores = self._word_scores(vocabulary)[word_ids]
        hits = np.flatnonzero(scores)
        offsets = np.searchsorted(hits, words.bounds).tolist()
        positions = (hits - words.bounds[words.rows[hits]]).tolist()
        hit_scores = scores[hits].tolist()
        passages = [
            find_maximal_segments(
                positions[start:stop], hit_scores[start:stop], self.background
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        return to_struct_array(
            n_words=words.counts, passages=pa.array(passages, _PASSAGES_TYPE)
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the highest score among each word's matching terms, or 0 if none match."""
        scores = np.append(self.scores, 0)
        max_scores = np.zeros(len(vocabulary))
        for terms in (
            vocabulary,
            *(pc.binary_slice(vocabulary, 0, n) for n in _STEM_BYTES),
        ):
            term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            np.maximum(max_scores, scores[term_indices], out=max_scores)
        return max_scores


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    log_rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the toxicity probability `score`, `n_words` and the contributing `passages`.

        Only `text` is read, without truncation. Each passage has a `start` and `length` in words,
        a `score`, and an `e_value`: the expected number of passages scoring at least as high in
        clean text of the same length. Passages with an E-value below 1 are returned and contribute
        to the document's evidence. Null and empty texts have no passages and get the lowest score.
        All rows are kept, and result columns overwrite existing columns of the same name.
        """
        scan_result = apply_text_udf(
            documents.sparkSession, self.lexicon.scan, _SCAN_SCHEMA
        )
        significant = F.filter("passages", lambda passage: self._surprise(passage) > 0)
        return with_struct_fields(documents, scan_result).withColumns(
            {
                "score": 1 / (1 + exp(-self.intercept - self.slope * self.evidence())),
                "passages": transform(
                    significant,
                    lambda p: p.withField("e_value", exp(-self._surprise(p))),
                ),
            }
        )

    def evidence(self) -> Column:
        """Return the log-scaled sum statistic of a scanned document's significant passages."""
        neg_log_e_values = transform(
            "passages", lambda p: greatest(self._surprise(p), lit(0.0))
        )
        return log1p(aggregate(neg_log_e_values, lit(0.0), lambda acc, x: acc + x))

    def _surprise(self, passage: Column) -> Column:
        return self.decay * passage["score"] - self.log_rate - log("n_words")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 500_000
) -> ToxicityModel:
    """Fit a model of `labels.toxic` on the texts of at most `max_examples` hash-sampled ids.

    Exact and near duplicates count once, so a frequently repeated text does not inflate the scores
    of its harmless words. Calibration uses out-of-fold scores: each example is scanned with a
    lexicon fitted without it. Null labels are ignored. If either class is missing, the lexicon is
    empty and every text gets the smoothed fraction of toxic examples, or 0.5 with no examples.
    """
    examples = materialize(
        get_labelled_examples(documents, labels, "toxic", max_examples)
    )
    examples = _deduplicate_examples(
        repartition_across_cores(examples, "doc_id")
    ).select("text", "label", pmod(xxhash64("doc_id"), lit(_NUM_FOLDS)).alias("fold"))
    *fold_lexicons, lexicon = _fit_fold_lexicons(examples)

    is_clean = col("label") == 0
    excess = aggregate("passages", lit(0.0), lambda acc, p: acc + p.score - _MIN_SCORE)
    scanned, metrics = materialize_with_metrics(
        map_batches(
            examples,
            partial(_scan_out_of_fold, fold_lexicons),
            f"{_SCAN_SCHEMA}, label int",
        ),
        words=zeroifnull(F.sum(when(is_clean, col("n_words")))),
        passages=zeroifnull(F.sum(when(is_clean, size("passages")))),
        excess=zeroifnull(F.sum(when(is_clean, excess))),
    )
    # Peaks-over-threshold fit. One pseudo-observation shrinks the decay towards 1, its value for
    # true log-odds.
    decay = (metrics["passages"] + 1) / (metrics["excess"] + 1)
    log_rate = (
        math.log((metrics["passages"] + 1) / (metrics["words"] + 1))
        + decay * _MIN_SCORE
    )
    model = ToxicityModel(lexicon, log_rate, decay)

    histogram = scanned.groupBy(F.round(model.evidence(), 2), "label").count().collect()
    intercept, slope = _fit_logistic_curve(*np.array(histogram, float).reshape(-1, 3).T)
    return replace(model, intercept=intercept, slope=slope)


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments, as (start, length, score), in linear time.

    Words at `positions` have positive `scores`; all others get the negative `background` score.
    """
    # Each candidate holds its first and last positions, the cumulative scores before and after it,
    # and the index of the nearest earlier candidate with a lower starting cumulative score.
    candidates: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        start, low = position, total + background * (position - prev_position - 1)
        total, prev_position = low + score, position
        predecessor = len(candidates) - 1
        while True:
            while predecessor >= 0 and candidates[predecessor][2] >= low:
                predecessor = candidates[predecessor][4]
            if predecessor < 0 or candidates[predecessor][3] >= total:
                break
            merge_index = predecessor
            start, _, low, _, predecessor = candidates[merge_index]
            del candidates[merge_index:]
        candidates.append((start, position, low, total, predecessor))
    return [
        (first, last - first + 1, high - low)
        for first, last, low, high, _ in candidates
    ]


def _split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits."""
    data, offsets = get_string_buffers(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    return Words.of(
        to_binary_array(data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets)
    )


def _tokenize(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, the vocabulary of whole-word terms, and each word's vocabulary index."""
    words = _split_words(texts)
    encoded = to_binary_array(*words.spaced()).dictionary_encode()
    return words, encoded.dictionary, encoded.indices.to_numpy()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep examples that have the lowest `doc_id` within their label for each MinHash signature."""
    signatures = apply_text_udf(
        examples.sparkSession, _compute_minhash_signatures, "array<long>"
    )
    min_ids = (
        examples.select("doc_id", "label", signatures.alias("signatures"))
        .select("doc_id", "label", posexplode("signatures"))
        .groupBy("label", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = (
        min_ids.groupBy("doc_id").count().filter(col("count") >= _NUM_SIGNATURES)
    )
    # Safe to broadcast because the number of examples is bounded.
    return examples.join(
        broadcast(materialize(canonical_ids.select("doc_id"))), "doc_id"
    )


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    starts = words.window_starts(3)
    shingles = hash_windows(words.hashes(), 3)[starts]
    min_hashes = np.full((_NUM_SIGNATURES, len(texts)), np.iinfo(np.uint64).max)
    for signature in min_hashes:
        shingles = mix64(shingles)
        np.minimum.at(signature, words.rows[starts], shingles)
    return to_list_array(
        min_hashes.T.ravel().view(np.int64), np.arange(len(texts) + 1) * _NUM_SIGNATURES
    )


def _count_words(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency by class and fold."""
    words, vocabulary, word_ids = _tokenize(examples["text"])
    word_doc_pairs = np.sort(word_ids.astype(np.int64) << 32 | words.rows)
    word_ids, rows = np.divmod(word_doc_pairs[mark_run_starts(word_doc_pairs)], 1 << 32)
    group_ids = (
        examples["label"].to_numpy() * _NUM_FOLDS + examples["fold"].to_numpy()
    )[rows]
    counts = np.zeros((2 * _NUM_FOLDS, len(vocabulary)), np.int64)
    np.add.at(counts.ravel(), group_ids * len(vocabulary) + word_ids, 1)
    yield pa.record_batch(
        [vocabulary, *counts],
        ["term", *_get_fold_columns("clean"), *_get_fold_columns("toxic")],
    )


def _get_fold_columns(label: str, excluded_fold: int = _NUM_FOLDS) -> list[str]:
    return [f"{label}_{fold}" for fold in range(_NUM_FOLDS) if fold != excluded_fold]


def _fit_fold_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    columns = [*_get_fold_columns("clean"), *_get_fold_columns("toxic")]
    sums = [F.sum(name).alias(name) for name in columns]
    schema = ", ".join(["term binary", *(f"{name} long" for name in columns)])
    word_counts, totals = materialize_with_metrics(
        map_batches(examples, _count_words, schema).groupBy("term").agg(*sums),
        **{name: zeroifnull(F.sum(name)) for name in columns},
    )
    total_toxic, total_clean = (
        sum(totals[name] for name in _get_fold_columns(label))
        for label in ("toxic", "clean")
    )
    if not total_toxic or not total_clean:
        return [Lexicon(pa.array([], pa.binary()), np.zeros(0), -1.0)] * (
            _NUM_FOLDS + 1
        )

    stems = (when(length("term") > n, substring("term", 1, n)) for n in _STEM_BYTES)
    fold_counts = (
        struct(
            lit(fold).alias("fold"),
            *(
                expr(" + ".join(_get_fold_columns(label, fold))).alias(label)
                for label in ("toxic", "clean")
            ),
        )
        for fold in range(_NUM_FOLDS + 1)
    )
    min_count = max(_MIN_DOC_FREQUENCY, _MIN_RELATIVE_FREQUENCY * total_toxic)
    candidate_terms = (
        word_counts.withColumn("term", explode(array("term", *stems)))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(*sums)
        .filter(expr(" + ".join(_get_fold_columns("toxic"))) >= min_count)
        .select("term", inline(array(*fold_counts)))
        .filter(col("toxic") >= min_count)
        .filter(
            col("toxic") / total_toxic
            > math.exp(2 * _MIN_SCORE) * col("clean") / total_clean
        )
        .toArrow()
        .sort_by("term")
    )
    return [
        _fit_lexicon(
            candidate_terms.filter(pc.field("fold") == fold), total_toxic, total_clean
        )
        for fold in range(_NUM_FOLDS + 1)
    ]


def _fit_lexicon(counts: pa.Table, total_toxic: int, total_clean: int) -> Lexicon:
    """Estimate posterior log-odds for sorted terms, given each class's total document frequency."""
    toxic, clean = _compute_residual_counts(counts)
    base_rate = total_toxic / (total_toxic + total_clean)
    priors = (
        _NEUTRAL_PRIOR_STRENGTH * base_rate,
        _NEUTRAL_PRIOR_STRENGTH * (1 - base_rate),
    ), _TOXIC_PSEUDO_COUNTS
    log_weights = np.array(
        [_log_beta(toxic + a, clean + b) - _log_beta(a, b) for a, b in priors]
    )
    log_weights += np.log([[1 - _TOXIC_TERM_PRIOR], [_TOXIC_TERM_PRIOR]])
    component_means = [(toxic + a) / (toxic + clean + a + b) for a, b in priors]
    posterior_mean = (
        np.exp(log_weights - np.logaddexp(*log_weights)) * component_means
    ).sum(axis=0)
    scores = np.log(posterior_mean / (1 - posterior_mean)) - math.log(
        total_toxic / total_clean
    )

    is_toxic = scores >= _MIN_SCORE
    terms = counts["term"].filter(is_toxic).combine_chunks().cast(pa.binary())
    covered_count, stem = 0, None
    for term, frequency in zip(
        terms.to_pylist(), counts["toxic"].filter(is_toxic).to_pylist()
    ):
        if stem is None or not term.startswith(stem):
            covered_count = covered_count + frequency
            stem = term
    # Words outside the lexicon are rarer in toxic text by the fraction that the lexicon covers.
    background = math.log1p(-np.clip(covered_count / total_toxic, 0.01, 0.5))
    return Lexicon(terms, scores[is_toxic], background)


def _compute_residual_counts(counts: pa.Table) -> np.ndarray:
    """Return each term's toxic and clean counts, minus those of its most toxic child stem.

    Otherwise, a prefix of a toxic word would raise the score of every word sharing that prefix.
    """
    terms, toxic, clean = (
        counts[name].to_pylist() for name in ("term", "toxic", "clean")
    )
    max_child_counts: dict[bytes, tuple[int, int]] = {}
    for term, term_counts in zip(terms, zip(toxic, clean)):
        if not term.endswith(b" "):
            max_child_counts[term[:-1]] = max(
                max_child_counts.get(term[:-1], term_counts), term_counts
            )
    return [toxic, clean] - np.reshape(
        [max_child_counts.get(term, (0, 0)) for term in terms], (-1, 2)
    ).T


@partial(np.vectorize, otypes=[float])
def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _scan_out_of_fold(
    lexicons: list[Lexicon], examples: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for fold, lexicon in enumerate(lexicons):
        held_out = examples.filter(pc.equal(examples["fold"], fold))
        scanned = pa.RecordBatch.from_struct_array(lexicon.scan(held_out["text"]))
        yield scanned.append_column("label", held_out["label"])


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit intercept and slope by Newton's method. A weak L2 prior handles separable data."""
    design = np.column_stack([np.ones_like(evidence), evidence])
    weights, l2_penalty = np.zeros(2), 0.1
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (counts * (labels - probs)) - l2_penalty * weights
        hessian = design.T * (
            counts * probs * (1 - probs)
        ) @ design + l2_penalty * np.eye(2)
        weights += np.linalg.solve(hessian, gradient).clip(-1, 1)
    return weights.tolist()
