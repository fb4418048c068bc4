"""Sampling and fold assignment for training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from orderloom.llm.workers import sanitized_text


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id cast to string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string")) % num_folds


def get_oversampling_fraction(sample_size: int, num_rows: int) -> float:
    """Return a sampling fraction that yields at least `sample_size` rows with high probability.

    Pre-filtering to this fraction avoids collecting `sample_size` candidates from every partition.
    """
    return (2 * sample_size + 100) / max(num_rows, 1)


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes, regardless of partitioning."""
    uniform_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 1) / 2.0**63
    return (
        df.filter(uniform_hash <= get_oversampling_fraction(sample_size, df.count()))
        .orderBy(uniform_hash, key)
        .limit(sample_size)
    )


def get_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return (`doc_id`, `text`, `label`) for at most `max_examples` ids labelled 0 or 1.

    Other labels and null ids are ignored, and conflicting labels resolve to 1. The limit allows
    the labels to be broadcast, so no text is shuffled.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = sample_by_hash(deduplicated_labels, "doc_id", max_examples)
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", sanitized_text(), "label")
    )
