"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, whose
tables are used to train the two filter models. All stages but the last preserve the input columns.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from orderloom.llm import queries
from orderloom.llm.cli import run_as_script
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.scratch import materialize


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting all columns in `row` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    scored = queries.train_toxicity_model(spark, sf_dir).score(_to_operator_input(docs))
    return scored.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with no letters."""
    identified = queries.train_language_model(spark, sf_dir).identify(
        _to_operator_input(docs)
    )
    return identified.filter(~col("rejected")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the smallest ID per group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and update `n_chars`.

    All rows are kept, even if no text remains. Null text becomes an empty string.
    """
    row_without_text = col("row").withField("text", lit(""))
    deduped = remove_repeated_passages(
        _to_operator_input(docs).withColumn("row", row_without_text), window=13
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return deduped.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into power-of-two-length sequences of up to 2048 IDs."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    sys.exit(run_as_script(run))
